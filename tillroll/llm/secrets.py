"""Finding and masking secrets in texts, with DataFrame functions alone.

Three kinds are found by their form: values assigned to a telling name, cloud
access keys and long hexadecimal strings. A fourth kind is found by how random
it looks: a window slides over every long unbroken string, and where the
Shannon entropy of the characters in it is high for their class, the whole
string is taken for a key. Moving the window by one place changes the count of two
characters only, so the entropy is updated, not computed again. Strings of a
form on the allow-list are let go.

Long texts are cut at places that no secret can span, and searched part by
part, so the time grows with the length of the text only.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Parts of a long text. They end behind a character that is in no secret, or behind a space between two letters or digits.
PART = r"""(?s).{8192,}?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9]))|.+"""
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

# Classes of characters with the entropy, in bits for each character of a window, from which a string counts as random.
# Of random strings just as long as a window, each class misses 1% at most, but for two: one third of those in letters of
# one case, which long words resemble, and 2% of those with separators, which paths resemble.
WINDOW = 20
CLASSES = (
    (r"^[0-9]+$", 2.4),
    (r"^[0-9a-fA-F]+$", 2.8),
    (r"^(?:[a-z]+|[A-Z]+)$", 3.6),
    (r"^[A-Za-z]+$", 3.5),
    (r"^[a-z0-9]+$", 3.3),
    (r"^[A-Z0-9]+$", 3.25),
    (r"^[A-Za-z0-9]+$", 3.6),
    (r"^.+$", 3.7),
)
# Forms that look random and are no secrets: UUIDs, the alphabet written out, values marked as examples, and capitalized
# words, alone or joined.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefghijklm",
    r"(?i)example",
    r"^(?=.*[A-Z])[A-Z]*[a-z]{3,}(?:[A-Z]+[a-z]{3,})*+$",
)

_SPANS = "array<struct<start:int,end:int>>"


def _found(text: Column, pattern: str, keep) -> Column:
    """Spans, in code points, of the leftmost matches for which `keep(match)` holds."""
    sized = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),  # what stands before each match, and the rest
        lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), (match.isNotNull() & keep(match)).alias("keep")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state, x):
        first = state["at"] + x["gap"]
        last = first + F.coalesce(x["size"], F.lit(0))
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(last.alias("at"), F.when(x["keep"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(sized, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _looks_random(candidate: Column, least: Column, window: int) -> Column:
    """Whether the entropy of any window of `candidate` is at least `least`."""
    weighed = lambda n: n * F.log2(F.greatest(n, F.lit(1)))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("sum"), F.lit(False).alias("hot"))

    def slide(state, char):
        # The first character leaves a full window, then the next one enters; `sum` is that of n * log2(n) over counts n.
        full = F.length(state["held"]) == window
        leaves = F.when(full, count(state["held"], F.substring(state["held"], 1, 1))).otherwise(0)
        rest = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        enters = count(rest, char)
        total = state["sum"] - weighed(leaves) + weighed(F.greatest(leaves - 1, F.lit(0))) - weighed(enters) + weighed(enters + 1)
        hot = (F.length(rest) == window - 1) & (F.lit(log2(window)) - total / window >= least)
        return F.struct(F.concat(rest, char).alias("held"), total.alias("sum"), (state["hot"] | hot).alias("hot"))

    return F.aggregate(F.regexp_extract_all(candidate, F.lit("."), F.lit(0)), start, slide, lambda state: state["hot"])


def _parts(text: Column, allowed: tuple[str, ...], window: int) -> Column:
    """The text in parts, each as `text` and the spans of each kind, counted from the part's start."""
    always = lambda match: F.lit(True)
    permitted = lambda match: ~match.rlike("|".join(f"(?:{x})" for x in allowed)) if allowed else F.lit(True)

    def find(part):
        def looks_random(candidate):
            value = F.substring(part, candidate["start"] + 1, candidate["end"] - candidate["start"])
            least = F.lit(None).cast("double")
            for pattern, bits in CLASSES:
                least = F.coalesce(least, F.when(value.rlike(pattern), F.lit(bits)))
            return _looks_random(value, least, window)

        return F.struct(
            part.alias("text"),
            _found(part, ASSIGNED, lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= 6).alias("assign"),
            _found(part, ACCESS_KEY, always).alias("access"),
            _found(part, HEX, always).alias("hex"),
            F.filter(_found(part, CANDIDATE, permitted), looks_random).alias("entropy"),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), find)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """`doc_id, text, assign, access, hex, entropy`: the spans of each kind in every whole text.

    Spans are (start, end) in code points, end exclusive, in ascending order.
    Those of one kind don't overlap, those of different kinds may. The
    allow-list applies to the last kind only. A null text reads as empty and
    has no spans; null keys and repeated rows pass through.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    found = found.withColumn("parts", _parts(F.col("text"), allowed, window))
    ends = F.aggregate("parts", F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(part["text"]))))
    found = found.withColumn("starts", ends)

    def whole(kind):
        move = lambda at: lambda x: F.struct((x["start"] + at).alias("start"), (x["end"] + at).alias("end"))
        return F.flatten(F.transform("parts", lambda part, i: F.transform(part[kind], move(F.get(F.col("starts"), i))))).alias(kind)

    return found.select("doc_id", "text", *map(whole, KINDS))


def listed(*kinds: str) -> Column:
    """Spans of the given kinds as text, `kind:start:end` by start, then kind, separated by commas."""
    tag = lambda place: lambda x: F.struct(x["start"], F.lit(place).alias("kind"), x["end"])
    tagged = [F.transform(kind, tag(KINDS.index(kind))) for kind in kinds]
    names = F.array(*map(F.lit, KINDS))
    line = lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(F.concat(*tagged)), line), ",")


def _masked(part: Column, mask: str) -> Column:
    """The part's text with every span of any kind replaced; overlapping spans become one mask."""
    text, start = part["text"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(state, x):
        between = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        out = F.when(x["start"] >= state["at"], F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"])
        return F.struct(out.alias("text"), F.greatest(state["at"], x["end"]).alias("at"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(F.array_sort(F.concat(*(part[kind] for kind in KINDS))), start, cut, rest)


def mask_secrets(docs: DataFrame, mask: str = "<secret>", allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """The same rows and columns with every secret in `text` masked; `n_chars`, if there, follows the new text."""
    rows = docs.select(F.struct("*").alias("_row"), _parts(F.col("text").cast("string"), allowed, window).alias("_parts"))
    some = F.exists("_parts", lambda part: F.size(F.concat(*(part[kind] for kind in KINDS))) > 0)
    rows = rows.select("_row", F.when(some, F.array_join(F.transform("_parts", lambda part: _masked(part, mask)), "")).alias("_masked"))
    new = {"text": F.col("_masked"), "n_chars": F.length("_masked")}
    old = lambda name: F.col(f"_row.`{name}`")
    changed = F.col("_masked").isNotNull()
    return rows.select(*(F.when(changed, new[f.name].cast(f.dataType)).otherwise(old(f.name)).alias(f.name) if f.name in new else old(f.name) for f in docs.schema.fields))
