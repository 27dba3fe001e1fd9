"""The corpus operators as jobs: functions of (spark, folder) over the folder's tables.

Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import codec, common_lines, language, near_copies, near_vectors, packing, phrases, secrets, shards, toxicity, vector_clusters, winnow, word_pieces
from tillroll.session import scratch_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    path = tokenizer_file("word_bpe_49k.json")
    both = codec.decode_documents(codec.encode_documents(_documents(spark, folder), path), path)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return word_pieces.count_word_pieces(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as indexed token shards, then read each one back: its place, length and check sum."""
    out = scratch_dir(spark, "token-shards")
    shards.write_shards(_documents(spark, folder), out, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return shards.read_shards(spark, out).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they stand."""
    form = ("assign", "access", "hex")
    return secrets.find_secrets(_documents(spark, folder)).select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in form),
        F.sha2(secrets.listed(*form), 256).alias("base_sha256"),
        secrets.listed(*secrets.KINDS).alias("spans"),
    )


def _bucket(n: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_model(docs, labels.where(_bucket(5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce(_bucket(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are."""
    return winnow.compare_with_edits(_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by runs of three words and a similarity of 0.85 or more."""
    return near_copies.near_copies(_documents(spark, folder), words=3, percent=85)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from six sevenths of them."""
    return language.score_texts(_documents(spark, folder), _bucket(7) == 2)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more hold, as counts and a digest."""
    kept = common_lines.drop_common_lines(_documents(spark, folder), least=10, shortest=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster after three exact rounds, with distances and the centroid's digest."""
    found = vector_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), k=16, rounds=3)
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best, among those found thirty times or more."""
    return phrases.collocations(_documents(spark, folder), least=30, top=2000)
