"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from llm.samples import odd_documents, prose

from tillroll.llm import secrets


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    toxic = lambda i: i % 5 == 0
    texts = [prose(i, 100) + (" you utter nitwit, " if toxic(i) else " ") + prose(i + 500, 30) for i in range(200)]
    texts += [texts[1], texts[2] + " end", "made-up password=abcdef123 in " + prose(900, 50), None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    docs, seen = spark.read.parquet(os.path.join(tmp_path, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == "struct<" + schema.replace(" ", ":").replace(",:", ",") + ">"
        seen.append({r.doc_id: r for r in docs.collect()})
    clean = {i for i in range(205) if i >= 200 or not toxic(i)}
    assert set(seen[0]) == clean
    assert set(seen[1]) == clean - {200, 201}
    assert set(seen[2]) == set(seen[1])
    assert seen[2][202].text.startswith("made-up <secret> in ") and seen[2][202].n_chars == len(seen[2][202].text)
    assert all(seen[2][i].text == texts[i] for i in seen[2] if i != 202)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(seen[2])


def test_one_row_of_each_group_stays_whatever_the_keys(spark):
    a, b, c = (prose(i, 80) for i in range(3))
    rows = [(1, a), (1, a), (2, b), (2, a + " end"), (3, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(left) == [(1, a), (2, b), (3, c)]
    named = docs.selectExpr("*", "7 as _ROW", "8 as `group`", "9 as row")
    got = corpus_pipeline.drop_near_copies(spark, named, "")
    assert got.columns == named.columns and sorted(tuple(r) for r in got.collect()) == [(1, a, 7, 8, 9), (2, b, 7, 8, 9), (3, c, 7, 8, 9)]


def test_masking_keeps_all_columns_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert secrets.mask_secrets(docs).schema.simpleString() == docs.schema.simpleString()
    assert secrets.mask_secrets(docs).exceptAll(docs).count() == 0
