"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, and what is left is packed into sequences of 2048 tokens. Each
stage is a function of (spark, docs, folder); its result is written and read
again before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import near_copies, packing, secrets, toxicity
from tillroll.llm.jobs import tokenizer_file
from tillroll.session import scratch_dir, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the labelled ones doesn't take for toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near copies, and all rows without one; repeated keys are rows like any others."""
    row = "_row"
    while row in {name.lower() for name in docs.columns}:
        row = f"_{row}"
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    keys = rows.select(F.col(row).alias("row"), "doc_id")
    groups = near_copies.near_copies(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = keys.join(groups, "row").groupBy("group").agg(F.min(order)["row"].alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("mask_secrets", mask_secrets),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, on the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
