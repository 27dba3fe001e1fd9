"""Spark session settings and the shared work folder.

Jobs that stage datasets or cut long lineage write under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage (HDFS or
an object store) so that any executor, including a replacement for a lost
one, can read what another wrote. Only a local-mode session may fall back to
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# How stored tables are compressed: they take about a quarter less than with Spark's default, for little time.
COMPRESSION = "zstd"

# Settings every job relies on: UTC session time so dates never shift, ANSI
# arithmetic (errors instead of silent overflow), AQE for runtime re-planning
# of joins, partition counts and skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app: str = "tillroll", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; for scripts and tests."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_SETTINGS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions that lack one.

    A cluster session without `spark.checkpoint.dir` is an error: a folder on
    one machine's disk would vanish with that machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    d = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once under the shared checkpoint folder and read back from there."""
    folder = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
