"""Warehouse tables on Parquet, replaced atomically.

Plain Parquet has no MERGE or DELETE, and an overwrite deletes the old files
before the new ones exist, so a failed job would leave a half-written table.
Each table is therefore a folder of numbered versions:

    <root>/<table>/v00000001/part-....parquet
    <root>/<table>/v00000002/...

A load computes the whole new table as a DataFrame and writes it to the next
version folder. Spark's commit protocol writes `_SUCCESS` only after every
task has committed, and readers take the highest version that has it, so a
reader sees either the old or the new table, never a mix, and a job that dies
mid-write leaves no trace but an uncommitted folder that is never read and
never reused. Old versions stay readable for audits and reruns.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import COMPRESSION

# A version folder; a retried attempt at a version that never committed gets a suffix.
_VERSION = re.compile(r"^v(\d{8})(?:_[0-9a-f]+)?$")
_COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool, str]]:
    """(version, committed, folder path) of every version folder, oldest first."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            committed = fs.exists(status.getPath().suffix("/" + _COMMITTED))
            found.append((int(m.group(1)), committed, f"{table_path.rstrip('/')}/{name}"))
    return sorted(found)


def committed_versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Number and folder of every committed version, oldest first."""
    return [(v, path) for v, ok, path in _versions(spark, table_path) if ok]


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, folder = _fs(spark, path)
    return fs.getContentSummary(folder).getLength()


def _committed(spark: SparkSession, table_path: str, before: int | None = None) -> tuple[int, str] | None:
    done = [(v, path) for v, ok, path in _versions(spark, table_path) if ok and (before is None or v < before)]
    return done[-1] if done else None


def current_version(spark: SparkSession, table_path: str, before: int | None = None) -> int | None:
    """Number of the newest committed version (below `before` if given), or None."""
    c = _committed(spark, table_path, before)
    return c[0] if c else None


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/v{version:08d}"


def nullable(dtype: T.DataType) -> T.DataType:
    """The same type with every field, element and value nullable, as Parquet stores it."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(nullable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, nullable(dtype.valueType), True)
    return dtype


def read_table(spark: SparkSession, table_path: str, schema: T.StructType | None = None,
               before: int | None = None) -> DataFrame:
    """The newest committed version of a table (the newest below `before` if given).

    A table never written reads as empty with `schema` (required in that case).
    """
    c = _committed(spark, table_path, before)
    if c is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table_path}")
        return spark.createDataFrame([], nullable(schema))
    if schema is None:
        return spark.read.parquet(c[1])
    schema = nullable(schema)
    # With the schema given nothing is inferred, so a version written from an
    # empty DataFrame (no data files) reads back as empty with that schema.
    df = spark.read.schema(schema).parquet(c[1])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None,
                  version: int | None = None) -> str:
    """Write `df` as a new version of a table in a single job; return its path.

    The new version becomes visible only once the write has fully committed.
    Without `version` it is the next number. With `version` (a stream's batch
    number) the write is idempotent: if that version already committed,
    nothing is written, and a folder left by an attempt that died is skipped.
    """
    spark = df.sparkSession
    existing = _versions(spark, table_path)
    if version is None:
        nxt = (existing[-1][0] + 1) if existing else 1
        path = version_path(table_path, nxt)
    else:
        same = [(ok, p) for v, ok, p in existing if v == version]
        done = [p for ok, p in same if ok]
        if done:
            return done[0]
        path = version_path(table_path, version)
        if same:
            path = f"{path}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return path


class Warehouse:
    """The four warehouse tables under one root folder."""

    TABLES = ("products", "sales", "returns", "rejected_records")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    def publish(self, table: str, df: DataFrame, **kw) -> str:
        path = publish_table(df, self.path(table), **kw)
        self._made.setdefault(table, []).append(path)
        return path

    def replaced(self, table: str) -> list[str]:
        """Paths of a table's versions before the current one, whoever wrote them."""
        return [path for _, _, path in _versions(self.spark, self.path(table)) if path != _committed(self.spark, self.path(table))[1]]

    def expire(self, table: str) -> int:
        """Delete the versions of a table that this object wrote and later replaced; returns how many."""
        old = [path for path in self.replaced(table) if path in self._made.get(table, [])]
        for path in old:
            delete_folder(self.spark, path)
        return len(old)

    def version(self, table: str) -> int | None:
        return current_version(self.spark, self.path(table))
