"""Fact tables stored month by month, so that a load rewrites only the months it touches.

    <table>/data-3f9c.../month=2022-01/part-....parquet
    <table>/months-00000007.json        {"2022-01": "data-3f9c.../month=2022-01", ...}

A small file names the current folder of every month. It is written last, in one
step: until then readers see the old table, from then on the new one. Folders of
months that a load didn't touch stay as they are, whatever the load did.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import COMPRESSION
from tillroll.sources.tables import _fs, nullable

_MONTHS_FILE = re.compile(r"^months-(\d{8})\.json$")
# The folder of rows without a time.
UNDATED = "undated"


def month_of(time: Column) -> Column:
    """The name of a time's month."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(UNDATED))


class MonthTable:
    """A fact table under one folder; `time` is the column that decides a row's month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str = "invoice_date_utc"):
        self.spark, self.path, self.schema, self.time = spark, path.rstrip("/"), nullable(schema), time
        self._made: list[str] = []

    def version(self) -> int | None:
        """How often the table was published, or None."""
        fs, folder = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(m[1]) for m in map(_MONTHS_FILE.match, names) if m), default=None)

    def months(self) -> dict[str, str]:
        """The current folder of each month, relative to the table's."""
        version = self.version()
        if version is None:
            return {}
        fs, file = _fs(self.spark, f"{self.path}/months-{version:08d}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, months: set[str] | None = None) -> DataFrame:
        """The current rows, of the given months only if any are given."""
        folders = [f"{self.path}/{folder}" for month, folder in sorted(self.months().items()) if months is None or month in months]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def publish(self, rows: DataFrame, months: set[str] | None = None) -> int:
        """Replace the given months, or the whole table, by `rows`, which must lie in them; returns the new version."""
        data = f"data-{uuid.uuid4().hex[:12]}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows.select(*columns, month_of(F.col(self.time)).alias("month")).write.partitionBy("month").parquet(
            f"{self.path}/{data}", compression=COMPRESSION)
        fs, folder = _fs(self.spark, f"{self.path}/{data}")
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        new = {name.removeprefix("month="): f"{data}/{name}" for name in names if name.startswith("month=")}
        self._made += new.values()
        if months is not None and not new.keys() <= months:
            raise ValueError(f"rows outside the months to replace: {sorted(new.keys() - months)}")
        kept = {} if months is None else {month: old for month, old in self.months().items() if month not in months}
        version = (self.version() or 0) + 1
        self._name(version, kept | new)
        return version

    def _name(self, version: int, months: dict[str, str]) -> None:
        """Write the months file; it appears under its name only when it is complete."""
        fs, draft = _fs(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex[:12]}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(months, indent=1, sort_keys=True).encode()))
        stream.close()
        if not fs.rename(draft, _fs(self.spark, f"{self.path}/months-{version:08d}.json")[1]):
            raise RuntimeError(f"{self.path}: version {version} exists already")

    def expire(self) -> int:
        """Delete the folders of months that this object wrote and later replaced; returns how many.

        Data frames read before the replacement can't be used afterwards.
        Folders written by other runs stay, for their owner's retention rules.
        """
        current = set(self.months().values())
        old = [folder for folder in self._made if folder not in current]
        for folder in old:
            fs, path = _fs(self.spark, f"{self.path}/{folder}")
            fs.delete(path, True)
        self._made = [folder for folder in self._made if folder in current]
        return len(old)

    def replaced(self) -> list[str]:
        """Paths of data that the table no longer uses, whoever wrote it."""
        current = set(self.months().values())
        fs, folder = _fs(self.spark, self.path)
        written = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("data-")] if fs.exists(folder) else []
        names = [f"{data.getName()}/{s.getPath().getName()}" for data in written for s in fs.listStatus(data) if s.isDirectory()]
        return sorted(f"{self.path}/{name}" for name in names if name not in current)
