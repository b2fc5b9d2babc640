"""Exactly-once output of streaming micro-batches, without deleting anything.

Each epoch is written into a hidden attempt folder (a name starting with
``_``, which Spark readers skip) and committed by renaming that folder to
``<epoch>-<attempt>``, an atomic step on HDFS and POSIX file systems.  A
replayed epoch that already has a visible folder writes nothing (the replay
holds the same rows); an attempt cut short stays hidden and is never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VISIBLE = re.compile(r"^(\d{12})-([0-9a-f]{32})$")


class EpochSink:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """Committed epochs and the folder holding each."""
        root = self._Path(self.base)
        if not self._fs.exists(root):
            return {}
        out = {}
        for st in self._fs.listStatus(root):
            m = _VISIBLE.match(st.getPath().getName())
            if m and st.isDirectory():
                out[int(m.group(1))] = f"{self.base}/{m.group(0)}"
        return out

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write ``df`` as epoch ``epoch`` unless that epoch is already committed."""
        if epoch in self.committed():
            return
        attempt = uuid.uuid4().hex
        hidden = f"{self.base}/_attempt-{epoch:012d}-{attempt}"
        df.write.mode("errorifexists").parquet(hidden)
        if not self._fs.rename(self._Path(hidden), self._Path(f"{self.base}/{epoch:012d}-{attempt}")):
            raise RuntimeError(f"could not commit epoch {epoch} under {self.base}")

    def read(self, schema: StructType, epochs: list[int] | None = None) -> DataFrame:
        """Rows of the committed epochs (all, or those listed)."""
        done = self.committed()
        paths = [p for e, p in sorted(done.items()) if epochs is None or e in epochs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema: StructType) -> DataFrame:
        """Rows of the newest committed epoch."""
        done = self.committed()
        return self.read(schema, [max(done)] if done else [])
