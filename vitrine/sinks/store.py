"""A folder of mart tables that is published all at once or not at all.

Layout under the store's root::

    <table>/carga=<run>/...      a table's rows written by one load run
    _commits/<seq>               commit markers, never rewritten

A load writes its tables into fresh run folders, checks them, and only then
adds a commit marker: a small file listing the runs that together make the
published mart (a full load lists itself; an append load adds itself to the
previous list).  A table is read over all its runs at once, however many there are.  Readers take the newest marker, so they see either the old
mart or the new one, never a mix, and a run that stops half way is simply
never listed.  Markers are created under a temporary name and renamed, which
is atomic on HDFS and POSIX file systems.  One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vitrine.plans.star import Mart
from vitrine.schema import MART_SCHEMAS, ORIGIN_SCHEMA, REJECTS_SCHEMA

FACT_TABLE = "fato_vendas"
# The fact is stored partitioned by sale year.
FACT_PARTITION = "ano"
# Folders of a table are named by the run that wrote them.
RUN_PARTITION = "carga"
COMMITS = "_commits"


class MartStore:
    """Published mart tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    # ------------------------------------------------------------ runs

    def new_run(self) -> str:
        """A fresh run id; its folder does not exist yet."""
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"

    def run_path(self, run: str, table: str) -> str:
        return f"{self.root}/{table}/{RUN_PARTITION}={run}"

    def runs_with(self, table: str) -> set[str]:
        """All runs, published or not, that wrote ``table``."""
        d = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(d):
            return set()
        return {s.getPath().getName().removeprefix(f"{RUN_PARTITION}=") for s in self._fs.listStatus(d)}

    # ------------------------------------------------------------ commits

    def _commits(self) -> list[str]:
        """Marker names, oldest first: each is a number, one more than the last."""
        d = self._Path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(d):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(d) if not s.getPath().getName().startswith("."))

    def last_commit(self) -> int:
        """Number of the newest commit; 0 when nothing is published."""
        names = self._commits()
        return int(names[-1]) if names else 0

    def committed_runs(self) -> list[str]:
        """Runs of the newest commit, oldest first; empty when nothing is published."""
        names = self._commits()
        if not names:
            return []
        stream = self._fs.open(self._Path(f"{self.root}/{COMMITS}/{names[-1]}"))
        try:
            text = self._io.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [r for r in text.split("\n") if r]

    def commit(self, runs: list[str], after: int | None = None) -> None:
        """Publish the mart made of ``runs`` (one marker file, renamed into place).

        ``after`` is the number of the commit that the runs build on; if another one
        has followed it, nothing is published and the call fails.
        """
        seq = f"{(self.last_commit() if after is None else after) + 1:015d}"
        tmp = self._Path(f"{self.root}/{COMMITS}/.{seq}-{uuid.uuid4().hex[:8]}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.writeBytes("\n".join(runs) + "\n")
        finally:
            out.close()
        marker = self._Path(f"{self.root}/{COMMITS}/{seq}")
        if self._fs.exists(marker) or not self._fs.rename(tmp, marker):
            raise RuntimeError(f"could not publish commit {seq} under {self.root}")

    # ------------------------------------------------------------ reading

    def read_table(self, table: str, schema: StructType, runs: list[str] | None = None, name_run: bool = False) -> DataFrame:
        """The table's rows over ``runs`` (default: the published ones), in one scan with ``schema``.

        With ``name_run``, the column ``carga`` names the run that wrote a row.
        """
        runs = self.committed_runs() if runs is None else runs
        there = self.runs_with(table)
        paths = [self.run_path(r, table) for r in runs if r in there]
        if table in MART_SCHEMAS and len(paths) < len(runs):
            raise FileNotFoundError(f"a published run under {self.root} lacks the table {table}")
        read_as = StructType([*schema.fields, StructField(RUN_PARTITION, StringType(), True)])
        if paths:
            df = self.spark.read.schema(read_as).option("basePath", f"{self.root}/{table}").parquet(*paths)
        else:
            df = self.spark.createDataFrame([], read_as)
        return df if name_run else df.drop(RUN_PARTITION)

    def read_fact(self, years: list[int] | None = None, runs: list[str] | None = None) -> DataFrame:
        """The published fact, only the year partitions in ``years`` when given.

        The filter is on the partition column, so other years' folders are
        never listed for reading.
        """
        schema = MART_SCHEMAS[FACT_TABLE]
        read_as = StructType([*schema.fields, StructField(FACT_PARTITION, IntegerType(), True)])
        df = self.read_table(FACT_TABLE, read_as, runs)
        if years is not None:
            df = df.filter(df[FACT_PARTITION].isin(list(years)))
        return df.select(*[f.name for f in schema.fields])

    def read_mart(self, runs: list[str] | None = None) -> Mart:
        """The published mart (or the mart made of ``runs``)."""
        runs = self.committed_runs() if runs is None else runs
        if not runs:
            raise FileNotFoundError(f"no published mart under {self.root}")
        schemas = {**MART_SCHEMAS, "rejeitos": REJECTS_SCHEMA, "fato_origem": ORIGIN_SCHEMA}
        return Mart(**{n: self.read_fact(runs=runs) if n == FACT_TABLE else self.read_table(n, s, runs) for n, s in schemas.items()})
