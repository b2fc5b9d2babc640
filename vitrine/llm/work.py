"""Intermediate tables in the folder that the cluster shares.

A written table cuts lineage: a lost executor costs a re-read, not a recomputation.
The files stay until the folder's owner expires them, because returned DataFrames read them lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.config import checkpoint_dir


def new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, compression: str = "zstd", group_rows: int | None = None) -> DataFrame:
    """Write ``df`` under a fresh path of the shared folder and read it back.

    Tasks that write or read the table hold up to ``group_rows`` of its rows at once.  Rows of
    megabytes need a small number: by default it is 100 or more, whatever their size.
    """
    spark, path = df.sparkSession, new_path(df.sparkSession, name)
    writer = df.write.option("compression", compression)
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
