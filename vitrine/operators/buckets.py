"""Tables stored in buckets of a key, so that lookups by it need no shuffle, however often they run.

Plain buckets put all rows of a frequent key, such as the walk-in customer's sales, into one
task.  Here a probe table's frequent and missing keys are dealt over many buckets by a salt,
and the side table holds a copy of their few rows for each salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import SALTS, hot_keys

SALT = "__salt"


def _write(df: DataFrame, key: str, table: str, path: str, buckets: int) -> DataFrame:
    # One task writes one bucket, so there are no more files than buckets.
    laid_out = df.repartition(buckets, key, SALT)
    laid_out.write.bucketBy(buckets, key, SALT).sortBy(key, SALT).option("path", path).format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def write_probe(df: DataFrame, key: str, table: str, path: str, buckets: int) -> tuple[DataFrame, list]:
    """Store ``df`` under ``path`` as ``table`` of the session's catalog, and tell which keys are frequent."""
    hot = hot_keys(df, key)
    own = F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int")
    salt = F.when(F.col(key).isNull() | F.col(key).isin(hot), own).otherwise(F.lit(0))
    return _write(df.withColumn(SALT, salt), key, table, path, buckets), hot


def write_side(df: DataFrame, key: str, table: str, path: str, buckets: int, hot: list) -> DataFrame:
    """Store ``df``, whose ``key`` is unique, for lookups from a probe table with the frequent keys ``hot`` and as many buckets."""
    salts = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return _write(df.withColumn(SALT, F.explode(salts)), key, table, path, buckets)


def bucketed_lookup(probe: DataFrame, side: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join of two stored tables on ``key``, adding ``columns``; rows stay in their buckets.

    The result can be looked up again in another side table in the same way.
    """
    return probe.join(side.select(key, SALT, *columns), [key, SALT], "left")
