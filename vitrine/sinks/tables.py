"""Table writers: plain parquet, the clustered fact layout and JDBC export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vitrine.schema import MART_SCHEMAS

# Sort order of the fact inside each year: date first, then the keys that
# reports and lookups filter on.  sk_venda last makes the order total, so a
# single hot (date, store, product, customer) combination can still be split.
FACT_CLUSTER_ORDER = ("sk_tempo", "sk_loja", "sk_produto", "sk_cliente", "sk_venda")
FACT_PARTITION = "ano"
# Keys worth a parquet bloom filter: point lookups on them skip row groups.
FACT_BLOOM_KEYS = ("sk_cliente", "sk_produto")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fact_year(sk_tempo: str = "sk_tempo"):
    return F.floor(F.col(sk_tempo) / F.lit(10000)).cast("int")


def write_clustered_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact partitioned by sale year and sorted by date and keys.

    A range exchange on the full cluster order gives each task a contiguous
    slice of dates, so each year gets few files whose row groups have narrow
    key ranges; a year filter reads one partition folder only.
    """
    laid_out = (
        fact.withColumn(FACT_PARTITION, fact_year())
        .repartitionByRange(*FACT_CLUSTER_ORDER)
        .sortWithinPartitions(FACT_PARTITION, *FACT_CLUSTER_ORDER)
    )
    w = laid_out.write.mode(mode).partitionBy(FACT_PARTITION)
    for k in FACT_BLOOM_KEYS:
        w = w.option(f"parquet.bloom.filter.enabled#{k}", "true")
    w.parquet(path)


def read_clustered_fact(spark: SparkSession, path: str) -> DataFrame:
    """The clustered fact with its ``ano`` partition column first."""
    schema = MART_SCHEMAS["fato_vendas"]
    stored = StructType([*schema.fields, StructField(FACT_PARTITION, IntegerType(), True)])
    df = spark.read.schema(stored).parquet(path)
    return df.select(FACT_PARTITION, *[f.name for f in schema.fields])


# Rows per INSERT batch when exporting to a database: registers, calendar, fact.
JDBC_PAGE_ROWS = {
    "dim_cliente": 5000,
    "dim_produto": 5000,
    "dim_loja": 5000,
    "dim_tempo": 1000,
    "fato_vendas": 10000,
}
# Dimensions first, so a database enforcing foreign keys accepts the fact.
JDBC_ORDER = ("dim_cliente", "dim_produto", "dim_loja", "dim_tempo", "fato_vendas")


def _ddl_types(table: str) -> str:
    """Column types for the database: money as numeric(15,2)."""
    parts = []
    for f in MART_SCHEMAS[table].fields:
        t = f.dataType.simpleString()
        t = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR(150)", "date": "DATE"}.get(t, t)
        if t.startswith("decimal"):
            t = "NUMERIC(15,2)"
        parts.append(f"{f.name} {t}")
    return ", ".join(parts)


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Bulk-write the five mart tables to a database, dimensions before the fact.

    Each executor task writes its partition in batches of the table's page
    size; a JDBC export commits per partition, so it is not atomic across
    tables the way :class:`vitrine.sinks.store.MartStore` publishing is.
    """
    props = dict(properties or {})
    for name in JDBC_ORDER:
        (
            tables[name]
            .write.mode(mode)
            .option("batchsize", JDBC_PAGE_ROWS[name])
            .option("createTableColumnTypes", _ddl_types(name))
            .jdbc(url, name, properties=props)
        )


def read_jdbc_keys(spark: SparkSession, url: str, table: str, natural: str, surrogate: str, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """(id, sk) pairs of a stored dimension, read in parallel surrogate-key ranges."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({surrogate}) lo, MAX({surrogate}) hi FROM {table}) b", properties=props).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    df = spark.read.jdbc(
        url,
        table,
        column=surrogate,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    return df.select(F.col(natural).cast("int"), F.col(surrogate).cast("int"))
