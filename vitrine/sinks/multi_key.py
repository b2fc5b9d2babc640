"""A layout of the sales fact that serves filters on any one of several keys.

Rows are cut into tiles: slabs of equal size by customer, each of these by product, and
these again by store.  A tile is one file and has a narrow range of every key, so a filter
on any of them reads about as many files as there are tiles in one slab, and skips the
others by their smallest and largest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.schema import MART_SCHEMAS

TILE_KEYS = ("sk_cliente", "sk_produto", "sk_loja")
MIN_SLABS = 4
TILE_ROWS = 4_000_000


def tiled(fact: DataFrame, slabs: int, keys: tuple[str, ...] = TILE_KEYS) -> DataFrame:
    """``fact`` with ``bloco``, the number of a row's tile, from 0 to ``slabs`` to the power of ``keys``.

    Sales of one key value are cut too where they are too many, by their own ``sk_venda``.
    """
    out = fact.withColumn("bloco", F.lit(0))
    shares = F.array(*[F.lit(i / slabs) for i in range(1, slabs)])
    for k in keys:
        place = F.col(k) + F.pmod(F.xxhash64("sk_venda", F.lit(k)), F.lit(1 << 20)) / (1 << 20)
        placed = out.withColumn("__place", place)
        # One row for each tile so far, and there are fewer of them than files.
        cuts = placed.groupBy("bloco").agg(F.percentile_approx("__place", shares, 10000).alias("__cuts"))
        slab = F.size(F.filter("__cuts", lambda cut: cut < F.col("__place")))
        out = placed.join(F.broadcast(cuts), "bloco").withColumn("bloco", F.col("bloco") * slabs + slab).select(*fact.columns, "bloco")
    return out


def write_multi_key_fact(fact: DataFrame, path: str) -> None:
    """Write ``fact`` to a new folder ``path``, one file for each of at least 64 tiles.

    ``fact`` must be a stored table: the cuts by each key take a pass over its keys.
    """
    rows, slabs = fact.count(), MIN_SLABS
    while slabs ** len(TILE_KEYS) * TILE_ROWS < rows:
        slabs += 1
    tiles = tiled(fact, slabs).repartitionById(slabs ** len(TILE_KEYS), "bloco").drop("bloco")
    tiles.sortWithinPartitions(*TILE_KEYS).write.mode("errorifexists").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The fact's rows with ``bloco``, the number of the file that holds each, from 0."""
    rows = spark.read.schema(MART_SCHEMAS["fato_vendas"]).parquet(path).select("*", F.col("_metadata.file_name").alias("__file"))
    # One row for each file.
    files = rows.select("__file").distinct().withColumn("bloco", F.row_number().over(Window.orderBy("__file")) - 1)
    return rows.join(F.broadcast(files), "__file").drop("__file")
