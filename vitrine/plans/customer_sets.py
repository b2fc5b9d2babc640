"""Exact unique customers of any span of months, from stored monthly customer sets.

A month's customers are bitmaps over their surrogate keys, 32,768 keys each.  Sets of
several months or batches merge without counting anyone twice, so a span is answered from
a few kilobytes for each block of customers, however many sales it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.planning import sale_month

SETS_SCHEMA = "mes date, bloco bigint, clientes binary"


def add_customer_sets(fact: DataFrame, path: str) -> None:
    """Add the customers of ``fact`` to the monthly sets under ``path``.

    Only months with sales in ``fact`` get new rows, and adding a batch twice changes no answer.
    """
    customer = F.col("sk_cliente").cast("bigint")
    months = fact.groupBy(sale_month().alias("mes"), F.bitmap_bucket_number(customer).alias("bloco"))
    months.agg(F.bitmap_construct_agg(F.bitmap_bit_position(customer)).alias("clientes")).write.mode("append").parquet(path)


def read_customer_sets(spark: SparkSession, path: str) -> DataFrame:
    """``mes, bloco, clientes``: one bitmap per month and block of customers, all batches merged."""
    sets = spark.read.schema(SETS_SCHEMA).parquet(path)
    return sets.groupBy("mes", "bloco").agg(F.bitmap_or_agg("clientes").alias("clientes"))


def unique_customers(sets: DataFrame, first: Column, last: Column) -> int:
    """Customers with a sale in the months from ``first`` to ``last``."""
    merged = sets.filter(F.col("mes").between(first, last)).groupBy("bloco").agg(F.bitmap_or_agg("clientes").alias("clientes"))
    return merged.agg(F.sum(F.bitmap_count("clientes"))).first()[0] or 0


def unique_customers_by_span(sets: DataFrame) -> DataFrame:
    """``inicio, fim, clientes_unicos`` for every pair of months with sales.

    For each first month the sets of later months are merged one by one; what each
    adds, summed over the blocks, makes the totals.
    """
    # One value for each month with sales.
    months = F.array(*[F.lit(r[0]) for r in sets.select("mes").distinct().orderBy("mes").collect()]).cast("array<date>")
    spans = sets.select(F.explode(F.filter(months, lambda m: m <= F.col("mes"))).alias("inicio"), "mes", "bloco", "clientes")
    later = Window.partitionBy("inicio", "bloco").orderBy("mes")
    merged = F.bitmap_count(F.bitmap_or_agg("clientes").over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counted = spans.select("inicio", "mes", "bloco", merged.alias("__n"))
    added = counted.withColumn("__new", F.col("__n") - F.coalesce(F.lag("__n").over(later), F.lit(0)))
    per_month = added.groupBy("inicio", F.col("mes").alias("fim")).agg(F.sum("__new").alias("__new"))
    upto = Window.partitionBy("inicio").orderBy("fim").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("inicio", "fim", F.sum("__new").over(upto).cast("bigint").alias("clientes_unicos"))
