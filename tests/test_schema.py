"""Stored types: casts that round and overflow, and files that don't hold the declared columns."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.schema import conform, stored_columns


def _stores(spark, **columns):
    row = {"sk_loja": F.lit(1), "id_loja": F.lit(7), **{c: F.lit("x") for c in ("nome_loja", "cidade", "estado", "pais")}, **columns}
    return spark.range(1).select(*[v.alias(k) for k, v in row.items()])


def test_money_is_rounded_half_away_from_zero(spark):
    products = spark.createDataFrame([("1", "2", "n", "c", "m", "0.005", "-2.345")], "sk_produto string, id_produto string, nome_produto string, categoria string, marca string, preco string, custo string")
    typed = products.select("*", F.col("preco").cast("decimal(20,3)").alias("preco_unitario"), F.col("custo").cast("decimal(20,3)").alias("custo_unitario"))
    assert tuple(conform(typed, "dim_produto").first()) == (1, 2, "n", "c", "m", Decimal("0.01"), Decimal("-2.35"))


def test_overflow_fails(spark):
    with pytest.raises(Exception, match="CAST_OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE"):
        conform(_stores(spark, sk_loja=F.lit(1 << 40)), "dim_loja").collect()


def test_missing_columns(spark):
    with pytest.raises(ValueError, match="dim_loja lacks column pais"):
        conform(_stores(spark).drop("pais"), "dim_loja")


def test_files_are_compared_with_the_declared_columns(spark, work):
    _stores(spark).write.parquet(f"{work}/right")
    assert stored_columns(spark, [f"{work}/right"], "dim_loja")[1:3] == [("id_loja", "int", False), ("nome_loja", "string", True)]
    for name, columns in {"type": {"id_loja": F.lit(7).cast("bigint")}, "null": {"id_loja": F.lit(None).cast("int")}}.items():
        _stores(spark, **columns).write.parquet(f"{work}/{name}")
        with pytest.raises(ValueError, match="not the columns" if name == "type" else "holds nulls"):
            stored_columns(spark, [f"{work}/right", f"{work}/{name}"], "dim_loja")
