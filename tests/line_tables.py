"""Line tables and raw inputs from small files written in a test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.spreadsheets import RawInputs


def line_table(spark: SparkSession, files: dict[str, tuple[int, str]]) -> DataFrame:
    """A line table from ``{file name: (batch, file text)}``; lines numbered from 1."""
    rows = []
    for name, (lote, text) in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, lote, i, line))
    return spark.createDataFrame(rows, "arquivo string, lote int, linha int, texto string")


def raw_inputs(spark: SparkSession, customers: dict, products: dict, stores: dict, sales: dict, codes=None) -> RawInputs:
    if codes is None:
        codes = spark.createDataFrame([("PE", "Pernambuco", "Brasil")], "sigla string, estado string, pais string")
    return RawInputs(
        line_table(spark, customers),
        line_table(spark, products),
        line_table(spark, stores),
        line_table(spark, sales),
        codes,
    )
