"""Value rules of the cleaning expressions, including odd spreadsheet text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vitrine.functions import cleaning as c
from vitrine.functions.measures import pct, ratio


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money(spark):
    values = ["2278.,8", "150.50", None, "invalido", "1,5", "1.234,56", "n/d", "R$ 10,00", "inf", "1_000", "-",
              " 1299.90 ", "1299.905", "-0.005", ".5", "7.", "1e5", "99999999999999999"]
    assert one_column(spark, values, c.parse_money) == [
        D("2278.80"), D("150.50"), None, None, None, None, None, None, None, None, None,
        D("1299.90"), D("1299.91"), D("-0.01"), D("0.50"), D("7.00"), None, None,
    ]


def test_ids(spark):
    values = ["7", "7.0", " 7 ", "\t7 ", "7.5", "abc", "?", "-", "", None, "-3", "7.", "99999999999", "12.00"]
    assert one_column(spark, values, c.parse_id) == [7, 7, 7, 7, None, None, None, None, None, None, -3, 7, None, 12]


def test_quantities(spark):
    values = ["2", "2.9", "-2.5", "-1", "dois", "", None, " 3 ", ".5", "99999999999"]
    assert one_column(spark, values, c.parse_quantity) == [2, 2, -2, -1, 0, 0, 0, 3, 0, 0]


def test_dates(spark):
    values = ["2022-01-03", "2022-01-03 00:00:00", " 2022-01-03", "2022-02-30", "03/01/2022", "", None]
    assert one_column(spark, values, c.parse_date) == [
        dt.date(2022, 1, 3), dt.date(2022, 1, 3), dt.date(2022, 1, 3), None, None, None, None,
    ]


def test_white_space_is_not_trimmed_apart(spark):
    """The patterns take white space along, which is cheaper than trimming every value first."""
    df = spark.createDataFrame([("\u00a07\u2003",)], "v string").select(*[fn(F.col("v")) for fn in (c.parse_id, c.parse_quantity, c.parse_money)])
    assert "trim(" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert list(df.first()) == [7, 7, D("7.00")]


def test_gender(spark):
    values = ["M", "F", "Masculino", "Feminino", "MASCULINO", " feminino ", "m", "\tf", "X", "Outro", "NÃO INFORMADO", None]
    assert one_column(spark, values, c.standardize_gender) == [
        "Masculino", "Feminino", "Masculino", "Feminino", "Masculino", "Feminino", "Masculino", "Feminino",
        None, None, None, None,
    ]


def test_text_defaults(spark):
    assert one_column(spark, [" Recife ", None, "   "], c.default_then_strip) == ["Recife", "Não Informado", ""]
    assert one_column(spark, [" Brasil", None, "  "], c.strip_or_default) == ["Brasil", "Não Encontrado", "Não Encontrado"]


@pytest.mark.parametrize(
    "n,d,expected",
    [("1", "3", "33.33"), ("2", "3", "66.67"), ("-1", "8", "-12.50"), ("1", "-8", "-12.50"), ("0", "5", "0.00"),
     ("5", "0", None), ("0.005", "1", "0.50"), ("0.00005", "1", "0.01"), ("-0.00005", "1", "-0.01")],
)
def test_pct_rounds_half_away_from_zero(spark, n, d, expected):
    df = spark.createDataFrame([(D(n), D(d))], "n decimal(25,5), d decimal(25,5)")
    got = df.select(pct(F.col("n"), F.col("d"))).first()[0]
    assert got == (None if expected is None else D(expected))


def test_ratio(spark):
    df = spark.createDataFrame([(D("362.00"), 4), (D("-40.00"), 1), (D("1.00"), 3), (D("0.05"), 2), (D("1"), 0)],
                               "n decimal(25,2), c bigint")
    assert [r[0] for r in df.select(ratio(F.col("n"), F.col("c"))).collect()] == [
        D("90.50"), D("-40.00"), D("0.33"), D("0.03"), None,
    ]
