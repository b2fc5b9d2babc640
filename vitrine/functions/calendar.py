"""Calendar attributes of the day-grain time dimension, with Portuguese labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first (Spark's weekday() is 0 for Monday).
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)

# Month names, January first.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Half-year and quarter labels; the sign is the masculine ordinal indicator U+00BA.
HALF_LABELS = ("1º Semestre", "2º Semestre")
QUARTER_LABELS = ("1º Trimestre", "2º Trimestre", "3º Trimestre", "4º Trimestre")

TIME_COLUMNS = (
    "sk_tempo",
    "data",
    "ano",
    "mes",
    "dia",
    "trimestre",
    "nome_dia_semana",
    "nome_mes",
    "semestre",
    "nome_trimestre",
)


def date_key(d: Column) -> Column:
    """Integer YYYYMMDD key of a date; key order equals date order."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def _label(labels: tuple[str, ...], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), one_based_index)


def half_label(month: Column) -> Column:
    return F.when(month <= 6, F.lit(HALF_LABELS[0])).otherwise(F.lit(HALF_LABELS[1]))


def quarter_label(quarter: Column) -> Column:
    return _label(QUARTER_LABELS, quarter)


def calendar_columns(d: Column) -> list[Column]:
    """The ten time-dimension columns of a date column, in stored order."""
    return [
        date_key(d).cast("int").alias("sk_tempo"),
        d.alias("data"),
        F.year(d).alias("ano"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        _label(WEEKDAY_NAMES, F.weekday(d) + 1).alias("nome_dia_semana"),
        _label(MONTH_NAMES, F.month(d)).alias("nome_mes"),
        half_label(F.month(d)).alias("semestre"),
        quarter_label(F.quarter(d)).alias("nome_trimestre"),
    ]
