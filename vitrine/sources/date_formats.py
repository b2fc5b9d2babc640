"""The date format of each delivered file, found from all its values.

Programs of different shops write dates differently and don't say how.  One value such as
03/04/2023 tells nothing, but a whole file does, unless it only has days up to the 12th.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cleaning import strip

# Format name, its pattern for Spark, and the exact form of a value.
DATE_FORMATS = {
    "YYYY-MM-DD": ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    "DD/MM/YYYY": ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    "MM/DD/YYYY": ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
}


def dated(text: Column, name: str) -> Column:
    """The date that ``text``, without surrounding white space, names in the format ``name``; null if it doesn't fit."""
    pattern, form = DATE_FORMATS[name]
    value = strip(text)
    return F.when(value.rlike(form), F.try_to_date(value, pattern))


def dated_as(text: Column, formato: Column) -> Column:
    """The date that ``text`` names in its own row's ``formato``."""
    return F.coalesce(*[F.when(formato == name, dated(text, name)) for name in DATE_FORMATS])


def file_date_formats(records: DataFrame, column: str = "data_venda") -> DataFrame:
    """For each file (``arquivo, lote``): its records, the format that most dates fit, and the dates' span.

    ``formato`` is null where several formats share the highest count or none fits any value.
    """
    fits = {name: dated(F.col(column), name) for name in DATE_FORMATS}
    found = [F.struct(F.count(d).alias("n"), F.lit(name).alias("formato"), F.min(d).alias("primeira"), F.max(d).alias("ultima")) for name, d in fits.items()]
    files = records.groupBy("arquivo", "lote").agg(F.count(F.lit(1)).alias("registros"), F.array(*found).alias("__all"))
    most = F.array_max(F.transform("__all", lambda x: x["n"]))
    best = F.filter("__all", lambda x: (x["n"] == F.col("__most")) & (x["n"] > 0))
    files = files.withColumn("__most", most).withColumn("__best", best)
    one = F.when(F.size("__best") == 1, F.get("__best", F.lit(0)))
    return files.select(
        "arquivo",
        "lote",
        "registros",
        one["formato"].alias("formato"),
        F.coalesce(one["n"], F.lit(0)).cast("bigint").alias("datas_validas"),
        one["primeira"].alias("primeira_data"),
        one["ultima"].alias("ultima_data"),
    )
