"""CSV records whose quoted fields may hold line breaks.

A line break belongs to a field when an odd number of quotes precedes it in its file.
Lines arrive as a line table (see :mod:`vitrine.sources.lines`) in any order and division.
Blocks of consecutive lines count their quotes apart, and a running total over the blocks
says for each line whether a field is still open, so no file passes through one task.

A file sent again in a later batch is a file of its own: ``arquivo`` and ``lote`` name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import sized_broadcast
from vitrine.operators.prefix import count_before
from vitrine.sources.lines import LINE_COLUMNS, csv_lines, split_fields

DELIVERY = ("arquivo", "lote")


def _require(holds: Column, problem: str, linha: str = "linha") -> Column:
    """A filter that is true where ``holds``, and fails the job elsewhere, naming the record."""
    where = F.concat(F.lit(f"{problem}: "), F.col("arquivo"), F.lit(":"), F.col(linha).cast("string"))
    return F.when(holds, F.lit(True)).otherwise(F.raise_error(where))


def joined_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record, in the columns of a line table: its first line's number and its whole text.

    Lines of one record are joined by line feeds.  Empty lines outside quotes are no
    records.  A quote that is never closed fails the job.
    """
    quotes = F.length("texto") - F.length(F.replace("texto", F.lit('"'), F.lit("")))
    turns = F.pmod(quotes, F.lit(2)) == 1  # the line opens or closes a field that spans lines
    numbered = count_before(lines.select(*LINE_COLUMNS), turns, "__turns", DELIVERY, "linha")
    # Opening lines have an even number of turns before them, and all further lines of
    # their record the next odd one; half of it numbers the records that span lines.
    spans = turns | (F.pmod("__turns", F.lit(2)) == 1)
    whole = numbered.filter(~spans & (F.col("texto") != "")).select(*LINE_COLUMNS)
    parts = numbered.filter(spans).groupBy(*DELIVERY, F.floor(F.col("__turns") / 2).alias("__record"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("linha", "texto"))), lambda x: x["texto"]), "\n")
    long = parts.agg(F.min("linha").alias("linha"), text.alias("texto"), F.count_if(turns).alias("__turns"))
    return whole.unionByName(long.filter(_require(F.col("__turns") == 2, "CSV quote never closed")).select(*LINE_COLUMNS))


def parse_multiline(lines: DataFrame, returns: bool = False) -> DataFrame:
    """CSV records with their own file's header: ``arquivo, lote, linha, header, fields``.

    The first record of a file is its header, and a record wider than it fails the job.
    With ``returns``, a carriage return at a record's end belongs to the line break.
    """
    records = joined_records(lines)
    if returns:
        records = records.withColumn("texto", F.regexp_replace("texto", "\r\\z", "")).filter(F.col("texto") != "")
    first = records.groupBy(*DELIVERY).agg(F.min(F.struct("linha", "texto")).alias("__first"))
    heads = first.select(*DELIVERY, F.col("__first.linha").alias("__head"), split_fields(F.col("__first.texto")).alias("header"))
    body = records.join(sized_broadcast(heads), list(DELIVERY)).filter(F.col("linha") > F.col("__head"))
    found = body.select(*DELIVERY, "linha", "header", split_fields(F.col("texto")).alias("fields"))
    return found.filter(_require(F.size("fields") <= F.size("header"), "CSV record wider than its header"))


def read_csv_records(spark: SparkSession, path: str, lote: int | None = None) -> DataFrame:
    """Records of the CSV text files under ``path``, as :func:`parse_multiline` gives them.

    Large files are read in several splits, wherever these fall; batches are as for :func:`csv_lines`.
    """
    return parse_multiline(csv_lines(spark, path, lote, keep_returns=True), returns=True)
