"""CSV records from line tables.

Raw files arrive as line tables: one row per physical line with the file name
``arquivo``, its load batch ``lote``, the line number ``linha`` (from 1, no
gaps) and the text ``texto``.  Parsing is a narrow, per-line job: each line is
split into fields with a quote-aware expression and paired with its own
file's header, so files with different column orders are read by name.

Dialect: comma separated, ``"`` quoting with doubled quotes inside, no field
spanning lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.cleaning import strip
from vitrine.operators.joins import sized_broadcast

LINE_COLUMNS = ("arquivo", "lote", "linha", "texto")

# Field values that spreadsheet exports write for "missing" (matched exactly,
# case and spaces included); the empty field is missing too.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One field with the comma before it, on a line prefixed by a comma: a quoted
# field (doubled quotes inside) or anything up to the next comma.  Every match
# consumes its comma, so empty fields are matched too, in linear time.  The
# possessive quantifiers keep the matcher from recursing, so a field may have any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

# Consecutive lines that stay together when lines are dealt out anew, and the parts dealt for each core.
DEALT_LINES = 1024
PARTS_PER_CORE = 3


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a line table stored as ``{folder}/{table}.parquet``.

    A table stored in fewer splits than the cluster has cores is spread over
    all of them (a plain round-robin exchange); large tables keep their
    file splits and take no extra exchange.
    """
    df = spark.read.parquet(f"{folder}/{table}.parquet").select(*LINE_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def spread_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt over all cores if the largest split holds a quarter more than a core's share, else as they are.

    The files of one load batch are often neighbours in their table, so few tasks would parse the
    whole batch.  How the lines lie is counted first, without reading their text.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    splits = lines.select(F.spark_partition_id().alias("__split")).groupBy("__split").count()
    total, largest = splits.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if largest <= DEALT_LINES or 4 * largest * cores <= 5 * total:
        return lines
    return lines.repartition(PARTS_PER_CORE * cores, "arquivo", F.floor(F.col("linha") / DEALT_LINES))


def csv_lines(spark: SparkSession, path: str, lote: int | None = None, keep_returns: bool = False) -> DataFrame:
    """Line table of the CSV text files (UTF-8) under ``path``.

    All belong to load batch ``lote``; without it, each file's batch is in the name of
    its folder, ``lote=1`` and so on.  Only LF or CR LF ends a line; with ``keep_returns``
    the text keeps the CR, which quoted fields that span lines need.
    Large files are read in several splits.  A line's number is its place in its
    split plus the lines of the file's earlier splits, so no file passes through one
    task.  A byte order mark before the first line is dropped.  A path without any file fails.
    """
    files = spark.read.text(path, lineSep="\n")
    if not files.inputFiles():
        raise FileNotFoundError(f"no CSV files under {path}")
    split = ["__file", "__start"]
    text = files.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__at"),
        F.col("_metadata.file_name").alias("arquivo"),
        (F.col("lote") if lote is None else F.lit(lote)).cast("int").alias("lote"),
        (F.col("value") if keep_returns else F.regexp_replace("value", "\r\\z", "")).alias("texto"),
    )
    earlier = Window.partitionBy("__file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = text.groupBy(*split).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    splits = splits.select(*split, "__first", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__before"))
    linha = (F.col("__before") + F.col("__at") - F.col("__first") + 1).cast("int")
    first = F.when(linha == 1, F.regexp_replace("texto", "^\ufeff", "")).otherwise(F.col("texto"))
    return text.join(sized_broadcast(splits), split).select("arquivo", "lote", linha.alias("linha"), first.alias("texto"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _quoted_fields(line: Column) -> Column:
    """Fields of a line that has quotes, as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def split_fields(line: Column) -> Column:
    """array<string> of a CSV line's fields, outer quotes removed, ``""`` as ``"``.

    Lines without a quote (most of them) are simply cut at their commas.
    """
    return F.when(line.contains('"'), F.transform(_quoted_fields(line), _unquote)).otherwise(F.split(line, ",", -1))


def missing_as_null(value: Column) -> Column:
    """Null for an absent field, an empty one or a missing-value token."""
    return F.when(~value.isin(*[F.lit(t) for t in MISSING_TOKENS]), value)


def header_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """One row per file: ``arquivo``, ``hlinha`` and ``header`` (names as written).

    With ``header_line == 1`` the header is physical line 1.  Otherwise it is
    the ``header_line``-th line that is not empty (lines of commas count);
    the per-file window keeps only the first few lines of each file before
    the shuffle, so a very large file costs no more than a small one.
    """
    if header_line == 1:
        heads = lines.filter(F.col("linha") == 1).select("arquivo", "linha", "texto")
    else:
        w = Window.partitionBy("arquivo").orderBy("linha")
        heads = (
            lines.filter(F.col("texto") != "")
            .select("arquivo", "linha", "texto", F.row_number().over(w).alias("__n"))
            .filter(F.col("__n") <= header_line)
            .filter(F.col("__n") == header_line)
        )
    return heads.select("arquivo", F.col("linha").alias("hlinha"), split_fields(F.col("texto")).alias("header"))


def parse_records(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """CSV records of every file: ``arquivo, lote, linha, header, fields``.

    Every non-empty line after the file's header is a record, and a record
    wider than its header fails the job, as does a file whose header line isn't
    among ``lines``.  ``fields`` holds the text as split;
    :func:`field` turns missing values into null.
    """
    heads = header_lines(lines, header_line)
    body = lines.filter(F.col("texto") != "")
    headless = F.raise_error(F.concat(F.lit("CSV file without its header line: "), F.col("arquivo"))).cast("int")
    recs = body.join(sized_broadcast(heads), "arquivo", "left").filter(F.col("linha") > F.coalesce(F.col("hlinha"), headless))
    texto = F.col("texto")
    # A line without quotes has as many fields as commas and one more, so it isn't split for this test.
    within = F.call_function("substring_index", texto, F.lit(","), F.size("header"))
    too_wide = F.when(texto.contains('"'), F.size(_quoted_fields(texto)) > F.size("header")).otherwise(within != texto)
    place = F.concat(F.col("arquivo"), F.lit(":"), F.col("linha").cast("string"))
    failed = F.raise_error(F.concat(F.lit("CSV record wider than its header: "), place))
    return recs.filter(F.when(too_wide, failed).otherwise(F.lit(True))).select("arquivo", "lote", "linha", "header", split_fields(texto).alias("fields"))


def field(name: str, header: str = "header") -> Column:
    """Value of the field whose header name is ``name``; null when the file has
    no such column, the record is short, or the value is a missing token."""
    pos = (F.array_position(F.col(header), F.lit(name)) - 1).cast("int")
    return missing_as_null(F.get(F.col("fields"), pos))


def stripped_header(header: Column) -> Column:
    """Header names with surrounding Unicode white space removed."""
    return F.transform(header, strip)


def long_form(records: DataFrame) -> DataFrame:
    """One row per record and header column: ``arquivo, lote, linha, coluna, valor``."""
    return records.select(
        "arquivo",
        "lote",
        "linha",
        F.posexplode(F.col("header")).alias("__pos", "coluna"),
        "fields",
    ).select(
        "arquivo",
        "lote",
        "linha",
        "coluna",
        missing_as_null(F.get(F.col("fields"), F.col("__pos"))).alias("valor"),
    )
