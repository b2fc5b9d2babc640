"""Quality rules: a table of thresholds on ratios, compiled into one projection.

Everything is built from Spark's own functions, so the rules run inside the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x09-\x0D\x20]+"
WINDOW = 8

# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = "the of and to a in is that it for as with was on be by are this der die und das den zu von mit sich des für ist im dem nicht ein eine auf de la le et les des en un une du que est dans qui par au el los del las por con se no lo su".split()

# Ratio, least and most value allowed; None sets no bound.
THRESHOLDS: Sequence[tuple[str, float | None, float | None]] = (
    ("chars_per_word", 2.0, 14.0),
    ("marks_per_word", None, 0.5),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that the array holds at least twice."""

    def runs(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))
        return F.when(F.size(h) >= window, each).otherwise(F.array().cast("array<bigint>"))

    def covered(run: Column) -> Column:
        # Equal runs become neighbours; their positions, in order, tell how far each reaches before the next begins.
        ordered = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = F.transform(s, lambda x, k: F.when((x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i))
            return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

        def total(p: Column) -> Column:
            reach = F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window))))
            return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

        return _let(_let(ordered, positions), total)

    def count(run: Column) -> Column:
        return F.when(F.size(F.array_distinct(run)) == F.size(run), F.lit(0)).otherwise(covered(run))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality`` of counts and ratios of ``text``.

    Words are separated by white space; lines by line feeds.  A null or empty text
    has zero words, and ratios of 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("__words", F.filter(F.split(value, SPACE), lambda w: w != ""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))
    w = F.col("__words")
    counted = words.withColumn(
        "__counts",
        F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(value, F.lit("!!")).cast("long").alias("n_shouts"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        ),
    ).drop("__words")
    c = F.col("__counts")
    n = F.greatest(c.n_words, F.lit(1))
    return counted.withColumn(
        "quality",
        F.struct(
            c.n_words.alias("n_words"),
            c.word_chars.alias("word_chars"),
            c.n_symbols.alias("n_symbols"),
            c.lines.again.cast("long").alias("n_dup_lines"),
            c.n_repeat_words.alias("n_repeat_words"),
            (c.word_chars / n).alias("chars_per_word"),
            ((c.n_symbols + c.n_shouts) / n).alias("marks_per_word"),
            (c.n_stop_words / n).alias("stop_word_share"),
            (c.lines.again / F.greatest(c.lines.n, F.lit(1))).alias("repeated_line_share"),
        ),
    ).drop("__counts")


def within(thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS, quality: str = "quality") -> Column:
    """True where every ratio of the struct lies within its bounds."""
    out = F.lit(True)
    for ratio, low, high in thresholds:
        value = F.col(quality)[ratio]
        if low is not None:
            out &= value >= low
        if high is not None:
            out &= value <= high
    return out
