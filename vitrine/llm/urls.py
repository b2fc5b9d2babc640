"""Allow or block web addresses: by rules, and beyond them by boosted trees.

The addresses that a rule decides are the labelled examples; trees learn from their
lexical features and judge all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.work import saved

# Labelled addresses to learn from: those whose hash is lowest.
SAMPLE_ROWS = 20_000

FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "hyphens", "entropy", "parameters", "suffix_log_count", "suffix_mean_length"]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (``host/path``, verdict) that fits: its host or a subdomain, and a path that begins with its path."""
    out = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits a character, from the text's own character frequencies."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.greatest(F.char_length(text), F.lit(1))
    share = F.transform(F.array_distinct(letters), lambda c: (F.char_length(text) - F.char_length(F.replace(text, c))) / n)
    return F.aggregate(share, F.lit(0.0), lambda a, p: a - p * F.log2(p))


def lexical_features(pages: DataFrame, url: str = "url", host: str = "host", path: str = "path") -> DataFrame:
    """``pages`` with the columns of FEATURES; ``suffix`` is the last two parts of the host, counted over all pages."""
    u = F.coalesce(F.col(url), F.lit(""))
    rows = pages.withColumn("suffix", F.substring_index(host, ".", -2))
    suffixes = rows.groupBy("suffix").agg(F.log1p(F.count(F.lit(1))).alias("suffix_log_count"), F.avg(F.length(path)).alias("suffix_mean_length"))
    return rows.join(suffixes, "suffix").withColumns(
        {
            "url_length": F.length(u),
            "host_length": F.length(host),
            "path_length": F.length(path),
            "host_depth": F.size(F.split(host, r"\.")),
            "path_depth": F.size(F.split(path, "/")),
            "digit_share": F.regexp_count(u, F.lit("[0-9]")) / F.greatest(F.length(u), F.lit(1)),
            "hyphens": F.regexp_count(host, F.lit("-")),
            "entropy": _entropy(u),
            "parameters": F.regexp_count(u, F.lit("[?&][^=&#]*=")),
        }
    )


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", trees: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(key, host, path, rule, verdict)`` for each row of ``pages``.

    ``rule`` is the rule that decides, or null where the trees do.  At most ``sample_rows``
    addresses teach the trees.  If the rules' addresses are all of one verdict, or
    none, everything else is allowed.  Null addresses, and those without ``://``, have
    an empty host and path.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    rows = lexical_features(rows.withColumn("verdict", verdict))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    labelled = rows.filter("rule is not null").select("features", (F.col("verdict") == "block").cast("double").alias("label"), "url", "key")
    labelled = saved(labelled.orderBy(F.xxhash64("url"), "url", "key").limit(sample_rows).select("features", "label"), "labelled-urls")
    if labelled.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(labelled)
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("prediction", F.lit(0.0))
    learned = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    return rows.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))
