"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; :func:`run`
writes it as Parquet and hands the reread table on, so a failed run can go on from
the last stage written.  ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import contamination, curriculum, simhash, token_files, toxicity
from vitrine.llm.queries import END_ID, SCHEDULES, tokenizer_file
from vitrine.llm.work import new_path, saved


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__name``, a number made from a whole row; ids may be missing or repeat."""
    return docs.withColumn("__name", F.xxhash64(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read as toxic; all columns stay as they are."""
    grammar = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = toxicity.score(docs.withColumnRenamed("score", "__own"), grammar).filter("score < 0.5")
    return kept.drop("score").withColumnRenamed("__own", "score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with near-equal fingerprints: that with the smallest id, or without one if none has an id.

    Different texts under one id are documents of their own; of rows with equal id and text any one stays.
    """
    names = {"__none": F.col("doc_id").isNull(), "__id": F.coalesce("doc_id", F.lit(0)), "__text": F.coalesce(F.xxhash64("text"), F.lit(0))}
    named = docs.withColumns(names)
    groups = simhash.near_duplicates(named.withColumn("__row", F.struct(*names)), key="__row", shingle=3, max_bits=2)
    kept = groups.filter("__row = component_id").select("__row.*").distinct()
    return named.join(kept, list(names), "left_semi").dropDuplicates(list(names)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    docs = _named(docs)
    found = contamination.contaminated(contamination.build_index(docs, key="__name"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.filter("n_hit > 0").select(F.col("key").alias("__name"))
    return docs.join(hit, "__name", "left_anti").drop("__name")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as its source's share asks for; no two may be equal in all columns."""
    return curriculum.mixed(_named(docs), SCHEDULES, key="__name").drop("__name")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to compressed files and return what these hold."""
    path = new_path(spark, "tokens")
    token_files.write(token_files.encode_texts(docs, tokenizer_file(), END_ID, id_bytes=2), path, id_bytes=2)
    return token_files.read(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", token_files.checksum("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
