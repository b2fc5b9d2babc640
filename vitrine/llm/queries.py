"""The corpus operators applied to whole tables of a folder, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import contamination, curriculum, hard_negatives, language_model, perspectives, quality, ranked_search, repeats, sentence_pieces, simhash, token_files, toxicity, urls
from vitrine.llm.work import new_path, saved

# Source weights over the course of training, dealt to the sources in turn; on average they weigh 5, 2 and 1.
SCHEDULES = [[(0.0, 2.5), (1.0, 7.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 1.5), (1.0, 0.5)]]

# Hosts, with their subdomains, and beginnings of paths; the longest that fits decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# The id that ends each document in the token files.
END_ID = 2


def tokenizer_file() -> str:
    """The tokenizer of the token files, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model_file() -> str:
    """The SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its group at two differing bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words such passages cover."""
    index = contamination.build_index(_table(spark, folder, "documents"))
    found = contamination.contaminated(index, _table(spark, folder, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in the curriculum's mix, when it is first due, and how many words come before it."""
    chosen = saved(curriculum.plan(_table(spark, folder, "documents"), SCHEDULES), "mix-plan")
    turns = curriculum.training_order(chosen).groupBy("row")
    found = turns.agg(F.sum("words").alias("in_mix"), F.min("due").alias("first_due"), F.min(F.col("upto") - F.col("words")).alias("words_before"))
    taken = F.coalesce("in_mix", F.lit(0).cast("long")).alias("taken")
    return chosen.join(found, "row", "left").select("doc_id", "size", "source_size", "target", taken, "first_due", "words_before")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and list what the files hold."""
    path = new_path(spark, "tokens")
    token_files.write(token_files.encode_texts(_table(spark, folder, "documents"), tokenizer_file(), END_ID, id_bytes=2), path, id_bytes=2)
    found = token_files.read(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", token_files.checksum("ids").alias("ids_crc32"))


def held_out(key: str, parts: int) -> Column:
    """One in ``parts`` documents, kept for measuring models: the crc32 of the key as text leaves no remainder."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    grammar = toxicity.learn(docs, _table(spark, folder, "labels"), lambda key: F.crc32(key.cast("string").cast("binary")) % 5 != 0)
    found = toxicity.score(docs.select("doc_id", "text"), grammar)
    return found.select("doc_id", F.coalesce(held_out("doc_id", 5), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return perspectives.rotated(_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the basic rules and the threshold table."""
    rows = quality.measured(_table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    failed = (q.n_words < 20) | (100 * q.n_repeat_words > 30 * q.n_words)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *[q[c].alias(c) for c in counts], failed.alias("base_failed"), (~failed & quality.within()).alias("kept"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be used, by rule or by the trees that learned from the rules."""
    return urls.judged(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    found = repeats.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a hidden Markov model of nine tenths of them, and under plain word counts."""
    found = language_model.scores(_table(spark, folder, "documents"), lambda key: F.crc32(key.cast("string").cast("binary")) % 10 != 0)
    return found.withColumn("held_out", F.coalesce(held_out("doc_id", 10), F.lit(False)))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, with begin and end ids, and the text decoded from them."""
    encoded = sentence_pieces.encode_texts(_table(spark, folder, "documents"), piece_model_file())
    found = sentence_pieces.decode_texts(encoded, piece_model_file())
    return found.select(
        F.col("key").alias("doc_id"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    found = ranked_search.search(ranked_search.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), 50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score nearly as high as the best of the same label, for one in a hundred rows.

    One row in seven has its label shifted, so that near rows differ in label.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = _table(spark, folder, "embeddings").withColumn("label", shifted)
    found = hard_negatives.mine(hard_negatives.whole_vectors(table, "vec_id", "label", "embedding", 256), F.col("key") % 100 == 0)
    return found.select(*[F.col(c).alias(f"{c}_id") if c in ("anchor", "positive", "negative") else c for c in found.columns])
