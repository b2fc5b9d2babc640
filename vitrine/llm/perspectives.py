"""A dialogue of several speakers as training text for each of them.

For every participant the dialogue is rendered with that speaker as the assistant
and all others as named users; only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.work import saved

# A dialogue is one text unless it has more turns than this.  A turn counts once more for each
# so many bytes of text, so parts of a longer dialogue are bounded in size too.
PART_TURNS = 1024
TURN_BYTES = 1 << 13
# Parts of a dialogue that meet its participants in one task.
BAND_PARTS = 16


def _placed(said: DataFrame) -> DataFrame:
    """Add ``place``: how many turns of the dialogue come before, long ones counting more than once.

    Rows are ordered over all tasks, so neither a long dialogue nor many equal turns meet in one.
    """
    order = ["said.turn", "said.speaker", "said.text", "id"]
    ranged = said.withColumn("id", F.monotonically_increasing_id()).repartitionByRange("__dialogue", *order)
    ranged = saved(ranged.withColumn("range", F.spark_partition_id()), "turns")

    def before(window: Window) -> Column:
        return F.coalesce(F.sum("takes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    rows = ranged.withColumn("takes", 1 + F.floor(F.octet_length("said.text") / TURN_BYTES))
    # One row for each range that a dialogue touches.
    ranges = rows.groupBy("__dialogue", "range").agg(F.sum("takes").alias("takes"))
    earlier = before(Window.partitionBy("__dialogue").orderBy("range")).alias("earlier")
    ranges = ranges.select(F.col("__dialogue").alias("__of"), F.col("range").alias("__range"), earlier)
    rows = rows.withColumn("own", before(Window.partitionBy("range", "__dialogue").orderBy(*order)))
    found = rows.join(ranges, F.col("__dialogue").eqNullSafe(F.col("__of")) & (F.col("range") == F.col("__range")))
    return found.select("__dialogue", "said", (F.col("earlier") + F.col("own")).alias("place"))


def rotated(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """``(dialogue, perspective, part, text, segments)``: one row for each participant of a dialogue.

    ``segments`` splits ``text`` into pieces with a flag ``train``, true for what the
    participant says and the mark that ends it.  Only a dialogue of more than ``part_turns``
    turns, or of very long ones, falls into several parts, which follow each other by number.
    A null speaker is called "unknown", a null text is empty; turns without a number
    come first; equal numbers are ordered by speaker and text, and repeated rows stay.
    A participant's name loses the characters that delimit headers.
    """
    name = F.regexp_replace(F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")), r"[<>|\n]", " ")
    said = turns.select(
        F.col(dialogue).alias("__dialogue"),
        F.struct(F.col(turn).alias("turn"), name.alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"),
    )
    # Parts first, then one copy of a part for each participant.
    placed = _placed(said).withColumn("part", F.floor(F.col("place") / part_turns).cast("long"))
    band = F.floor(F.col("part") / BAND_PARTS)
    parts = placed.groupBy("__dialogue", "part").agg(F.sort_array(F.collect_list("said")).alias("said")).withColumn("band", band)
    people = said.select("__dialogue", "said.speaker").distinct()
    bands = placed.select(F.col("__dialogue").alias("__same"), band.alias("__band")).distinct()
    people = people.join(bands, F.col("__dialogue").eqNullSafe(F.col("__same"))).select(F.col("__dialogue").alias("__of"), F.col("speaker").alias("perspective"), "__band")
    seen = parts.join(people, F.col("__dialogue").eqNullSafe(F.col("__of")) & (F.col("band") == F.col("__band")))
    mine = F.col("perspective")
    pieces = F.flatten(
        F.transform(
            "said",
            lambda x: F.array(
                F.struct(
                    F.when(x.speaker == mine, F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit("<|user "), x.speaker, F.lit("|>\n"))).alias("text"),
                    F.lit(False).alias("train"),
                ),
                F.struct(F.concat(x.text, F.lit("<|end|>\n")).alias("text"), (x.speaker == mine).alias("train")),
            ),
        )
    )
    return seen.select(F.col("__dialogue").alias(dialogue), "perspective", "part", pieces.alias("segments")).select(
        dialogue, "perspective", "part", F.array_join(F.transform("segments", lambda s: s.text), "").alias("text"), "segments"
    )
