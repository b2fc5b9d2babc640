"""Join helpers that stay safe when a side is large or a key is hot.

* :func:`sized_broadcast` broadcasts a side only after counting it against a
  row bound; beyond the bound the planner keeps a shuffle join.
* :func:`lookup` is a left join of a large probe side to a side with a unique
  key.  Small lookup sides are broadcast; otherwise one shuffle join takes all
  rows.  The hot keys of the probe side are found on a sample and their rows,
  like those with a null key, are dealt over many tasks by a salt; only the
  (bounded) lookup rows of hot keys are repeated, one for each salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vitrine import config
from vitrine.config import checkpoint_dir

# Parts into which the rows of a hot or null key are dealt.
SALTS = 256
# 2 to this power consecutive keys have their values in one array.
PLACE_BITS = 12
# Places in such arrays that take no more memory than one broadcast row.
PLACES_PER_ROW = 16


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, never assumed)."""
    if max_rows is None:
        max_rows = config.get_int(df.sparkSession, config.BROADCAST_MAX_ROWS)
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within the bound, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, share: float | None = None, sample: float | None = None) -> list:
    """Keys holding at least ``share`` of ``df``'s rows, estimated on a sample.

    At most ``1 / share`` keys can qualify, so the list is bounded whatever the
    data size.  Which keys are called hot only decides the join path a row
    takes, never its result.
    """
    spark = df.sparkSession
    share = share if share is not None else config.get_float(spark, config.HOT_KEY_SHARE)
    sample = sample if sample is not None else config.get_float(spark, config.HOT_KEY_SAMPLE)
    picked = df.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).sample(fraction=sample, seed=17)
    total = picked.count()
    if total == 0:
        return []
    threshold = max(2, int(share * total))
    limit = int(1 / share) + 1
    rows = (
        picked.groupBy("k")
        .count()
        .filter(F.col("count") >= threshold)
        .orderBy(F.col("count").desc(), F.col("k"))
        .limit(limit)
        .collect()
    )
    return [r["k"] for r in rows]


def hot_keys_of(df: DataFrame, keys: Sequence[str], share: float | None = None, sample: float | None = None) -> dict[str, list]:
    """:func:`hot_keys` for several columns from one sampled pass over ``df``."""
    if not keys:
        return {}
    spark = df.sparkSession
    share = share if share is not None else config.get_float(spark, config.HOT_KEY_SHARE)
    sample = sample if sample is not None else config.get_float(spark, config.HOT_KEY_SAMPLE)
    picked = df.select(*keys).sample(fraction=sample, seed=17)
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("c"), F.col(k).cast("string").alias("v")) for k in keys]))
    counts = picked.select(pairs.alias("p")).select("p.c", "p.v").filter(F.col("v").isNotNull()).groupBy("c", "v").count()
    totals = {r["c"]: r["n"] for r in counts.groupBy("c").agg(F.sum("count").alias("n")).collect()}
    limit = int(1 / share) + 1
    wanted = F.lit(False)
    for k, total in totals.items():
        wanted = wanted | ((F.col("c") == k) & (F.col("count") >= max(2, int(share * total))))
    out: dict[str, list] = {k: [] for k in keys}
    for r in counts.filter(wanted).orderBy(F.col("count").desc(), F.col("v")).collect():
        if len(out[r["c"]]) < limit:
            out[r["c"]].append(_from_text(r["v"], df.schema[r["c"]].dataType))
    return out


def _from_text(v: str, dtype):
    """A key value back from its text form (keys are integers or text)."""
    from pyspark.sql.types import IntegralType

    return int(v) if isinstance(dtype, IntegralType) else v


def key_places(side: DataFrame, key: str, columns: Sequence[Column | str], max_rows: int | None = None) -> DataFrame | None:
    """The whole-number ``columns`` of ``side`` as arrays in which a key's place is its value's index.

    One row holds the values of 4,096 consecutive keys, so numbers given one after the other take
    a few bytes each.  None when keys or values aren't whole numbers, a key occurs twice, or the
    keys lie so far apart that the arrays would take more memory than ``max_rows`` broadcast rows.
    """
    spark = side.sparkSession
    if max_rows is None:
        max_rows = config.get_int(spark, config.BROADCAST_MAX_ROWS)
    values = side.select(F.col(key).alias("__key"), *columns).filter(F.col("__key").isNotNull())
    names = values.columns[1:]
    most = max_rows * PLACES_PER_ROW >> PLACE_BITS
    if not most or not all(isinstance(f.dataType, IntegralType) for f in values.schema):
        return None
    block, place = _block_and_place(F.col("__key"))
    if values.select(block).distinct().limit(most + 1).count() > most:
        return None
    checkpoint_dir(spark)
    entries = values.groupBy(block.alias("__block")).agg(F.sort_array(F.collect_list(F.struct(place.alias("__place"), *names))).alias("__entries"))

    def placed(name: str) -> Column:
        def with_gap(e: Column, i: Column) -> Column:
            gap = e["__place"] - F.coalesce(F.get("__entries", i - 1)["__place"], F.lit(-1)) - 1
            return F.concat(F.array_repeat(F.lit(None).cast(values.schema[name].dataType), gap), F.array(e[name]))

        return F.flatten(F.transform("__entries", with_gap)).alias(name)

    last = F.get("__entries", F.size("__entries") - 1)["__place"]
    blocks = entries.select("__block", last.alias("__last"), *[placed(n) for n in names]).checkpoint()
    repeated = blocks.filter(F.size(names[0]) != F.col("__last") + 1)
    return blocks.drop("__last") if repeated.isEmpty() else None


def _block_and_place(key: Column) -> tuple[Column, Column]:
    """The array that holds a key's value, and the index in it."""
    number = key.cast("bigint")
    return F.shiftright(number, PLACE_BITS), number.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("bigint")).cast("int")


def lookup(
    probe: DataFrame,
    side: DataFrame,
    probe_key: str,
    side_key: str,
    columns: Sequence[Column | str],
    max_rows: int | None = None,
    hot: list | None = None,
    small: bool | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Left join ``probe`` to ``side`` (unique ``side_key``), adding ``columns``.

    The probe row count never changes; a null or unmatched key gives nulls.
    ``hot`` may pass the probe's hot keys, ``small`` the outcome of :func:`fits_broadcast` and
    ``places`` that of :func:`key_places` for ``side`` when they are known already.
    """
    lk, salt, side_salt = "__lookup_key", "__salt", "__lookup_salt"
    s = side.select(F.col(side_key).alias(lk), *columns)
    if small is None:
        small = fits_broadcast(s, max_rows)
    if small:
        return probe.join(F.broadcast(s), probe[probe_key] == s[lk], "left").drop(lk)

    if places is None and hot is None and isinstance(probe.schema[probe_key].dataType, IntegralType):
        places = key_places(s, lk, s.columns[1:], max_rows)
    if places is not None:
        block, place = _block_and_place(F.col(probe_key))
        found = [F.get(places[c], place).alias(c) for c in s.columns[1:]]
        return probe.join(F.broadcast(places), block == places["__block"], "left").select(*[probe[c] for c in probe.columns], *found)

    if hot is None:
        hot = hot_keys(probe, probe_key)
    # The salt follows from the row itself, so a task that runs again deals its rows alike.
    key = F.col(probe_key)
    dealt = F.when(key.isNull() | key.isin(hot), F.pmod(F.xxhash64(*probe.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    copies = F.when(F.col(lk).isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = probe.withColumn(salt, dealt)
    spread = s.withColumn(side_salt, F.explode(copies))
    return salted.join(spread, (salted[probe_key] == spread[lk]) & (salted[salt] == spread[side_salt]), "left").drop(lk, salt, side_salt)
