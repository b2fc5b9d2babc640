"""Tunables read from the Spark session, with defaults sized for large clusters.

All are ordinary Spark SQL settings, so a job can change them with
``spark.conf.set`` or ``--conf`` without code changes.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# A dimension (or other lookup side) is broadcast only when its row count is at
# most this; larger sides take a shuffle join with hot keys split off.
BROADCAST_MAX_ROWS = "spark.vitrine.broadcastMaxRows"
# Rows per numbering block when numbering rows 1..N in source order.
NUMBERING_BLOCK_ROWS = "spark.vitrine.numberingBlockRows"
# A join key is "hot" when it holds at least this share of the probe side.
HOT_KEY_SHARE = "spark.vitrine.hotKeyShare"
# Fraction of the probe side sampled to find hot keys.
HOT_KEY_SAMPLE = "spark.vitrine.hotKeySample"

_DEFAULTS = {
    BROADCAST_MAX_ROWS: "2000000",
    NUMBERING_BLOCK_ROWS: "131072",
    HOT_KEY_SHARE: "0.002",
    HOT_KEY_SAMPLE: "0.02",
}


def get_int(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, _DEFAULTS[key]))


def get_float(spark: SparkSession, key: str) -> float:
    return float(spark.conf.get(key, _DEFAULTS[key]))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a session with a local master, whose one
    machine is the whole cluster, gets a fresh temporary folder when none is
    named; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and sc.master.startswith("local"):
            named = tempfile.mkdtemp(prefix="run-")
        if named:
            sc.setCheckpointDir(named)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d
