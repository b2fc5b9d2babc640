"""The location dimension: distinct (city, state) pairs of the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup
from vitrine.operators.ordering import dense_number


def location_dimension(stores: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per distinct (cidade, estado) of ``stores``, compared exactly.

    ``sk_localizacao`` numbers the pairs in order of their smallest
    ``sk_loja``; ``pais`` is that store's country; ``sigla_estado`` is the
    code whose state name equals the pair's state exactly, else null.
    """
    pairs = stores.groupBy("cidade", "estado").agg(F.min(F.struct("sk_loja", "pais")).alias("first"))
    pairs = pairs.select("cidade", "estado", F.col("first.sk_loja").alias("__sk"), F.col("first.pais").alias("pais"))
    numbered = dense_number(pairs, "sk_localizacao", order=("__sk",))
    codes = state_codes.select(F.col("estado").alias("__estado"), F.col("sigla").alias("sigla_estado"))
    with_codes = lookup(numbered, codes, "estado", "__estado", ["sigla_estado"])
    return with_codes.select(
        F.col("sk_localizacao").cast("int").alias("sk_localizacao"), "cidade", "estado", "sigla_estado", "pais"
    )
