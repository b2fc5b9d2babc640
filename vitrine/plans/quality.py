"""Data-quality checks of a stored mart.

Each check returns a small DataFrame of results; none changes the mart.
Checks against the fact first reduce it to its distinct keys (partial
aggregation absorbs hot keys), so orphan detection joins one row per key,
not one per sale.  Only when orphans exist is the fact itself joined to the
(usually tiny) set of orphan keys.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from vitrine.operators.joins import lookup
from vitrine.plans.star import Mart
from vitrine.schema import MART_SCHEMAS, NATURAL_KEYS, PRIMARY_KEYS, TABLES, TEXT_LIMITS, type_name

# Dimension tables and the fact column that refers to each.
FACT_KEYS = {
    "dim_cliente": "sk_cliente",
    "dim_produto": "sk_produto",
    "dim_loja": "sk_loja",
    "dim_tempo": "sk_tempo",
}
DEFAULT_MIN_ROWS = 1_145_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_row(df: DataFrame, name: str, violation: Column) -> DataFrame:
    v = F.count_if(violation).alias("violacoes")
    return df.agg(v).select(F.lit(name).alias("checagem"), "violacoes", (F.col("violacoes") == 0).alias("aprovado"))


def table_row_counts(mart: Mart) -> DataFrame:
    """Row count of each of the five tables."""
    tables = mart.tables()
    return _union(
        [tables[t].agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas") for t in TABLES]
    )


def check_measure_values(mart: Mart) -> DataFrame:
    """Fact rows with negative gross or net revenue, or no profit; negative profit is allowed."""
    f = mart.fato_vendas
    bad = (F.col("receita_bruta") < 0) | (F.col("receita_liquida") < 0) | F.col("lucro_bruto").isNull()
    return _check_row(f, "valores_medidas", F.coalesce(bad, F.lit(False)))


def check_null_keys(mart: Mart) -> DataFrame:
    bad = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FACT_KEYS.values()])
    return _check_row(mart.fato_vendas, "chaves_nulas", bad)


def check_negative_inputs(mart: Mart) -> DataFrame:
    bad = (F.col("preco_unitario") < 0) | (F.col("qtd_vendida") < 0)
    return _check_row(mart.fato_vendas, "entradas_negativas", F.coalesce(bad, F.lit(False)))


def check_min_volume(mart: Mart, minimo: int = DEFAULT_MIN_ROWS) -> DataFrame:
    n = mart.fato_vendas.agg(F.count(F.lit(1)).alias("linhas"))
    return n.select("linhas", F.lit(minimo).cast("bigint").alias("minimo"), (F.col("linhas") >= minimo).alias("aprovado"))


def orphan_key_counts(mart: Mart) -> DataFrame:
    """``dimensao, chave, linhas`` for every fact key that finds no dimension row.

    Each key column is read and counted on its own, map-side first, and the counts are
    anti-joined once against the union of the four dimensions' keys.  A null key is always an orphan.
    """
    counts = {d: mart.fato_vendas.groupBy(F.col(k).alias("chave")).agg(F.count(F.lit(1)).alias("linhas")) for d, k in FACT_KEYS.items()}
    keys = _union([df.select(F.lit(d).alias("dimensao"), "chave", "linhas") for d, df in counts.items()])
    stored = _union(
        [getattr(mart, d).select(F.lit(d).alias("dimensao"), F.col(k).alias("chave")) for d, k in FACT_KEYS.items()]
    ).filter(F.col("chave").isNotNull())
    return keys.join(stored.distinct(), ["dimensao", "chave"], "left_anti")


def check_foreign_keys(mart: Mart) -> DataFrame:
    """Orphan count of the fact against each dimension (a null key is an orphan)."""
    per_dim = orphan_key_counts(mart).groupBy("dimensao").agg(F.sum("linhas").alias("orfaos"))
    names = mart.fato_vendas.sparkSession.createDataFrame([(d,) for d in FACT_KEYS], "dimensao string")
    orfaos = F.coalesce(F.col("orfaos"), F.lit(0)).cast("bigint")
    return names.join(per_dim, "dimensao", "left").select("dimensao", orfaos.alias("orfaos"), (orfaos == 0).alias("aprovado"))


def dimension_matches(mart: Mart) -> DataFrame:
    """Every fact row's ``sk_venda`` with a match flag per dimension.

    Orphan keys of all four dimensions come from one pass
    (:func:`orphan_key_counts`).  A dimension without orphan keys needs no
    join (its flag is just "key not null"); otherwise the fact is joined to
    that dimension's orphan keys, which the join helper broadcasts when few.
    """
    f = mart.fato_vendas.select("sk_venda", *FACT_KEYS.values())
    orphans = orphan_key_counts(mart).filter(F.col("chave").isNotNull())
    with_orphans = {r["dimensao"] for r in orphans.select("dimensao").distinct().collect()}
    flags = []
    for dim, key in FACT_KEYS.items():
        name = "tem_" + dim.removeprefix("dim_")
        if dim not in with_orphans:
            flags.append(F.col(key).isNotNull().alias(name))
            continue
        miss = f"__miss_{dim}"
        keys = orphans.filter(F.col("dimensao") == dim).select(F.col("chave").alias(key), F.lit(True).alias(miss))
        f = lookup(f, keys, key, key, [miss])
        flags.append((F.col(key).isNotNull() & F.col(miss).isNull()).alias(name))
    return f.select("sk_venda", *flags)


def multi_left_join(mart: Mart) -> DataFrame:
    """Fact rows missing at least one dimension, with a flag per dimension."""
    m = dimension_matches(mart)
    return m.filter(~(F.col("tem_cliente") & F.col("tem_produto") & F.col("tem_loja") & F.col("tem_tempo")))


def check_any_orphan(mart: Mart) -> DataFrame:
    """Fact rows orphaned in at least one dimension, each row once."""
    return multi_left_join(mart).agg(F.count(F.lit(1)).alias("violacoes")).select(
        F.lit("orfaos_qualquer").alias("checagem"), "violacoes", (F.col("violacoes") == 0).alias("aprovado")
    )


def orphan_anti_join(mart: Mart) -> DataFrame:
    """One row per (fact row, dimension) where the fact's key finds no dimension row."""
    m = multi_left_join(mart)
    pairs = F.array(
        *[
            F.when(~F.col("tem_" + d.removeprefix("dim_")), F.lit(d))
            for d in FACT_KEYS
        ]
    )
    return m.select("sk_venda", F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("dimensao"))


def check_unique_keys(mart: Mart) -> DataFrame:
    """Distinct non-null values that occur in more than one row, per primary and natural key.

    Each table is read once.  Keys are whole numbers (dates count days), and a bitmap for
    every 32,768 of them shows whether a block of keys has more rows than values.  Only the
    keys of such blocks are counted one by one, so sound keys cause no shuffle of their own.
    """
    tables = mart.tables()
    order = ["dim_cliente", "dim_produto", "dim_tempo", "dim_loja", "fato_vendas"]
    columns = {t: [PRIMARY_KEYS[t], *([NATURAL_KEYS[t]] if t in NATURAL_KEYS else [])] for t in order}

    def number(t: str, c: str) -> Column:
        return (F.unix_date(c) if isinstance(tables[t].schema[c].dataType, DateType) else F.col(c)).cast("bigint")

    keys = _union([
        tables[t].select(F.explode(F.array(*[F.struct(F.lit(t).alias("tabela"), F.lit(c).alias("coluna"), number(t, c).alias("chave")) for c in cs])).alias("k")).select("k.*")
        for t, cs in columns.items()
    ]).filter(F.col("chave").isNotNull()).withColumn("bloco", F.bitmap_bucket_number("chave"))
    values = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("chave")))
    crowded = keys.groupBy("tabela", "coluna", "bloco").agg(F.count(F.lit(1)).alias("n"), values.alias("valores")).filter(F.col("n") > F.col("valores"))
    names = keys.sparkSession.createDataFrame([(t, c) for t, cs in columns.items() for c in cs], "tabela string, coluna string")
    if crowded.isEmpty():
        found = names.withColumn("duplicados", F.lit(0).cast("bigint"))
    else:
        again = keys.join(crowded.select("tabela", "coluna", "bloco"), ["tabela", "coluna", "bloco"], "left_semi")
        twice = again.groupBy("tabela", "coluna", "chave").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        counts = twice.groupBy("tabela", "coluna").agg(F.count(F.lit(1)).alias("duplicados"))
        found = names.join(counts, ["tabela", "coluna"], "left").fillna(0, ["duplicados"])
    return found.select("tabela", "coluna", "duplicados", (F.col("duplicados") == 0).alias("aprovado"))


def _per_column(mart: Mart, measures) -> DataFrame:
    """One aggregate per table, exploded to one row per column."""
    tables = mart.tables()
    out = []
    for t in TABLES:
        schema = MART_SCHEMAS[t]
        aggs, structs = [], []
        for pos, f in enumerate(schema.fields, start=1):
            cols = measures(f)
            for name, expr in cols.items():
                aggs.append(expr.alias(f"{f.name}__{name}"))
            structs.append(
                F.struct(
                    F.lit(pos).alias("posicao"),
                    F.lit(f.name).alias("coluna"),
                    F.lit(type_name(f.dataType)).alias("tipo"),
                    F.lit(f.nullable).alias("anulavel"),
                    *[F.col(f"{f.name}__{name}").cast("bigint").alias(name) for name in cols],
                )
            )
        agg = tables[t].agg(F.count(F.lit(1)).alias("__linhas"), *aggs)
        out.append(agg.select(F.lit(t).alias("tabela"), "__linhas", F.explode(F.array(*structs)).alias("c")))
    return _union(out)


def check_column_constraints(mart: Mart) -> DataFrame:
    """Not-null and text-length violations per column."""

    def measures(f):
        nulls = F.lit(0) if f.nullable else F.count_if(F.col(f.name).isNull())
        limit = TEXT_LIMITS.get(f.name)
        longs = F.lit(0) if limit is None else F.count_if(F.char_length(F.col(f.name)) > limit)
        return {"nulos": nulls, "longos": longs}

    p = _per_column(mart, measures)
    return p.select(
        "tabela",
        F.col("c.coluna").alias("coluna"),
        F.col("c.nulos").alias("nulos"),
        F.col("c.longos").alias("longos"),
        ((F.col("c.nulos") + F.col("c.longos")) == 0).alias("aprovado"),
    )


def table_profile(mart: Mart) -> DataFrame:
    """Every column's position, type and non-null count, with the table's row count."""
    p = _per_column(mart, lambda f: {"preenchidos": F.count(F.col(f.name))})
    return p.select(
        "tabela",
        F.col("c.posicao").cast("int").alias("posicao"),
        F.col("c.coluna").alias("coluna"),
        F.col("c.tipo").alias("tipo"),
        F.col("c.preenchidos").alias("preenchidos"),
        F.col("__linhas").alias("linhas"),
    )


def validation_report(mart: Mart) -> DataFrame:
    """Table counts, the measure check and the orphan checks as one result table."""
    counts = table_row_counts(mart).select(
        F.concat(F.lit("contagem_"), F.col("tabela")).alias("checagem"),
        "linhas",
        F.lit(0).cast("bigint").alias("violacoes"),
        F.lit(True).alias("aprovado"),
    )
    values = check_measure_values(mart).select("checagem", F.lit(None).cast("bigint").alias("linhas"), "violacoes", "aprovado")
    orphans = check_foreign_keys(mart).select(
        F.concat(F.lit("orfaos_"), F.col("dimensao")).alias("checagem"),
        F.lit(None).cast("bigint").alias("linhas"),
        F.col("orfaos").alias("violacoes"),
        "aprovado",
    )
    return counts.unionByName(values).unionByName(orphans)


def _failures(keys: Mart, rows: Mart) -> list[str]:
    """Names of failed blocking checks: foreign keys of ``keys``, unique keys and column constraints of ``rows``.

    The three checks are independent Spark jobs and run at the same time.
    """
    fk = check_foreign_keys(keys).filter(~F.col("aprovado")).select(F.concat(F.lit("orfaos_"), F.col("dimensao")).alias("c"))
    uk = check_unique_keys(rows).filter(~F.col("aprovado")).select(
        F.concat(F.lit("duplicados_"), F.col("tabela"), F.lit("."), F.col("coluna")).alias("c")
    )
    cc = check_column_constraints(rows).filter(~F.col("aprovado")).select(
        F.concat(F.lit("restricao_"), F.col("tabela"), F.lit("."), F.col("coluna")).alias("c")
    )
    with ThreadPoolExecutor(max_workers=3) as pool:
        found = list(pool.map(lambda df: [r["c"] for r in df.collect()], [fk, uk, cc]))
    return [c for part in found for c in part]


def gate_failures(mart: Mart) -> list[str]:
    """Names of the blocking checks that a whole mart fails."""
    return _failures(mart, mart)


def batch_failures(added: Mart, stored: dict[str, DataFrame], lowest: dict[str, int], highest: dict[str, int]) -> list[str]:
    """Names of the blocking checks that ``added`` rows fail beside the ``stored`` dimensions.

    Stored facts aren't read: their keys end at ``highest``, and new ones start at
    ``lowest``, each by table.  So the checks cost as much as the batch, not as the history.
    """
    whole = Mart(**{d: stored[d].unionByName(getattr(added, d)) for d in FACT_KEYS}, fato_vendas=added.fato_vendas)
    again = [
        getattr(added, t).join(stored[t].select(c), c, "left_semi").limit(1).select(F.lit(f"duplicados_{t}.{c}").alias("c"))
        for t, c in NATURAL_KEYS.items()
    ]
    reused = [f"duplicados_{t}.{PRIMARY_KEYS[t]}" for t in lowest if t != "dim_tempo" and lowest[t] <= highest.get(t, 0)]
    return sorted({*reused, *_failures(whole, added), *(r["c"] for r in _union(again).collect())})
