"""End-to-end load jobs: full load, batch append load and validation.

Both loads write every table of a run into a fresh run folder of a
:class:`~vitrine.sinks.store.MartStore`, read it back (which also cuts the
lineage, so a lost executor recomputes from files, not from raw text), check
it, and publish it with a single commit marker.  A run that fails or whose
blocking checks find violations publishes nothing.

Each run also stores how many rows it wrote to every table and between which keys.  An
append load numbers and checks its rows by these, so it never reads stored facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vitrine.operators.joins import sized_broadcast
from vitrine.operators.ordering import dense_number, first_per_key
from vitrine.plans import quality
from vitrine.plans.star import (
    REJECT_REASONS,
    Mart,
    build_mart,
    calendar_rows,
    fact_origin,
    numbered_sales,
    resolve_sales,
    sales_rejects,
    typed_customers,
    typed_products,
    typed_sales,
    typed_stores,
)
from vitrine.schema import MART_SCHEMAS, PRIMARY_KEYS, conform
from vitrine.sinks.store import MartStore
from vitrine.sinks.tables import read_clustered_fact, write_clustered_fact, write_parquet
from vitrine.sources.lines import spread_lines
from vitrine.sources.spreadsheets import (
    RawInputs,
    customer_records,
    product_records,
    sales_records,
    store_file_records,
    store_records,
)

# Independent Spark jobs of a load that may run at the same time.
PARALLEL_STEPS = 4
LOADED_FILES = "arquivos_carregados"
LOADED_FILES_SCHEMA = StructType([StructField("arquivo", StringType(), False), StructField("lote", IntegerType(), False)])
# Rows that a run wrote to a table, with the smallest and largest of their keys.
KEY_RANGES = "faixas_chaves"
KEY_RANGES_SCHEMA = "carga string, tabela string, linhas bigint, menor bigint, maior bigint"
# Sales rejected for an unknown id, under each id that they wait for, and those accepted since.
WAITING = "vendas_em_espera"
RECOVERED = "vendas_recuperadas"
RECOVERED_SCHEMA = StructType([*LOADED_FILES_SCHEMA.fields, StructField("linha", IntegerType(), False), StructField("lote_aceito", IntegerType(), False)])
STAGING = "_staging"


class GateError(RuntimeError):
    """Blocking checks found violations; the run was not published."""


def _writer(spark: SparkSession, store: MartStore, run: str):
    def keep(name: str, df: DataFrame) -> DataFrame:
        if name == "fato_vendas":
            path = store.run_path(run, name)
            write_clustered_fact(df, path)
            return read_clustered_fact(spark, path).drop("ano")
        if name in MART_SCHEMAS or name in ("rejeitos", "fato_origem"):
            return write_parquet(df, store.run_path(run, name))
        return write_parquet(df, store.run_path(run, f"{STAGING}/{name}"))

    return keep


def _stage_rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = "etapa string, linhas bigint"
    return spark.createDataFrame(counts, schema)


def input_files(raw: RawInputs) -> DataFrame:
    """``arquivo, lote`` of every file of the four inputs."""
    frames = [raw.customers, raw.products, raw.stores, raw.sales]
    return reduce(DataFrame.unionByName, [f.select("arquivo", "lote").distinct() for f in frames]).distinct()


def _ranges(run: str, tables: dict[str, DataFrame]) -> list[tuple]:
    """``KEY_RANGES`` rows of the frames that ``run`` wrote."""

    def one(item: tuple[str, DataFrame]) -> tuple:
        name, df = item
        key = F.col(PRIMARY_KEYS[name]) if name in PRIMARY_KEYS else F.lit(None)
        return (run, name, *df.agg(F.count(F.lit(1)), F.min(key.cast("bigint")), F.max(key.cast("bigint"))).first())

    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        return list(pool.map(one, tables.items()))


def highest_keys(store: MartStore, runs: list[str]) -> dict[str, int]:
    """The largest key of each table over ``runs``, from the ranges that loads store beside their rows."""
    noted = store.runs_with(KEY_RANGES)
    spark = store.spark
    kept = [r for r in runs if r in noted]
    rows = spark.read.schema(KEY_RANGES_SCHEMA).parquet(*[store.run_path(r, KEY_RANGES) for r in kept]).collect() if kept else []
    found = [(r["tabela"], r["maior"]) for r in rows]
    others = [r for r in runs if r not in noted]  # published by other means, so their rows are read
    if others:
        found += [(name, high) for _, name, _, _, high in _ranges("", {n: getattr(store.read_mart(others), n) for n in MART_SCHEMAS})]
    return {name: max((high or 0 for n, high in found if n == name), default=0) for name in MART_SCHEMAS}


def full_load(spark: SparkSession, raw: RawInputs, target: str, gate: bool = True) -> DataFrame:
    """Build the whole mart from every raw file and publish it in place of the old one.

    Returns one row per stage: records read per input, rows per table and
    sales rejects.  Raises :class:`GateError` (publishing nothing) when the
    foreign-key, unique-key or column checks fail.
    """
    store = MartStore(spark, target)
    run = store.new_run()
    keep = _writer(spark, store, run)
    mart = build_mart(raw, keep, threads=PARALLEL_STEPS)
    counted = {
        "clientes_lidos": customer_records(raw.customers),
        "produtos_lidos": product_records(raw.products),
        "lojas_lidas": store_file_records(raw.stores),
        "vendas_lidas": spark.read.parquet(store.run_path(run, f"{STAGING}/vendas_resolvidas")),
        **{n: df for n, df in mart.tables().items() if n != "fato_origem"},
    }
    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        files = pool.submit(write_parquet, input_files(raw), store.run_path(run, LOADED_FILES))
        checks = pool.submit(quality.gate_failures, mart) if gate else None
        ranges = _ranges(run, counted)
        files.result()
        failed = checks.result() if checks else []
    if failed:
        raise GateError(f"run {run} not published; failed checks: {', '.join(failed)}")
    write_parquet(spark.createDataFrame([r for r in ranges if r[1] in MART_SCHEMAS], KEY_RANGES_SCHEMA), store.run_path(run, KEY_RANGES))
    store.commit([run])
    return _stage_rows(spark, [(name if name != "rejeitos" else "vendas_rejeitadas", n) for _, name, n, _, _ in ranges])


# ---------------------------------------------------------------- append load


@dataclass(frozen=True)
class AppendResult:
    """What one append run added: per-table row counts and the new rows."""

    counts: DataFrame
    added: Mart
    run: str


def _max_key(df: DataFrame, sk: str) -> int:
    v = df.agg(F.max(sk)).first()[0]
    return int(v or 0)


def insert_if_absent(stored: DataFrame, typed: DataFrame, key: str, sk: str, attrs: list[str], table: str) -> DataFrame:
    """Dimension rows for the natural keys of ``typed`` that ``stored`` lacks.

    Each new key takes its first record in source order; surrogate keys
    continue from the stored maximum in that order.  Stored rows never change.
    """
    winners = first_per_key(typed, key, attrs)
    fresh = winners.join(stored.select(key), key, "left_anti")
    numbered = dense_number(fresh, sk).withColumn(sk, F.col(sk) + F.lit(_max_key(stored, sk)))
    return conform(numbered, table)


@dataclass(frozen=True)
class Append:
    """A run that adds to the mart published in ``store``.

    ``runs`` make the mart that it builds on, the commit ``last``; ``stored`` are that mart's dimensions.
    """

    store: MartStore
    run: str
    last: int
    runs: list[str]
    stored: dict[str, DataFrame]

    @classmethod
    def begin(cls, spark: SparkSession, target: str) -> Append:
        store = MartStore(spark, target)
        last, runs = store.last_commit(), store.committed_runs()
        return cls(store, store.new_run(), last, runs, {d: store.read_table(d, MART_SCHEMAS[d], runs) for d in quality.FACT_KEYS})

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        return _writer(self.store.spark, self.store, self.run)(name, df)

    def publish(self, members: dict[str, DataFrame], resolved: DataFrame, rejects: DataFrame, files: DataFrame, replaced: list[str] | None = None, carried: Mart | None = None) -> AppendResult:
        """Write, check and publish the sales of ``resolved`` without ``motivo``, ``rejects``, and the dates they need.

        ``members`` are new dimension rows that the run has written.  Without them the run may take
        the place of the runs in ``replaced``, whose rows go but for the ``carried`` ones.
        """
        spark, store, run = self.store.spark, self.store, self.run
        highest = highest_keys(store, self.runs)
        dates = resolved.select(F.col("data_venda").alias("data")).filter(F.col("data").isNotNull()).distinct()
        times = calendar_rows(dates).join(self.stored["dim_tempo"].select("sk_tempo"), "sk_tempo", "left_anti")
        numbered = numbered_sales(resolved, first_key=highest["fato_vendas"])
        new = {d: spark.createDataFrame([], MART_SCHEMAS[d]) for d in quality.FACT_KEYS if d not in members}
        new |= {"dim_tempo": times, "fato_vendas": conform(numbered, "fato_vendas"), "rejeitos": rejects, "fato_origem": fact_origin(numbered)}
        if carried:
            new = {n: df.unionByName(carried.tables()[n]) for n, df in new.items()}
        with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
            done = {n: pool.submit(self.keep, n, df) for n, df in new.items()}
            listed = pool.submit(write_parquet, files, store.run_path(run, LOADED_FILES))
            added = Mart(**members, **{n: d.result() for n, d in done.items()})
            listed.result()
        ranges = _ranges(run, {n: df for n, df in added.tables().items() if n != "fato_origem"})
        stored = self.stored
        if replaced:
            others = [r for r in self.runs if r not in replaced]
            highest = highest_keys(store, others)
            stored = {d: store.read_table(d, MART_SCHEMAS[d], others) for d in stored}
        lowest = {name: low for _, name, _, low, _ in ranges if low is not None} if not replaced else {}
        failed = quality.batch_failures(added, stored, lowest, highest)
        if failed:
            raise GateError(f"run {run} not published; failed checks: {', '.join(failed)}")
        write_parquet(spark.createDataFrame([r for r in ranges if r[1] in MART_SCHEMAS], KEY_RANGES_SCHEMA), store.run_path(run, KEY_RANGES))
        store.commit([*(r for r in self.runs if r not in (replaced or [])), run], after=self.last)
        counts = spark.createDataFrame([(name, n) for _, name, n, _, _ in ranges], "tabela string, linhas_novas bigint")
        return AppendResult(counts, added, run)


def _waiting(resolved: DataFrame) -> DataFrame:
    """Dated sales with all three ids, one row for each id that no register has listed yet."""
    keys = {"cliente": ("id_cliente", "sk_cliente"), "produto": ("id_produto", "sk_produto"), "loja": ("id_loja", "sk_loja")}
    whole = F.col("data_venda").isNotNull()
    for natural, _ in keys.values():
        whole = whole & F.col(natural).isNotNull()
    missing = [F.when(F.col(sk).isNull(), F.struct(F.lit(kind).alias("tipo"), F.col(natural).alias("id"))) for kind, (natural, sk) in keys.items()]
    rows = resolved.filter(F.col("motivo").isin(*REJECT_REASONS[:3]) & whole)
    sales = [c for c in rows.columns if c not in ("sk_cliente", "sk_produto", "sk_loja", "custo_dim", "motivo", "recuperada")]
    return rows.select(F.explode(F.array_compact(F.array(*missing))).alias("__missing"), *sales).select("__missing.*", *sales)


def append_load(spark: SparkSession, raw: RawInputs, target: str, lote: int, recover: bool = False) -> AppendResult:
    """Load batch ``lote`` into the mart published under ``target``.

    Files already loaded (by name) are skipped.  New dimension members are
    added first; the batch's sales then resolve against stored plus new
    members, and ``sk_venda`` continues from the stored maximum.  The batch is
    published with one commit, or not at all: its rows must pass the same
    checks as a full load's, and no other load may have published meanwhile.

    With ``recover``, sales rejected for an unknown customer, product or store wait, and
    enter the fact with the batch that registers the last of their ids; see :func:`sales_recovery`.
    An id is registered once, so a sale enters once, and only sales that wait for a new id are read.
    """
    append = Append.begin(spark, target)
    store, run = append.store, append.run
    loaded = store.read_table(LOADED_FILES, LOADED_FILES_SCHEMA, append.runs).select("arquivo")
    known = sized_broadcast(loaded)

    def fresh(lines: DataFrame) -> DataFrame:
        return lines.filter(F.col("lote") == lote).join(known, "arquivo", "left_anti")

    batch = RawInputs(fresh(raw.customers), fresh(raw.products), fresh(raw.stores), fresh(raw.sales), raw.state_codes)
    stored = append.stored
    steps = {
        "dim_cliente": lambda: insert_if_absent(
            stored["dim_cliente"], typed_customers(customer_records(batch.customers)),
            "id_cliente", "sk_cliente", ["nome_cliente", "genero", "data_nascimento"], "dim_cliente"),
        "dim_produto": lambda: insert_if_absent(
            stored["dim_produto"], typed_products(product_records(batch.products)),
            "id_produto", "sk_produto", ["nome_produto", "categoria", "marca", "preco_unitario", "custo_unitario"],
            "dim_produto"),
        "dim_loja": lambda: insert_if_absent(
            stored["dim_loja"], typed_stores(store_records(batch.stores)),
            "id_loja", "sk_loja", ["nome_loja", "cidade", "estado", "pais"], "dim_loja"),
    }
    # New members of the three registers are independent.
    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        done = {n: pool.submit(lambda n=n, b=b: append.keep(n, b())) for n, b in steps.items()}
        members = {n: done[n].result() for n in steps}
    sales = typed_sales(sales_records(spread_lines(batch.sales))).withColumn("recuperada", F.lit(False))
    if recover:
        kinds = {"cliente": "dim_cliente", "produto": "dim_produto", "loja": "dim_loja"}
        new = reduce(DataFrame.unionByName, [members[d].select(F.lit(kind).alias("tipo"), F.col(f"id_{kind}").alias("id")) for kind, d in kinds.items()])
        waiting = StructType([StructField("tipo", StringType()), StructField("id", IntegerType()), *sales.drop("recuperada").schema.fields])
        again = store.read_table(WAITING, waiting, append.runs).join(sized_broadcast(new), ["tipo", "id"], "left_semi")
        sales = sales.unionByName(again.drop("tipo", "id").dropDuplicates(["arquivo", "linha"]).withColumn("recuperada", F.lit(True)))
    resolved = append.keep("vendas_resolvidas", resolve_sales(sales, *[stored[d].unionByName(members[d]) for d in members]))
    own = resolved.filter(~F.col("recuperada"))
    if recover:
        accepted = resolved.filter(F.col("recuperada") & F.col("motivo").isNull())
        write_parquet(accepted.select("arquivo", "lote", "linha", F.lit(lote).alias("lote_aceito")), store.run_path(run, RECOVERED))
        write_parquet(_waiting(own).repartitionByRange("tipo", "id").sortWithinPartitions("tipo", "id"), store.run_path(run, WAITING))
    return append.publish(members, resolved, sales_rejects(own), input_files(batch))


def sales_recovery(store: MartStore) -> DataFrame:
    """``arquivo, lote, linha, motivo, lote_aceito`` of every sale that its own batch couldn't resolve.

    ``lote_aceito`` is the batch with which it entered the fact; null while it waits, or if it never can.
    """
    accepted = store.read_table(RECOVERED, RECOVERED_SCHEMA).select("arquivo", "linha", "lote_aceito")
    return store.read_mart().rejeitos.join(accepted, ["arquivo", "linha"], "left").select("arquivo", "lote", "linha", "motivo", "lote_aceito")


def open_rejects(store: MartStore) -> DataFrame:
    """The rejects that haven't entered the fact since."""
    return sales_recovery(store).filter(F.col("lote_aceito").isNull()).drop("lote_aceito")


def batch_numbers(raw: RawInputs) -> list[int]:
    """The load batches present in the raw sales and registers, ascending."""
    frames = [raw.customers, raw.products, raw.stores, raw.sales]
    lotes = frames[0].select("lote")
    for f in frames[1:]:
        lotes = lotes.unionByName(f.select("lote"))
    return sorted(r["lote"] for r in lotes.distinct().collect())
