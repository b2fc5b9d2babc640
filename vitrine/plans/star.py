"""Builders of the star schema: four dimensions, the sales fact and its rejects.

All builders are lazy ``DataFrame -> DataFrame`` functions.  Dimensions keep
the first listing of each natural key in source order (batch, file, line)
and number the winners 1..N in that order; the fact resolves natural keys
against the dimensions, keeps only fully resolved sales and derives exact
decimal measures.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import calendar_columns, date_key
from vitrine.functions.cleaning import (
    NOT_INFORMED,
    default_then_strip,
    parse_date,
    parse_id,
    parse_money,
    parse_quantity,
    standardize_gender,
    store_label,
    strip_or_default,
)
from vitrine.functions.measures import sales_measures
from vitrine.functions import sql_fragments as _q
from vitrine.operators.joins import fits_broadcast, hot_keys_of, key_places, lookup
from vitrine.operators.ordering import SOURCE_ORDER, dense_number, dense_number_in_place, first_per_key
from vitrine.schema import conform
from vitrine.sources.spreadsheets import (
    RawInputs,
    customer_records,
    product_records,
    sales_records,
    store_records,
)

SOURCE = list(SOURCE_ORDER)

# Reasons a sales record gives no fact row, in the order they are tested.
REJECT_REASONS = ("cliente", "produto", "loja", "data")


# ---------------------------------------------------------------- typed records


def typed_customers(records: DataFrame) -> DataFrame:
    """Customer records with cleaned attributes, one row per record."""
    return records.select(
        *SOURCE,
        parse_id(F.col("id_cliente")).alias("id_cliente"),
        F.coalesce(F.col("nome_cliente"), F.lit(NOT_INFORMED)).alias("nome_cliente"),
        standardize_gender(F.col("genero")).alias("genero"),
        parse_date(F.col("data_nascimento")).alias("data_nascimento"),
    )


def typed_products(records: DataFrame) -> DataFrame:
    return records.select(
        *SOURCE,
        parse_id(F.col("id_produto")).alias("id_produto"),
        F.coalesce(F.col("nome_produto"), F.lit(NOT_INFORMED)).alias("nome_produto"),
        F.col("categoria"),
        F.col("marca"),
        parse_money(F.col("preco_unitario")).alias("preco_unitario"),
        parse_money(F.col("custo_unitario")).alias("custo_unitario"),
    )


def typed_stores(records: DataFrame) -> DataFrame:
    sid = parse_id(F.col("id_loja"))
    city = default_then_strip(F.col("cidade"))
    return records.select(
        *SOURCE,
        sid.alias("id_loja"),
        store_label(sid, city).alias("nome_loja"),
        city.alias("cidade"),
        default_then_strip(F.col("estado")).alias("estado"),
        strip_or_default(F.col("pais")).alias("pais"),
    )


def typed_sales(records: DataFrame) -> DataFrame:
    """Sales records with typed ids, date, quantities and price (null price as 0)."""
    return records.select(
        *SOURCE,
        parse_id(F.col("id_cliente")).alias("id_cliente"),
        parse_id(F.col("id_produto")).alias("id_produto"),
        parse_id(F.col("id_loja")).alias("id_loja"),
        parse_date(F.col("data_venda")).alias("data_venda"),
        parse_quantity(F.col("qtd_vendida")).alias("qtd_vendida"),
        parse_quantity(F.col("qtd_devolvida")).alias("qtd_devolvida"),
        F.coalesce(parse_money(F.col("preco_unitario")), F.lit(0).cast("decimal(15,2)")).alias("preco_unitario"),
    )


# ---------------------------------------------------------------- dimensions

_CUSTOMER_ATTRS = ["nome_cliente", "genero", "data_nascimento"]
_PRODUCT_ATTRS = ["nome_produto", "categoria", "marca", "preco_unitario", "custo_unitario"]
_STORE_ATTRS = ["nome_loja", "cidade", "estado", "pais"]


def _dimension(typed: DataFrame, key: str, sk: str, attrs: list[str], table: str) -> DataFrame:
    winners = first_per_key(typed, key, attrs)
    return conform(dense_number(winners, sk), table)


def dim_customer(typed: DataFrame) -> DataFrame:
    """One row per customer id: first listing wins whole; keys 1..N in source order."""
    return _dimension(typed, "id_cliente", "sk_cliente", _CUSTOMER_ATTRS, "dim_cliente")


def dim_product(typed: DataFrame) -> DataFrame:
    return _dimension(typed, "id_produto", "sk_produto", _PRODUCT_ATTRS, "dim_produto")


def dim_store(typed: DataFrame) -> DataFrame:
    return _dimension(typed, "id_loja", "sk_loja", _STORE_ATTRS, "dim_loja")


def calendar_rows(dates: DataFrame, column: str = "data") -> DataFrame:
    """Time-dimension rows of the distinct dates in ``column``."""
    return conform(dates.select(*calendar_columns(F.col(column))), "dim_tempo")


def dim_time(typed_sales_df: DataFrame) -> DataFrame:
    """One row per distinct valid sale date (not a gap-free calendar)."""
    dates = typed_sales_df.select(F.col("data_venda").alias("data")).filter(F.col("data").isNotNull()).distinct()
    return calendar_rows(dates)


# ---------------------------------------------------------------- fact


def resolve_sales(typed: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach surrogate keys and the product cost to every sales record.

    Adds ``sk_cliente, sk_produto, sk_loja, custo_dim`` (null on a miss) and
    ``motivo``: null for a resolved sale, else the first failing test.
    """
    sides = {"id_cliente": customers, "id_produto": products, "id_loja": stores}
    # Hot keys are needed only for sides too large to broadcast in any form; find them
    # for all such columns in one sampled pass over the sales.
    small = {k: fits_broadcast(side.select(k)) for k, side in sides.items()}
    places = None if small["id_cliente"] else key_places(customers, "id_cliente", ["sk_cliente"])
    hot = hot_keys_of(typed, [k for k, fits in small.items() if not fits and (k != "id_cliente" or places is None)])
    x = lookup(typed, customers, "id_cliente", "id_cliente", ["sk_cliente"], hot=hot.get("id_cliente"), small=small["id_cliente"], places=places)
    x = lookup(
        x, products, "id_produto", "id_produto", ["sk_produto", F.col("custo_unitario").alias("custo_dim")],
        hot=hot.get("id_produto"), small=small["id_produto"],
    )
    x = lookup(x, stores, "id_loja", "id_loja", ["sk_loja"], hot=hot.get("id_loja"), small=small["id_loja"])
    motivo = (
        F.when(F.col("sk_cliente").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("sk_produto").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("sk_loja").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("data_venda").isNull(), F.lit(REJECT_REASONS[3]))
    )
    return x.withColumn("motivo", motivo)


def priced_sales(resolved: DataFrame) -> DataFrame:
    """Resolved sales with date key, unit cost (missing as 0) and the six measures."""
    cost = F.coalesce(F.col("custo_dim"), F.lit(0).cast("decimal(15,2)"))
    return resolved.filter(F.col("motivo").isNull()).select(
        *SOURCE,
        "sk_cliente",
        "sk_produto",
        "sk_loja",
        date_key(F.col("data_venda")).alias("sk_tempo"),
        "qtd_vendida",
        "qtd_devolvida",
        "preco_unitario",
        cost.alias("custo_unitario"),
        *sales_measures(F.col("qtd_vendida"), F.col("qtd_devolvida"), F.col("preco_unitario"), cost),
    )


def numbered_sales(resolved: DataFrame, first_key: int = 0) -> DataFrame:
    """Priced fact rows with ``sk_venda`` = ``first_key`` + position in source order.

    The source columns ``lote, arquivo, linha`` are kept, so the same frame
    yields both the fact and its line-of-origin table.  ``resolved`` should be stored.
    """
    numbered = dense_number_in_place(priced_sales(resolved), "sk_venda")
    if first_key:
        numbered = numbered.withColumn("sk_venda", F.col("sk_venda") + F.lit(first_key))
    return numbered


def fact_sales(resolved: DataFrame, first_key: int = 0) -> DataFrame:
    """Fact rows numbered ``first_key + 1 ..`` in source order."""
    return conform(numbered_sales(resolved, first_key), "fato_vendas")


def fact_origin(numbered: DataFrame) -> DataFrame:
    """The source line and date key of every fact row: ``sk_venda, lote, arquivo, linha, sk_tempo``."""
    return numbered.select("sk_venda", "lote", "arquivo", "linha", "sk_tempo")


def sales_rejects(resolved: DataFrame) -> DataFrame:
    """Every sales record that gives no fact row, with its reason."""
    return conform(resolved.filter(F.col("motivo").isNotNull()), "rejeitos")


# ---------------------------------------------------------------- the mart


@dataclass(frozen=True)
class Mart:
    """The five mart tables (and, when built here, the sales rejects)."""

    dim_cliente: DataFrame
    dim_produto: DataFrame
    dim_loja: DataFrame
    dim_tempo: DataFrame
    fato_vendas: DataFrame
    rejeitos: DataFrame | None = None
    fato_origem: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def build_mart(
    raw: RawInputs,
    keep: Callable[[str, DataFrame], DataFrame] = _as_is,
    threads: int = 1,
) -> Mart:
    """The whole mart from raw line tables.

    ``keep(name, df)`` is called on each intermediate that later steps read
    more than once (the dimensions and the resolved
    sales) and on the published tables; it may write them, and returns the
    frame to continue from.  By default everything stays lazy.  With
    ``threads > 1`` independent steps (the three registers; then the calendar, the fact, its
    origin and the rejects) are kept concurrently, so small Spark jobs
    overlap instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        first = {
            "dim_cliente": lambda: dim_customer(typed_customers(customer_records(raw.customers))),
            "dim_produto": lambda: dim_product(typed_products(product_records(raw.products))),
            "dim_loja": lambda: dim_store(typed_stores(store_records(raw.stores))),
        }
        done = {name: pool.submit(lambda n=name, b=build: keep(n, b())) for name, build in first.items()}
        customers, products, stores = (done[n].result() for n in first)
        resolved = keep("vendas_resolvidas", resolve_sales(typed_sales(sales_records(raw.sales)), customers, products, stores))
        times = pool.submit(keep, "dim_tempo", dim_time(resolved))
        rejects = pool.submit(keep, "rejeitos", sales_rejects(resolved))
        numbered = numbered_sales(resolved)
        fact = pool.submit(keep, "fato_vendas", conform(numbered, "fato_vendas"))
        origin = pool.submit(keep, "fato_origem", fact_origin(numbered))
        return Mart(
            dim_cliente=customers,
            dim_produto=products,
            dim_loja=stores,
            dim_tempo=times.result(),
            fato_vendas=fact.result(),
            rejeitos=rejects.result(),
            fato_origem=origin.result(),
        )


# ---------------------------------------------------------------- reference SQL
#
# The same star schema as DuckDB SQL over the raw line tables, stated with
# plain window functions; tests compare the Spark builders with it.


STAR_SCHEMA_SQL = (
    "WITH "
    + _q.parsed_lines("cadastro_clientes", "cli")
    + ","
    + _q.parsed_lines("cadastro_produtos", "prd")
    + ","
    + _q.parsed_store_lines("cadastro_lojas", "loj", 4)
    + ","
    + _q.parsed_lines("base_vendas", "ven")
    + f""",
cli_typed AS (
  SELECT lote, arquivo, linha,
         {_q.parse_id(_q.field('Id Cliente'))} AS id_cliente,
         COALESCE({_q.field('Nome Completo')}, {_q.lit('Não Informado')}) AS nome_cliente,
         {_q.standardize_gender(_q.field('Genero'))} AS genero,
         {_q.parse_date(_q.field('Data de Nacimento'))} AS data_nascimento
  FROM cli_rec
),
dim_cliente AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS INTEGER) AS sk_cliente,
         id_cliente, nome_cliente, genero, data_nascimento
  FROM (SELECT * FROM cli_typed WHERE id_cliente IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY lote, arquivo, linha) = 1)
),
prd_typed AS (
  SELECT lote, arquivo, linha,
         {_q.parse_id(_q.field('Id Produto'))} AS id_produto,
         COALESCE({_q.field('Nome Produto')}, {_q.lit('Não Informado')}) AS nome_produto,
         {_q.field('Categoria')} AS categoria,
         {_q.field('Marca')} AS marca,
         {_q.parse_money(_q.field('Preço Unit.'))} AS preco_unitario,
         {_q.parse_money(_q.field('Custo Unit.'))} AS custo_unitario
  FROM prd_rec
),
dim_produto AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS INTEGER) AS sk_produto,
         id_produto, nome_produto, categoria, marca, preco_unitario, custo_unitario
  FROM (SELECT * FROM prd_typed WHERE id_produto IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_produto ORDER BY lote, arquivo, linha) = 1)
),
loj_kept AS (
  SELECT * FROM loj_rec
  WHERE COALESCE({_q.strip(_q.field('Id Loja', 'names'))} = 'Id Loja', false) = false
),
loj_typed AS (
  SELECT lote, arquivo, linha,
         {_q.parse_id(_q.field('Id Loja', 'names'))} AS id_loja,
         {_q.default_then_strip(f"CASE WHEN list_contains(names, 'Cidade') THEN {_q.field('Cidade', 'names')} ELSE {_q.field('Localidade', 'names')} END")} AS cidade,
         {_q.default_then_strip(_q.field('Estado', 'names'))} AS estado,
         {_q.strip_or_default(_q.field('Pais', 'names'))} AS pais
  FROM loj_kept
),
dim_loja AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS INTEGER) AS sk_loja,
         id_loja, 'Loja ' || CAST(id_loja AS VARCHAR) || ' - ' || cidade AS nome_loja, cidade, estado, pais
  FROM (SELECT * FROM loj_typed WHERE id_loja IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_loja ORDER BY lote, arquivo, linha) = 1)
),
ven_typed AS (
  SELECT lote, arquivo, linha,
         {_q.parse_id(_q.field('Id Cliente'))} AS id_cliente,
         {_q.parse_id(_q.field('Id Produto'))} AS id_produto,
         {_q.parse_id(_q.field('Id Loja'))} AS id_loja,
         {_q.parse_date(_q.field('Data Venda'))} AS data_venda,
         {_q.parse_quantity(_q.field('Qtd. Vendida'))} AS qtd_vendida,
         {_q.parse_quantity(_q.field('Qtd. Devolvida'))} AS qtd_devolvida,
         COALESCE({_q.parse_money(_q.field('Preco Unitario'))}, CAST(0 AS DECIMAL(15,2))) AS preco_unitario
  FROM ven_rec
),
dim_tempo AS (
  SELECT {_q.calendar_select('data')}
  FROM (SELECT DISTINCT data_venda AS data FROM ven_typed WHERE data_venda IS NOT NULL)
),
ven_resolved AS (
  SELECT v.*, c.sk_cliente, p.sk_produto, p.custo_unitario AS custo_dim, s.sk_loja,
         CASE WHEN c.sk_cliente IS NULL THEN 'cliente'
              WHEN p.sk_produto IS NULL THEN 'produto'
              WHEN s.sk_loja IS NULL THEN 'loja'
              WHEN v.data_venda IS NULL THEN 'data' END AS motivo
  FROM ven_typed v
  LEFT JOIN dim_cliente c ON v.id_cliente = c.id_cliente
  LEFT JOIN dim_produto p ON v.id_produto = p.id_produto
  LEFT JOIN dim_loja s ON v.id_loja = s.id_loja
),
ven_priced AS (
  SELECT lote, arquivo, linha, sk_cliente, sk_produto, sk_loja,
         CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS INTEGER) AS sk_tempo,
         qtd_vendida, qtd_devolvida, preco_unitario,
         COALESCE(custo_dim, CAST(0 AS DECIMAL(15,2))) AS custo_unitario
  FROM ven_resolved WHERE motivo IS NULL
),
fato_vendas AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS BIGINT) AS sk_venda,
         sk_cliente, sk_produto, sk_loja, sk_tempo, qtd_vendida, qtd_devolvida,
         qtd_vendida - qtd_devolvida AS qtd_liquida,
         preco_unitario, custo_unitario,
         CAST(qtd_vendida * preco_unitario AS DECIMAL(15,2)) AS receita_bruta,
         CAST(qtd_devolvida * preco_unitario AS DECIMAL(15,2)) AS valor_devolvido,
         CAST((qtd_vendida - qtd_devolvida) * preco_unitario AS DECIMAL(15,2)) AS receita_liquida,
         CAST((qtd_vendida - qtd_devolvida) * custo_unitario AS DECIMAL(15,2)) AS custo_total,
         CAST((qtd_vendida - qtd_devolvida) * (preco_unitario - custo_unitario) AS DECIMAL(15,2)) AS lucro_bruto
  FROM ven_priced
),
rejeitos AS (
  SELECT arquivo, lote, linha, motivo FROM ven_resolved WHERE motivo IS NOT NULL
),
fato_origem AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS BIGINT) AS sk_venda, lote, arquivo, linha
  FROM ven_priced
),
cli_first AS (
  SELECT id_cliente, min(lote) AS lote FROM cli_typed WHERE id_cliente IS NOT NULL GROUP BY id_cliente
),
prd_first AS (
  SELECT id_produto, min(lote) AS lote FROM prd_typed WHERE id_produto IS NOT NULL GROUP BY id_produto
),
loj_first AS (
  SELECT id_loja, min(lote) AS lote FROM loj_typed WHERE id_loja IS NOT NULL GROUP BY id_loja
)
"""
)

BUILD_DIM_CUSTOMER_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_cliente"
BUILD_DIM_PRODUCT_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_produto"
BUILD_DIM_STORE_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_loja"
BUILD_DIM_TIME_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_tempo"
BUILD_FACT_SALES_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fato_vendas"
SALES_REJECTS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM rejeitos"
