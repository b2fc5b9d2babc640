"""Analytical reports over the star schema.

Every report is an inner star join followed by grouping.  The fact is
aggregated on its own surrogate key *before* it meets a dimension, so the
join carries one row per date, product or store instead of one per sale,
and partial aggregation absorbs hot keys map-side.  Sums of
``decimal(15,2)`` are exact ``decimal(25,2)``; ratios round half away from
zero (see :mod:`vitrine.functions.measures`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.measures import pct, ratio
from vitrine.functions import sql_fragments as _q
from vitrine.plans.star import STAR_SCHEMA_SQL as _STAR
from vitrine.plans.star import Mart

def _count() -> Column:
    return F.count(F.lit(1))


def _sum(c: str) -> Column:
    return F.sum(F.col(c)).alias(c)


def star_join(facts: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Inner join of (pre-aggregated) fact rows to a dimension on its surrogate key.

    The fact side holds one row per key after pre-aggregation, so neither side
    is skewed; the planner broadcasts the dimension when its file statistics
    are under the broadcast threshold and otherwise shuffles both sides.
    """
    side = dim.select(key, *[c for c in columns if c != key])
    return facts.join(side, key, "inner")


def _by_date(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sk_tempo").agg(
        _count().alias("linhas"),
        _sum("qtd_vendida"),
        _sum("qtd_devolvida"),
        _sum("receita_bruta"),
        _sum("valor_devolvido"),
        _sum("receita_liquida"),
        _sum("lucro_bruto"),
    )


def _by_month(mart: Mart) -> DataFrame:
    dated = star_join(_by_date(mart.fato_vendas), mart.dim_tempo, "sk_tempo", ["ano", "mes"])
    return dated.groupBy("ano", "mes").agg(
        F.sum("linhas").alias("linhas"),
        _sum("qtd_vendida"),
        _sum("qtd_devolvida"),
        F.sum("receita_bruta").cast("decimal(25,2)").alias("receita_bruta"),
        F.sum("valor_devolvido").cast("decimal(25,2)").alias("valor_devolvido"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_liquida"),
        F.sum("lucro_bruto").cast("decimal(25,2)").alias("lucro_bruto"),
    )


def monthly_revenue_profit(mart: Mart) -> DataFrame:
    """Monthly totals, oldest month first; margin is profit over net revenue."""
    m = _by_month(mart)
    return m.select(
        "ano",
        "mes",
        F.col("linhas").alias("total_pedidos"),
        F.col("qtd_vendida").cast("bigint").alias("volume_pecas"),
        "receita_bruta",
        F.col("valor_devolvido").alias("total_devolucoes"),
        "receita_liquida",
        "lucro_bruto",
        pct(F.col("lucro_bruto"), F.col("receita_liquida")).alias("margem_lucro_pct"),
    ).orderBy("ano", "mes")


def monthly_sales_recent_first(mart: Mart) -> DataFrame:
    m = _by_month(mart)
    return m.select(
        "ano",
        "mes",
        F.col("linhas").alias("num_transacoes"),
        F.col("receita_liquida").alias("receita_total"),
        F.col("lucro_bruto").alias("lucro_total"),
    ).orderBy(F.col("ano").desc(), F.col("mes").desc())


def yearly_summary(mart: Mart) -> DataFrame:
    """Yearly reconciliation totals, oldest year first."""
    dated = star_join(_by_date(mart.fato_vendas), mart.dim_tempo, "sk_tempo", ["ano"])
    return (
        dated.groupBy("ano")
        .agg(
            F.sum("linhas").alias("total_vendas"),
            F.sum("qtd_vendida").cast("bigint").alias("itens_vendidos"),
            F.sum("qtd_devolvida").cast("bigint").alias("itens_devolvidos"),
            F.round(F.sum("receita_bruta"), 2).cast("decimal(25,2)").alias("receita_bruta"),
            F.round(F.sum("receita_liquida"), 2).cast("decimal(25,2)").alias("receita_liquida"),
            F.round(F.sum("lucro_bruto"), 2).cast("decimal(25,2)").alias("lucro_bruto"),
        )
        .orderBy("ano")
    )


def monthly_growth_ytd(mart: Mart) -> DataFrame:
    """Monthly net revenue with previous month, growth, year-to-date revenue and margin.

    One pass over the fact: sums per (month, customer), then per month, where
    each remaining customer row counts once for the exact distinct-customer
    figure.  Sales meet the calendar, which has one row a day, before they are
    summed, since few customers buy twice on one day.  The previous month is the
    previous month *with sales* in the same year; each year restarts.  The
    window runs over one row per month.
    """
    dated = star_join(mart.fato_vendas, F.broadcast(mart.dim_tempo), "sk_tempo", ["ano", "mes"])
    by_customer = dated.groupBy("ano", "mes", "sk_cliente").agg(
        _count().alias("linhas"), _sum("receita_liquida"), _sum("lucro_bruto")
    )
    m = by_customer.groupBy("ano", "mes").agg(
        F.sum("linhas").alias("linhas"),
        _count().alias("clientes_unicos"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_liquida"),
        F.sum("lucro_bruto").cast("decimal(25,2)").alias("lucro_bruto"),
    )
    year = Window.partitionBy("ano").orderBy("mes")
    prev = F.lag("receita_liquida").over(year)
    ytd = F.sum("receita_liquida").over(year.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = m.select(
        "ano",
        "mes",
        F.col("linhas").alias("total_pedidos"),
        "clientes_unicos",
        F.col("receita_liquida").alias("receita_mes"),
        F.col("lucro_bruto").alias("lucro_mes"),
        prev.alias("receita_mes_anterior"),
        ytd.cast("decimal(25,2)").alias("receita_acumulada_ano"),
    )
    return out.select(
        "ano",
        "mes",
        "total_pedidos",
        "clientes_unicos",
        "receita_mes",
        "lucro_mes",
        "receita_mes_anterior",
        pct(F.col("receita_mes") - F.col("receita_mes_anterior"), F.col("receita_mes_anterior")).alias(
            "crescimento_mom_pct"
        ),
        "receita_acumulada_ano",
        pct(F.col("lucro_mes"), F.col("receita_mes")).alias("margem_lucro_pct"),
    ).orderBy("ano", "mes")


def _by_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sk_produto").agg(
        _count().alias("linhas"),
        _sum("qtd_vendida"),
        _sum("qtd_liquida"),
        _sum("receita_liquida"),
        _sum("custo_total"),
        _sum("lucro_bruto"),
    )


def top_products_by_revenue(mart: Mart, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue, with gross quantity and profit."""
    p = star_join(_by_product(mart.fato_vendas), mart.dim_produto, "sk_produto", ["id_produto", "nome_produto", "categoria"])
    g = p.groupBy("id_produto", "nome_produto", "categoria").agg(
        F.sum("qtd_vendida").cast("bigint").alias("quantidade_total"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_total"),
        F.sum("lucro_bruto").cast("decimal(25,2)").alias("lucro_total"),
    )
    return (
        g.select(
            F.col("id_produto").alias("codigo_produto"),
            "nome_produto",
            "categoria",
            "quantidade_total",
            "receita_total",
            "lucro_total",
        )
        .orderBy(F.col("receita_total").desc_nulls_first(), F.col("codigo_produto").asc())
        .limit(k)
    )


def top_products_net_quantity(mart: Mart, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue, with net quantity, grouped by product key."""
    p = star_join(_by_product(mart.fato_vendas), mart.dim_produto, "sk_produto", ["nome_produto", "categoria"])
    g = p.groupBy("sk_produto", "nome_produto", "categoria").agg(
        F.sum("qtd_liquida").cast("bigint").alias("qtd_total"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_total"),
    )
    top = g.orderBy(F.col("receita_total").desc_nulls_first(), F.col("sk_produto").asc()).limit(k)
    return top.select("nome_produto", "categoria", "qtd_total", "receita_total")


def category_margin(mart: Mart) -> DataFrame:
    """Count, net revenue, cost, profit and margin per category, largest net revenue first."""
    p = star_join(_by_product(mart.fato_vendas), mart.dim_produto, "sk_produto", ["categoria"])
    g = p.groupBy("categoria").agg(
        F.sum("linhas").alias("total_vendas"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_liquida"),
        F.sum("custo_total").cast("decimal(25,2)").alias("custo_total"),
        F.sum("lucro_bruto").cast("decimal(25,2)").alias("lucro_bruto"),
    )
    return g.select(
        "categoria",
        "total_vendas",
        "receita_liquida",
        "custo_total",
        "lucro_bruto",
        pct(F.col("lucro_bruto"), F.col("receita_liquida")).alias("margem_pct"),
    ).orderBy(F.col("receita_liquida").desc(), F.col("categoria").asc_nulls_last())


def _by_store(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sk_loja").agg(
        _count().alias("linhas"),
        _sum("receita_bruta"),
        _sum("valor_devolvido"),
        _sum("receita_liquida"),
    )


def state_performance(mart: Mart) -> DataFrame:
    """Per state: active stores, sales count, net revenue and mean net revenue per line."""
    s = star_join(_by_store(mart.fato_vendas), mart.dim_loja, "sk_loja", ["estado"])
    g = s.groupBy("estado").agg(
        _count().alias("total_lojas_ativas"),
        F.sum("linhas").alias("total_pedidos"),
        F.sum("receita_liquida").cast("decimal(25,2)").alias("receita_liquida"),
    )
    return g.select(
        "estado",
        "total_lojas_ativas",
        "total_pedidos",
        "receita_liquida",
        ratio(F.col("receita_liquida"), F.col("total_pedidos")).cast("decimal(25,2)").alias("ticket_medio_pedido"),
    ).orderBy(F.col("receita_liquida").desc(), F.col("estado").asc_nulls_last())


def store_return_rate(mart: Mart, k: int = 10) -> DataFrame:
    """The k store labels with the highest returned share of gross revenue, among those with returns."""
    s = star_join(_by_store(mart.fato_vendas), mart.dim_loja, "sk_loja", ["nome_loja", "cidade", "estado"])
    g = (
        s.groupBy("nome_loja", "cidade", "estado")
        .agg(
            F.sum("receita_bruta").cast("decimal(25,2)").alias("receita_bruta"),
            F.sum("valor_devolvido").cast("decimal(25,2)").alias("valor_devolvido"),
        )
        .filter(F.col("valor_devolvido") > 0)
    )
    out = g.select(
        "nome_loja",
        "cidade",
        "estado",
        "receita_bruta",
        "valor_devolvido",
        pct(F.col("valor_devolvido"), F.col("receita_bruta")).alias("taxa_devolucao_pct"),
    )
    return out.orderBy(
        F.col("taxa_devolucao_pct").desc_nulls_first(),
        F.col("nome_loja").asc_nulls_last(),
        F.col("cidade").asc_nulls_last(),
        F.col("estado").asc_nulls_last(),
    ).limit(k)


def table_preview(table: DataFrame, key: str, columns: list[str], n: int) -> DataFrame:
    """Chosen columns of a table: the ``n`` rows with the smallest primary key, in key order."""
    return table.select(*columns).orderBy(F.col(key).asc()).limit(n)


# ---------------------------------------------------------------- reference SQL
#
# Each report as DuckDB SQL over the raw line tables (the star schema CTEs
# first); tests compare the Spark reports with them.


_MONTHLY = """,
mensal AS (
  SELECT t.ano, t.mes, COUNT(*) AS linhas,
         SUM(f.qtd_vendida) AS qtd_vendida, SUM(f.receita_bruta) AS receita_bruta,
         SUM(f.valor_devolvido) AS valor_devolvido, SUM(f.receita_liquida) AS receita_liquida,
         SUM(f.lucro_bruto) AS lucro_bruto
  FROM fato_vendas f JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
  GROUP BY t.ano, t.mes
)
"""

MONTHLY_REVENUE_PROFIT_SQL = (
    _STAR
    + _MONTHLY
    + f"""
SELECT ano, mes, CAST(linhas AS BIGINT) AS total_pedidos, CAST(qtd_vendida AS BIGINT) AS volume_pecas,
       CAST(receita_bruta AS DECIMAL(25,2)) AS receita_bruta, CAST(valor_devolvido AS DECIMAL(25,2)) AS total_devolucoes,
       CAST(receita_liquida AS DECIMAL(25,2)) AS receita_liquida, CAST(lucro_bruto AS DECIMAL(25,2)) AS lucro_bruto,
       {_q.pct('lucro_bruto', 'receita_liquida')} AS margem_lucro_pct
FROM mensal ORDER BY ano, mes"""
)

MONTHLY_SALES_RECENT_FIRST_SQL = (
    _STAR
    + _MONTHLY
    + """
SELECT ano, mes, CAST(linhas AS BIGINT) AS num_transacoes, CAST(receita_liquida AS DECIMAL(25,2)) AS receita_total,
       CAST(lucro_bruto AS DECIMAL(25,2)) AS lucro_total
FROM mensal ORDER BY ano DESC, mes DESC"""
)

YEARLY_SUMMARY_SQL = (
    _STAR
    + """
SELECT t.ano, CAST(COUNT(*) AS BIGINT) AS total_vendas, CAST(SUM(f.qtd_vendida) AS BIGINT) AS itens_vendidos,
       CAST(SUM(f.qtd_devolvida) AS BIGINT) AS itens_devolvidos,
       CAST(ROUND(SUM(f.receita_bruta), 2) AS DECIMAL(25,2)) AS receita_bruta,
       CAST(ROUND(SUM(f.receita_liquida), 2) AS DECIMAL(25,2)) AS receita_liquida,
       CAST(ROUND(SUM(f.lucro_bruto), 2) AS DECIMAL(25,2)) AS lucro_bruto
FROM fato_vendas f JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
GROUP BY t.ano ORDER BY t.ano"""
)

MONTHLY_GROWTH_YTD_SQL = (
    _STAR
    + """,
mes_base AS (
  SELECT t.ano, t.mes, COUNT(*) AS total_pedidos, COUNT(DISTINCT f.sk_cliente) AS clientes_unicos,
         CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_mes, CAST(SUM(f.lucro_bruto) AS DECIMAL(25,2)) AS lucro_mes
  FROM fato_vendas f JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
  GROUP BY t.ano, t.mes
),
com_lag AS (
  SELECT *, LAG(receita_mes) OVER (PARTITION BY ano ORDER BY mes) AS receita_mes_anterior,
         CAST(SUM(receita_mes) OVER (PARTITION BY ano ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(25,2)) AS receita_acumulada_ano
  FROM mes_base
)
"""
    + f"""
SELECT ano, mes, CAST(total_pedidos AS BIGINT) AS total_pedidos, CAST(clientes_unicos AS BIGINT) AS clientes_unicos,
       receita_mes, lucro_mes, receita_mes_anterior,
       {_q.pct('receita_mes - receita_mes_anterior', 'receita_mes_anterior')} AS crescimento_mom_pct,
       receita_acumulada_ano,
       {_q.pct('lucro_mes', 'receita_mes')} AS margem_lucro_pct
FROM com_lag ORDER BY ano, mes"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = (
    _STAR
    + """
SELECT p.id_produto AS codigo_produto, p.nome_produto, p.categoria,
       CAST(SUM(f.qtd_vendida) AS BIGINT) AS quantidade_total,
       CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_total,
       CAST(SUM(f.lucro_bruto) AS DECIMAL(25,2)) AS lucro_total
FROM fato_vendas f JOIN dim_produto p ON f.sk_produto = p.sk_produto
GROUP BY p.id_produto, p.nome_produto, p.categoria
ORDER BY receita_total DESC, codigo_produto LIMIT 10"""
)

TOP_PRODUCTS_NET_QUANTITY_SQL = (
    _STAR
    + """
SELECT nome_produto, categoria, qtd_total, receita_total FROM (
  SELECT p.sk_produto, p.nome_produto, p.categoria,
         CAST(SUM(f.qtd_liquida) AS BIGINT) AS qtd_total,
         CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_total
  FROM fato_vendas f JOIN dim_produto p ON f.sk_produto = p.sk_produto
  GROUP BY p.sk_produto, p.nome_produto, p.categoria
  ORDER BY receita_total DESC, p.sk_produto LIMIT 10
) ORDER BY receita_total DESC"""
)

CATEGORY_MARGIN_SQL = (
    _STAR
    + """,
cat AS (
  SELECT p.categoria, COUNT(*) AS total_vendas,
         CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_liquida,
         CAST(SUM(f.custo_total) AS DECIMAL(25,2)) AS custo_total,
         CAST(SUM(f.lucro_bruto) AS DECIMAL(25,2)) AS lucro_bruto
  FROM fato_vendas f JOIN dim_produto p ON f.sk_produto = p.sk_produto
  GROUP BY p.categoria
)
"""
    + f"""
SELECT categoria, CAST(total_vendas AS BIGINT) AS total_vendas, receita_liquida, custo_total, lucro_bruto,
       {_q.pct('lucro_bruto', 'receita_liquida')} AS margem_pct
FROM cat ORDER BY receita_liquida DESC"""
)

STATE_PERFORMANCE_SQL = (
    _STAR
    + """,
uf AS (
  SELECT s.estado, COUNT(DISTINCT f.sk_loja) AS total_lojas_ativas, COUNT(*) AS total_pedidos,
         CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_liquida
  FROM fato_vendas f JOIN dim_loja s ON f.sk_loja = s.sk_loja
  GROUP BY s.estado
)
"""
    + f"""
SELECT estado, CAST(total_lojas_ativas AS BIGINT) AS total_lojas_ativas, CAST(total_pedidos AS BIGINT) AS total_pedidos,
       receita_liquida, {_q.ratio('receita_liquida', 'total_pedidos')} AS ticket_medio_pedido
FROM uf ORDER BY receita_liquida DESC"""
)

STORE_RETURN_RATE_SQL = (
    _STAR
    + """,
lojas AS (
  SELECT s.nome_loja, s.cidade, s.estado,
         CAST(SUM(f.receita_bruta) AS DECIMAL(25,2)) AS receita_bruta,
         CAST(SUM(f.valor_devolvido) AS DECIMAL(25,2)) AS valor_devolvido
  FROM fato_vendas f JOIN dim_loja s ON f.sk_loja = s.sk_loja
  GROUP BY s.nome_loja, s.cidade, s.estado
  HAVING SUM(f.valor_devolvido) > 0
)
"""
    + f"""
SELECT nome_loja, cidade, estado, receita_bruta, valor_devolvido,
       {_q.pct('valor_devolvido', 'receita_bruta')} AS taxa_devolucao_pct
FROM lojas ORDER BY taxa_devolucao_pct DESC NULLS FIRST, nome_loja, cidade, estado LIMIT 10"""
)
