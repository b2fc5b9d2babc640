"""Plans stay inside the JVM: no Python UDFs in parsing, building or reporting."""

from __future__ import annotations

from line_tables import raw_inputs
from test_dirty_mart import CUSTOMERS, PRODUCTS, SALES_2022, SALES_2024, STORES

from vitrine.plans import quality, reports
from vitrine.plans.star import build_mart

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark):
    raw = raw_inputs(
        spark,
        {"clientes_000.csv": (1, CUSTOMERS)},
        {"produtos_000.csv": (1, PRODUCTS)},
        {"lojas_000.csv": (1, STORES)},
        {"vendas_2022_000.csv": (1, SALES_2022), "vendas_2024_000.csv": (3, SALES_2024)},
    )
    mart = build_mart(raw)
    frames = [
        mart.fato_vendas,
        mart.rejeitos,
        mart.dim_cliente,
        mart.dim_loja,
        reports.monthly_growth_ytd(mart),
        reports.store_return_rate(mart),
        quality.check_unique_keys(mart),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_reports_aggregate_before_joining(spark):
    raw = raw_inputs(
        spark,
        {"clientes_000.csv": (1, CUSTOMERS)},
        {"produtos_000.csv": (1, PRODUCTS)},
        {"lojas_000.csv": (1, STORES)},
        {"vendas_2022_000.csv": (1, SALES_2022)},
    )
    mart = build_mart(raw)
    plan = reports.monthly_revenue_profit(mart)._jdf.queryExecution().optimizedPlan().toString()
    # The first aggregate over the fact is keyed by its date key, below the join to the calendar.
    assert plan.index("Join") < plan.rindex("Aggregate [sk_tempo")


def test_customers_are_counted_by_month_and_keys_by_column(spark):
    raw = raw_inputs(
        spark,
        {"clientes_000.csv": (1, CUSTOMERS)},
        {"produtos_000.csv": (1, PRODUCTS)},
        {"lojas_000.csv": (1, STORES)},
        {"vendas_2022_000.csv": (1, SALES_2022)},
    )
    mart = build_mart(raw)
    growth = reports.monthly_growth_ytd(mart)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [sk_tempo" not in growth  # no sums by day and customer, which are nearly as many as the sales
    assert "Generate" not in quality.orphan_key_counts(mart)._jdf.queryExecution().optimizedPlan().toString()
