"""Streaming ingest and monthly totals over landed files, with a restart between landings.

Sales contents are made up for the test.
"""

from __future__ import annotations

import pytest

from line_tables import line_table, raw_inputs
from vitrine.plans import reports
from vitrine.plans.star import build_mart
from vitrine.sinks.epochs import EpochSink
from vitrine.streaming.ingest import (
    IngestPaths,
    read_ingested,
    read_monthly_totals,
    start_monthly_totals,
    start_sales_ingest,
)

HEAD_S = "Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario"
SALES = {
    "vendas_2022_000.csv": (1, f"{HEAD_S}\n2022-01-01,1,10,1,2,0,40.00\n2022-01-01,1,10,1,2,0,40.00\n2022-02-01,9,10,1,1,0,5"),
    "vendas_2023_000.csv": (2, f"{HEAD_S}\n2022-12-30,1,10,1,1,1,40.00\n2023-03-01,1,10,1,3,0,abc"),
}


@pytest.fixture(scope="module")
def mart(spark):
    return build_mart(raw_inputs(
        spark,
        {"c.csv": (1, "Id Cliente,Nome Completo,Genero,Data de Nacimento\n1,Ana,F,")},
        {"p.csv": (1, "Id Produto,Nome Produto,Categoria,Marca,Preço Unit.,Custo Unit.\n10,Mouse,A,B,40,20.50")},
        {"l.csv": (1, "T,,\n,,\nN,,\nId Loja,Cidade,Estado\n1,A,X")},
        SALES,
    ))


def _without_key(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_stream_matches_batch(spark, work, mart):
    paths = IngestPaths(f"{work}/landing", f"{work}/fato", f"{work}/rej", f"{work}/ck")
    for name, spec in SALES.items():
        line_table(spark, {name: spec}).coalesce(1).write.mode("append").parquet(paths.landing)
        start_sales_ingest(spark, paths, mart.dim_cliente, mart.dim_produto, mart.dim_loja).awaitTermination()
        start_monthly_totals(spark, paths.fact, f"{work}/mensal", f"{work}/ck2").awaitTermination()
    fact, rejects = read_ingested(spark, paths)
    assert _without_key(fact) == _without_key(mart.fato_vendas)
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(tuple(r) for r in mart.rejeitos.collect())
    assert fact.select("sk_venda").distinct().count() == fact.count()
    got = [tuple(r) for r in read_monthly_totals(spark, f"{work}/mensal").collect()]
    assert got == [tuple(r) for r in reports.monthly_revenue_profit(mart).collect()]


def test_stop_between_fact_and_rejects(spark, work, mart, monkeypatch):
    """The epoch that stopped half way is finished by the next start, without doubling its fact rows."""
    paths = IngestPaths(f"{work}/landing", f"{work}/fato", f"{work}/rej", f"{work}/ck")
    for name, spec in SALES.items():
        line_table(spark, {name: spec}).coalesce(1).write.mode("append").parquet(paths.landing)
    write, stops = EpochSink.write, ["once"]

    def stopping(self, df, epoch):
        if self.base == paths.rejects and stops:
            stops.pop()
            raise RuntimeError("stopped on purpose by the test")
        write(self, df, epoch)

    monkeypatch.setattr(EpochSink, "write", stopping)
    dimensions = (mart.dim_cliente, mart.dim_produto, mart.dim_loja)
    with pytest.raises(Exception, match="stopped on purpose"):
        start_sales_ingest(spark, paths, *dimensions).awaitTermination()
    fact, rejects = read_ingested(spark, paths)
    assert fact.count() > 0 and rejects.count() == 0
    start_sales_ingest(spark, paths, *dimensions).awaitTermination()
    fact, rejects = read_ingested(spark, paths)
    assert _without_key(fact) == _without_key(mart.fato_vendas)
    assert rejects.count() == mart.rejeitos.count()


def test_lines_are_parsed_once(spark, work, mart, monkeypatch):
    """Both writes of an epoch start from the resolved sales, not from the text of the lines."""
    paths = IngestPaths(f"{work}/landing", f"{work}/fato", f"{work}/rej", f"{work}/ck")
    line_table(spark, dict([next(iter(SALES.items()))])).coalesce(1).write.parquet(paths.landing)
    write, plans = EpochSink.write, []

    def noting(self, df, epoch):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        write(self, df, epoch)

    monkeypatch.setattr(EpochSink, "write", noting)
    start_sales_ingest(spark, paths, mart.dim_cliente, mart.dim_produto, mart.dim_loja).awaitTermination()
    assert len(plans) == 2
    assert all("InMemoryRelation" in p and "split(" not in p.split("InMemoryRelation")[0] for p in plans)


def test_epoch_sink_is_exactly_once(spark, work):
    sink = EpochSink(spark, f"{work}/out")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    sink.write(first, 0)
    sink.write(spark.createDataFrame([(9,)], "x int"), 0)
    # A cut-short attempt stays hidden under a name starting with "_".
    spark.createDataFrame([(7,)], "x int").write.parquet(f"{work}/out/_attempt-000000000001-cut")
    sink.write(spark.createDataFrame([(3,)], "x int"), 1)
    assert sorted(r["x"] for r in sink.read(first.schema).collect()) == [1, 2, 3]
    assert sorted(r["x"] for r in sink.read_latest(first.schema).collect()) == [3]
    assert sorted(sink.committed()) == [0, 1]
