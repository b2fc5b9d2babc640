"""A small dirty mart, with every expected row worked out by hand.

All names, ids and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from line_tables import raw_inputs
from vitrine.plans import quality, reports
from vitrine.plans.star import build_mart

CUSTOMERS = """Id Cliente,Nome Completo,Genero,Data de Nacimento
7,Bia," feminino ",1991-03-04
3.0,Davi,M,1988-02-30
7,Bia Duplicada,M,2000-01-01
,Sem Id,F,1970-01-01
5,,X,1975-12-31"""

PRODUCTS = """Id Produto,Nome Produto,Categoria,Marca,Preço Unit.,Custo Unit.
20,Mouse,Acessórios,Alfa,"40.,5",25.00
10,Monitor,Telas,Beta,"1,5",n/d
20,Mouse Novo,Acessórios,Alfa,99,99"""

STORES = """Cadastro de lojas,,
,,
Exportado em 2024,,
" Id Loja ",Localidade,Estado
2," Recife ",Pernambuco
Id Loja,Localidade,Estado
1,,
,,
2,Olinda,Pernambuco"""

SALES_2022 = """Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario
2022-01-03,7,20,2,2,,"40.,5"
2022-01-03,7,20,2,2,,"40.,5"
2022-03-05,3,10,2,3.9,1,100
2022-04-01,99,10,2,1,0,100
2022-02-30,7,10,2,1,0,100"""

SALES_2024 = """Id Loja,Data Venda,Id Cliente,Id Produto,Qtd. Vendida,Qtd. Devolvida,Preco Unitario
1,2024-02-29,5,20,0,1,40
2,2024-07-07,3,20,1,0,abc"""


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    from vitrine.sinks.tables import write_parquet

    folder = tmp_path_factory.mktemp("dirty-mart")
    raw = raw_inputs(
        spark,
        {"clientes_000.csv": (1, CUSTOMERS)},
        {"produtos_000.csv": (1, PRODUCTS)},
        {"lojas_000.csv": (1, STORES)},
        {"vendas_2022_000.csv": (1, SALES_2022), "vendas_2024_000.csv": (3, SALES_2024)},
    )
    return build_mart(raw, keep=lambda name, df: write_parquet(df, f"{folder}/{name}"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customers(mart):
    got = sorted(rows(mart.dim_cliente))
    assert got == [
        (1, 7, "Bia", "Feminino", dt.date(1991, 3, 4)),
        (2, 3, "Davi", "Masculino", None),
        (3, 5, "Não Informado", None, dt.date(1975, 12, 31)),
    ]


def test_products(mart):
    assert sorted(rows(mart.dim_produto)) == [
        (1, 20, "Mouse", "Acessórios", "Alfa", D("40.50"), D("25.00")),
        (2, 10, "Monitor", "Telas", "Beta", None, None),
    ]


def test_stores(mart):
    assert sorted(rows(mart.dim_loja)) == [
        (1, 2, "Loja 2 - Recife", "Recife", "Pernambuco", "Não Encontrado"),
        (2, 1, "Loja 1 - Não Informado", "Não Informado", "Não Informado", "Não Encontrado"),
    ]


def test_time(mart):
    t = {r["sk_tempo"]: r for r in mart.dim_tempo.collect()}
    assert sorted(t) == [20220103, 20220305, 20220401, 20240229, 20240707]
    assert t[20220103]["nome_dia_semana"] == "Segunda-feira"
    assert t[20220305]["nome_dia_semana"] == "Sábado"
    assert t[20220401]["nome_dia_semana"] == "Sexta-feira"
    assert t[20240229]["nome_dia_semana"] == "Quinta-feira"
    r = t[20240707]
    assert (r["nome_dia_semana"], r["nome_mes"], r["semestre"], r["nome_trimestre"]) == (
        "Domingo",
        "Julho",
        "2º Semestre",
        "3º Trimestre",
    )


def test_fact(mart):
    def m(*xs):
        return tuple(D(x) for x in xs)

    expected = [
        (1, 1, 1, 1, 20220103, 2, 0, 2) + m("40.50", "25.00", "81.00", "0.00", "81.00", "50.00", "31.00"),
        (2, 1, 1, 1, 20220103, 2, 0, 2) + m("40.50", "25.00", "81.00", "0.00", "81.00", "50.00", "31.00"),
        (3, 2, 2, 1, 20220305, 3, 1, 2) + m("100.00", "0.00", "300.00", "100.00", "200.00", "0.00", "200.00"),
        (4, 3, 1, 2, 20240229, 0, 1, -1) + m("40.00", "25.00", "0.00", "40.00", "-40.00", "-25.00", "-15.00"),
        (5, 2, 1, 1, 20240707, 1, 0, 1) + m("0.00", "25.00", "0.00", "0.00", "0.00", "25.00", "-25.00"),
    ]
    assert sorted(rows(mart.fato_vendas)) == expected


def test_rejects(mart):
    got = sorted((r["linha"], r["motivo"]) for r in mart.rejeitos.collect())
    assert got == [(5, "cliente"), (6, "data")]


def test_growth_report(mart):
    got = rows(reports.monthly_growth_ytd(mart))
    assert got == [
        (2022, 1, 2, 1, D("162.00"), D("62.00"), None, None, D("162.00"), D("38.27")),
        (2022, 3, 1, 1, D("200.00"), D("200.00"), D("162.00"), D("23.46"), D("362.00"), D("100.00")),
        (2024, 2, 1, 1, D("-40.00"), D("-15.00"), None, None, D("-40.00"), D("37.50")),
        (2024, 7, 1, 1, D("0.00"), D("-25.00"), D("-40.00"), D("-100.00"), D("-40.00"), None),
    ]


def test_return_rate_null_first(mart):
    got = rows(reports.store_return_rate(mart))
    assert got == [
        ("Loja 1 - Não Informado", "Não Informado", "Não Informado", D("0.00"), D("40.00"), None),
        ("Loja 2 - Recife", "Recife", "Pernambuco", D("462.00"), D("100.00"), D("21.65")),
    ]


def test_state_performance(mart):
    got = rows(reports.state_performance(mart))
    assert got == [
        ("Pernambuco", 1, 4, D("362.00"), D("90.50")),
        ("Não Informado", 1, 1, D("-40.00"), D("-40.00")),
    ]


def test_checks_on_sound_mart(mart):
    assert rows(quality.check_measure_values(mart)) == [("valores_medidas", 1, False)]
    assert all(r["orfaos"] == 0 for r in quality.check_foreign_keys(mart).collect())
    assert rows(quality.check_any_orphan(mart)) == [("orfaos_qualquer", 0, True)]
    assert rows(quality.check_null_keys(mart)) == [("chaves_nulas", 0, True)]
    assert rows(quality.check_negative_inputs(mart)) == [("entradas_negativas", 0, True)]
    assert all(r["aprovado"] for r in quality.check_unique_keys(mart).collect())
    assert all(r["aprovado"] for r in quality.check_column_constraints(mart).collect())


def test_checks_on_damaged_copy(mart):
    from dataclasses import replace

    from pyspark.sql import functions as F

    damaged = replace(
        mart,
        dim_cliente=mart.dim_cliente.filter(F.col("sk_cliente") != 2),
        dim_produto=mart.dim_produto.filter(F.col("sk_produto") != 2),
    )
    fk = {r["dimensao"]: r["orfaos"] for r in quality.check_foreign_keys(damaged).collect()}
    assert fk == {"dim_cliente": 2, "dim_produto": 1, "dim_loja": 0, "dim_tempo": 0}
    assert rows(quality.check_any_orphan(damaged)) == [("orfaos_qualquer", 2, False)]
    pairs = sorted(rows(quality.orphan_anti_join(damaged)))
    assert pairs == [(3, "dim_cliente"), (3, "dim_produto"), (5, "dim_cliente")]
    flags = sorted(rows(quality.multi_left_join(damaged)))
    assert flags == [(3, False, False, True, True), (5, False, True, True, True)]


def test_time_dimension_upgrade(mart):
    from vitrine.plans.upgrade import upgrade_time_dimension

    current = sorted(rows(mart.dim_tempo))
    older = mart.dim_tempo.drop("semestre", "nome_trimestre")
    assert sorted(rows(upgrade_time_dimension(older))) == current
    assert sorted(rows(upgrade_time_dimension(mart.dim_tempo))) == current


def test_location_dimension(spark, mart):
    from vitrine.plans.location import location_dimension

    codes = spark.createDataFrame([("PE", "Pernambuco", "Brasil")], "sigla string, estado string, pais string")
    got = sorted(rows(location_dimension(mart.dim_loja, codes)))
    assert got == [
        (1, "Recife", "Pernambuco", "PE", "Não Encontrado"),
        (2, "Não Informado", "Não Informado", None, "Não Encontrado"),
    ]


def test_monthly_sums_keep_their_type(mart):
    for report in (reports.monthly_revenue_profit(mart), reports.monthly_sales_recent_first(mart)):
        sums = [t for c, t in report.dtypes if c.startswith(("receita", "lucro", "total_dev"))]
        assert set(sums) == {"decimal(25,2)"}


def test_missing_gross_revenue_is_no_violation(mart):
    unknown = replace(mart, fato_vendas=mart.fato_vendas.withColumns({"receita_bruta": F.lit(None).cast("decimal(15,2)"), "receita_liquida": F.lit(1), "lucro_bruto": F.lit(1)}))
    assert rows(quality.check_measure_values(unknown)) == [("valores_medidas", 0, True)]


def test_duplicate_keys_are_counted_exactly(mart):
    """Copies planted in a sound mart: of rows with keys in several blocks of 32,768, a date and a null."""
    from dataclasses import replace

    from vitrine.plans import quality

    spark = mart.fato_vendas.sparkSession
    fact = spark.createDataFrame([(i,) for i in [1, 1, 1, 32768, 32769, 32769, 10**12, 10**12, 5, None, None]], "sk_venda bigint")
    times = mart.dim_tempo.select("sk_tempo", "data").limit(1)
    damaged = replace(mart, fato_vendas=fact, dim_tempo=times.union(times))
    found = {(r.tabela, r.coluna): r.duplicados for r in quality.check_unique_keys(damaged).collect()}
    assert len(found) == 9
    assert {k: n for k, n in found.items() if n} == {("fato_vendas", "sk_venda"): 3, ("dim_tempo", "sk_tempo"): 1, ("dim_tempo", "data"): 1}


def test_damaged_rows_fail_their_checks(mart):
    """A sale without a customer key, one with a negative price and one with a negative quantity; each check counts its own."""
    from dataclasses import replace

    from pyspark.sql import functions as F

    from vitrine.plans import quality

    one = mart.fato_vendas.limit(1)
    lost = one.withColumn("sk_cliente", F.lit(None).cast("int"))
    cheap = one.withColumn("preco_unitario", F.lit(-1).cast("decimal(15,2)"))
    fewer = one.withColumn("qtd_vendida", F.lit(-2))
    damaged = replace(mart, fato_vendas=mart.fato_vendas.union(lost).union(cheap).union(fewer))
    before = quality.check_negative_inputs(mart).first()["violacoes"]
    assert tuple(quality.check_null_keys(damaged).first())[1:] == (1, False)
    assert tuple(quality.check_negative_inputs(damaged).first())[1:] == (before + 2, False)
    n = damaged.fato_vendas.count()
    assert [quality.check_min_volume(damaged, least).first()["aprovado"] for least in (n, n + 1)] == [True, False]
