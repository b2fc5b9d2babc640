"""Full and append loads: publishing, the gate, reruns and batch order.

Register and sales contents are made up for the tests.
"""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from line_tables import line_table, raw_inputs
from vitrine import jobs
from vitrine.plans import loads, quality
from vitrine.plans.star import Mart, build_mart
from vitrine.sinks.store import MartStore

HEAD_C = "Id Cliente,Nome Completo,Genero,Data de Nacimento"
HEAD_P = "Id Produto,Nome Produto,Categoria,Marca,Preço Unit.,Custo Unit."
HEAD_S = "Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario"
STORES = "T,,\n,,\nN,,\nId Loja,Cidade,Estado\n1,A,X\n2,B,Y"


def _raw(spark):
    return raw_inputs(
        spark,
        {
            "clientes_000.csv": (1, f"{HEAD_C}\n1,Ana,F,1990-01-01\n2,Beto,M,1980-05-05"),
            "clientes_atualizacao_000.csv": (2, f"{HEAD_C}\n8,Caio,M,\n7,Duda,F,\n1,Ana Outra,F,"),
        },
        {
            "produtos_000.csv": (1, f"{HEAD_P}\n10,Mouse,Acc,Alfa,40.00,20.00"),
            "produtos_atualizacao_000.csv": (2, f"{HEAD_P}\n11,Teclado,Acc,Beta,90.00,50.00\n10,Mouse,Acc,Alfa,44.00,22.00"),
        },
        {"lojas_000.csv": (1, STORES)},
        {
            "vendas_2022_000.csv": (1, f"{HEAD_S}\n2022-01-01,1,10,1,2,0,40.00\n2022-01-02,8,10,1,1,0,40.00"),
            "vendas_2023_000.csv": (2, f"{HEAD_S}\n2023-01-01,8,11,2,1,0,90.00\n2023-01-01,7,10,9,1,0,40.00"),
        },
    )


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_load_publishes_and_reruns_replace(spark, work):
    raw = _raw(spark)
    stages = {r["etapa"]: r["linhas"] for r in loads.full_load(spark, raw, work).collect()}
    assert stages["vendas_lidas"] == stages["fato_vendas"] + stages["vendas_rejeitadas"] == 4
    assert stages["dim_cliente"] == 4 and stages["fato_vendas"] == 3
    first = MartStore(spark, work).read_mart()
    before = _sorted(first.fato_vendas)
    loads.full_load(spark, raw, work)
    again = MartStore(spark, work).read_mart()
    assert _sorted(again.fato_vendas) == before
    assert again.dim_cliente.count() == 4


def test_gate_failure_publishes_nothing(spark, work, monkeypatch):
    raw = _raw(spark)
    loads.full_load(spark, raw, work)
    store = MartStore(spark, work)
    published = store.committed_runs()
    monkeypatch.setattr(loads.quality, "gate_failures", lambda mart: ["orfaos_dim_cliente"])
    with pytest.raises(loads.GateError):
        loads.full_load(spark, raw, work)
    assert store.committed_runs() == published
    assert store.read_mart().fato_vendas.count() == 3


def test_append_batches_then_rerun_adds_nothing(spark, work):
    raw = _raw(spark)
    r1 = loads.append_load(spark, raw, work, 1)
    r2 = loads.append_load(spark, raw, work, 2)
    c2 = {r["tabela"]: r["linhas_novas"] for r in r2.counts.collect()}
    assert c2["dim_cliente"] == 2 and c2["dim_produto"] == 1 and c2["fato_vendas"] == 1 and c2["rejeitos"] == 1
    new_c = _sorted(r2.added.dim_cliente.select("sk_cliente", "id_cliente"))
    assert new_c == [(3, 8), (4, 7)]
    assert _sorted(r2.added.fato_vendas.select("sk_venda")) == [(2,)]
    rerun = loads.append_load(spark, raw, work, 2)
    assert all(r["linhas_novas"] == 0 for r in rerun.counts.collect())
    appended = MartStore(spark, work).read_mart()
    full = build_mart(raw)
    for t in ("dim_cliente", "dim_produto", "dim_loja", "dim_tempo"):
        assert _sorted(getattr(appended, t)) == _sorted(getattr(full, t)), t
    assert r1.counts.filter(F.col("tabela") == "fato_vendas").first()["linhas_novas"] == 1


def test_clustered_fact_prunes_years(spark, work):
    from vitrine.sinks.tables import read_clustered_fact, write_clustered_fact

    raw = _raw(spark)
    fact = build_mart(raw).fato_vendas
    path = f"{work}/fato"
    write_clustered_fact(fact, path)
    back = read_clustered_fact(spark, path)
    assert sorted(tuple(r)[1:] for r in back.collect()) == _sorted(fact)
    one_year = back.filter(F.col("ano") == 2022)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "(ano#" in plan
    assert {r["ano"] for r in one_year.collect()} == {2022}


def test_store_reads_chosen_years(spark, work):
    loads.full_load(spark, _raw(spark), work)
    store = MartStore(spark, work)
    only_2023 = store.read_fact(years=[2023])
    assert {r["sk_tempo"] // 10000 for r in only_2023.collect()} == {2023}
    plan = only_2023._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan
    assert store.read_fact().count() == store.read_mart().fato_vendas.count() == 3


def test_every_input_file_is_recorded_once(spark, work):
    raw = _raw(spark)
    loads.append_load(spark, raw, work, 1)
    loads.append_load(spark, raw, work, 2)
    files = MartStore(spark, work).read_table(loads.LOADED_FILES, loads.LOADED_FILES_SCHEMA)
    assert sorted(r.arquivo for r in files.collect()) == [
        "clientes_000.csv", "clientes_atualizacao_000.csv", "lojas_000.csv", "produtos_000.csv",
        "produtos_atualizacao_000.csv", "vendas_2022_000.csv", "vendas_2023_000.csv",
    ]


def test_second_load_on_the_same_mart_version_fails(spark, work):
    store = MartStore(spark, work)
    store.commit(["a"], after=0)
    with pytest.raises(RuntimeError, match="could not publish"):
        store.commit(["b"], after=0)
    assert store.committed_runs() == ["a"]
    with pytest.raises(FileNotFoundError, match="lacks the table dim_cliente"):
        store.read_mart()


def test_too_long_name_leaves_the_old_mart(spark, work):
    raw = _raw(spark)
    loads.append_load(spark, raw, work, 1)
    before = MartStore(spark, work).committed_runs()
    bad = raw_inputs(spark, {"clientes_1.csv": (2, f"{HEAD_C}\n9,{'x' * 151},F,")}, {"p.csv": (2, HEAD_P)}, {"l.csv": (2, STORES)}, {"v.csv": (2, HEAD_S)})
    with pytest.raises(loads.GateError):
        loads.append_load(spark, bad, work, 2)
    assert MartStore(spark, work).committed_runs() == before


def test_append_reads_no_stored_fact(spark, work):
    raw = _raw(spark)
    loads.append_load(spark, raw, work, 1)
    for name in os.listdir(f"{work}/fato_vendas"):
        for path in Path(work, "fato_vendas", name).rglob("*.parquet"):
            path.write_bytes(b"damaged on purpose for this test")
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    added = loads.append_load(spark, raw, work, 2)
    assert _sorted(added.added.fato_vendas.select("sk_venda")) == [(2,)]


def test_damaged_batch_fails(spark, work):
    """New rows that reuse a stored key, or refer to a missing customer, aren't published."""
    raw = _raw(spark)
    loads.full_load(spark, raw, work)
    mart = MartStore(spark, work).read_mart()
    stored = {d: getattr(mart, d) for d in quality.FACT_KEYS}
    none = {d: df.limit(0) for d, df in stored.items()}
    highest = loads.highest_keys(MartStore(spark, work), MartStore(spark, work).committed_runs())
    assert highest == {"dim_cliente": 4, "dim_produto": 2, "dim_loja": 2, "dim_tempo": 20230101, "fato_vendas": 3}

    def failures(lowest, **changed):
        return quality.batch_failures(Mart(**{**none, "fato_vendas": mart.fato_vendas.limit(0), **changed}), stored, lowest, highest)

    new = mart.fato_vendas.withColumn("sk_venda", F.col("sk_venda") + 3)
    assert failures({"fato_vendas": 4}, fato_vendas=new) == []
    assert failures({"fato_vendas": 3}, fato_vendas=new) == ["duplicados_fato_vendas.sk_venda"]
    assert failures({}, fato_vendas=new.union(new)) == ["duplicados_fato_vendas.sk_venda"]
    assert failures({}, fato_vendas=new.withColumn("sk_cliente", F.lit(77))) == ["orfaos_dim_cliente"]
    assert failures({}, dim_cliente=stored["dim_cliente"].withColumn("sk_cliente", F.col("sk_cliente") + 4)) == ["duplicados_dim_cliente.id_cliente"]


def test_many_runs_are_one_scan(spark, work):
    store = MartStore(spark, work)
    for i in range(50):
        spark.createDataFrame([(f"f{i}", i)], loads.LOADED_FILES_SCHEMA).coalesce(1).write.parquet(store.run_path(f"r{i}", loads.LOADED_FILES))
    files = store.read_table(loads.LOADED_FILES, loads.LOADED_FILES_SCHEMA, [f"r{i}" for i in range(49)])
    assert files._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    assert files.count() == 49


def test_rejects_enter_when_their_ids_are_registered(spark, work):
    """Sales that wait for a customer, for a customer and a product, for ever, and one without a date."""
    first = f"{HEAD_S}\n2022-01-02,8,10,1,1,0,40\n2022-01-02,8,10,1,1,0,40\n2022-01-03,7,11,1,2,0,40\n2022-01-04,99,10,1,1,0,40\n2022-13-04,8,10,1,1,0,40\n2022-01-05,1,10,1,1,0,9"
    raw = raw_inputs(
        spark,
        {"c1.csv": (1, f"{HEAD_C}\n1,Ana,F,"), "c2.csv": (2, f"{HEAD_C}\n8,Caio,M,\n7,Duda,F,"), "c3.csv": (3, f"{HEAD_C}\n7,Duda,F,\n8,Caio,M,")},
        {"p1.csv": (1, f"{HEAD_P}\n10,Mouse,Acc,Alfa,40,20"), "p3.csv": (3, f"{HEAD_P}\n11,Teclado,Acc,Beta,90,50\n10,Mouse,Acc,Alfa,1,1")},
        {"l1.csv": (1, STORES)},
        {"v1.csv": (1, first), "v2.csv": (2, f"{HEAD_S}\n2023-01-01,7,11,1,1,0,90")},
    )
    for lote in (1, 2, 2, 3, 3):
        loads.append_load(spark, raw, work, lote, recover=True)
    store = MartStore(spark, work)
    assert _sorted(loads.sales_recovery(store).select("arquivo", "linha", "motivo", "lote_aceito").fillna(0)) == [
        ("v1.csv", 2, "cliente", 2), ("v1.csv", 3, "cliente", 2), ("v1.csv", 4, "cliente", 3), ("v1.csv", 5, "cliente", 0), ("v1.csv", 6, "cliente", 0), ("v2.csv", 2, "produto", 3),
    ]
    assert _sorted(loads.open_rejects(store).select("linha")) == [(5,), (6,)]
    full, got = build_mart(raw), store.read_mart()
    assert _sorted(got.fato_vendas.drop("sk_venda")) == _sorted(full.fato_vendas.drop("sk_venda"))
    assert got.fato_vendas.select("sk_venda").distinct().count() == 5


def test_batch_in_one_split_is_parsed_by_many_tasks(spark, work):
    """The sales files of each batch lie in one split of their table."""
    sales = {f"v{lote}.csv": (lote, "\n".join([HEAD_S, *["2022-01-01,1,10,1,1,0,40"] * 20000])) for lote in (1, 2)}
    raw = raw_inputs(spark, {"c.csv": (1, f"{HEAD_C}\n1,Ana,F,")}, {"p.csv": (1, f"{HEAD_P}\n10,Mouse,Acc,Alfa,40,20")}, {"l.csv": (1, STORES)}, sales)
    for lote in (1, 2):
        raw.sales.filter(F.col("lote") == lote).coalesce(1).write.mode("append").parquet(f"{work}/lines")
    stored = replace(raw, sales=spark.read.schema(raw.sales.schema).parquet(f"{work}/lines"))
    run = loads.append_load(spark, stored, f"{work}/mart", 2).run
    parsed = spark.read.parquet(MartStore(spark, f"{work}/mart").run_path(run, f"{loads.STAGING}/vendas_resolvidas"))
    parts = [r["count"] for r in parsed.groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) == 20000 and max(parts) < 10000


def test_report_on_a_mart_too_faulty_to_publish(spark, work):
    """A name beyond its column's length stops the load, not the report."""
    sources = {"cadastro_clientes": f"{HEAD_C}\n1,{'x' * 151},F,", "cadastro_produtos": f"{HEAD_P}\n10,Mouse,Acc,Alfa,40,20", "cadastro_lojas": STORES, "base_vendas": f"{HEAD_S}\n2022-01-01,1,10,1,1,0,40"}
    for table, text in sources.items():
        line_table(spark, {f"{table}.csv": (1, text)}).write.parquet(f"{work}/{table}.parquet")
    spark.createDataFrame([("PE", "X", "Brasil")], "sigla string, estado string, pais string").write.parquet(f"{work}/siglas_estado.parquet")
    with pytest.raises(loads.GateError, match="nome_cliente"):
        jobs.published_mart(spark, work)
    report = {r["checagem"]: r for r in jobs.mart_validation_report(spark, work).collect()}
    assert report["contagem_fato_vendas"]["linhas"] == report["contagem_dim_cliente"]["linhas"] == 1
    assert all(r["aprovado"] for r in report.values())
