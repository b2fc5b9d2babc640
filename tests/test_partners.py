"""Partner files: corrected deliveries, date formats, notes over lines, and the same mart in any order of loads.

Register and sales contents are made up for the tests.
"""

from __future__ import annotations

from line_tables import line_table
from test_loads import _raw
from vitrine.plans import loads, partners
from vitrine.sinks.store import MartStore

HEAD = "Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario,Observacao"
FILES = [
    ("a.csv", 1, f'{HEAD}\n13/02/2023,1,10,1,2,0,40.00,"two\n\nlines, one ""note"""\n01/03/2023,1,10,1,1,0,5.5,\n01/03/2023,99,10,1,1,0,5.5,'),
    ("b.csv", 1, f"{HEAD}\n01/02/2023,1,10,1,2,0,40.00,"),  # day or month first
    ("a.csv", 2, f"{HEAD}\n02/13/2023,1,10,1,3,0,40.00,\n02/14/2023,2,10,2,1,0,,\n14/02/2023,2,10,2,1,0,,"),
    ("c.csv", 2, f"{HEAD}\n2030-01-31,2,10,1,1,0,7,"),
]


def _lines(spark, files):
    tables = [line_table(spark, {name: (lote, text)}) for name, lote, text in files]
    out = tables[0]
    for t in tables[1:]:
        out = out.union(t)
    return out.repartition(3)


def _state(spark, target, base):
    store = MartStore(spark, target)
    runs = [r for r in store.committed_runs() if r not in base]
    sales = sorted(tuple(r) for r in partners.sales_with_origin(store, runs).collect())
    rejects = sorted(tuple(r) for r in store.read_mart(runs).rejeitos.collect())
    days = sorted(r["sk_tempo"] for r in store.read_mart().dim_tempo.collect())
    return sales, rejects, days


def test_batch_by_batch_equals_all_at_once(spark, work):
    states = []
    for name, steps in {"steps": [FILES[:2], FILES[2:], FILES[:2], FILES], "once": [FILES]}.items():
        target = f"{work}/{name}"
        loads.full_load(spark, _raw(spark), target)
        base = MartStore(spark, target).committed_runs()
        loaded = [partners.load_partner_sales(spark, _lines(spark, files), target) for files in steps]
        assert loaded == [True, True, False, False][: len(steps)]
        store = MartStore(spark, target)
        fact = store.read_mart().fato_vendas
        assert fact.count() == fact.select("sk_venda").distinct().count() == 3 + 3
        states.append(_state(spark, target, base))
    (sales, rejects, days), once = states
    assert (sales, rejects) == once[:2]
    assert [(r[:3], r[6], r[7], float(r[10])) for r in sales] == [(("a.csv", 2, 2), 20230213, 3, 40.0), (("a.csv", 2, 3), 20230214, 1, 0.0), (("c.csv", 2, 2), 20300131, 1, 7.0)]
    assert rejects == [("a.csv", 2, 4, "data"), ("b.csv", 1, 2, "formato")]
    assert set(once[2]) <= set(days)
    formats = spark.read.parquet(f"{work}/once/{partners.DATE_FORMATS_TABLE}").select("arquivo", "formato")
    assert sorted(map(str, formats.collect())) == ["Row(arquivo='a.csv', formato='MM/DD/YYYY')", "Row(arquivo='b.csv', formato=None)", "Row(arquivo='c.csv', formato='YYYY-MM-DD')"]
