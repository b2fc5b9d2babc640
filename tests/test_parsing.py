"""CSV records from line tables: quoting, tokens, headers, widths and column order.

File contents are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from line_tables import line_table
from vitrine.sources.lines import long_form, parse_records, split_fields
from vitrine.sources.spreadsheets import (
    customer_records,
    product_records,
    sales_records,
    store_column_choice,
    store_file_records,
    store_records,
)


def test_quotes_tokens_and_short_records(spark):
    text = 'a,b,c\n"x, y","say ""hi""",NA\n1,,\n\n2\n"",n/a,#N/A'
    recs = long_form(parse_records(line_table(spark, {"f.csv": (1, text)})))
    got = sorted((r["linha"], r["coluna"], r["valor"]) for r in recs.collect())
    assert got == [
        (2, "a", "x, y"), (2, "b", 'say "hi"'), (2, "c", None),
        (3, "a", "1"), (3, "b", None), (3, "c", None),
        (5, "a", "2"), (5, "b", None), (5, "c", None),
        (6, "a", None), (6, "b", None), (6, "c", None),
    ]


def test_values_keep_spaces_and_case(spark):
    recs = long_form(parse_records(line_table(spark, {"f.csv": (1, "a,b\n na , NULL ")})))
    assert sorted((r["coluna"], r["valor"]) for r in recs.collect()) == [("a", " na "), ("b", " NULL ")]


def test_wider_record_fails(spark):
    recs = parse_records(line_table(spark, {"f.csv": (1, "a,b\n1,2,3")}))
    with pytest.raises((PySparkException, Py4JJavaError)):
        recs.collect()


def test_sales_files_align_by_name(spark):
    files = {
        "vendas_2022_000.csv": (1, "Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario\n2022-01-01,1,2,3,4,,9.90"),
        "vendas_2023_000.csv": (2, "Id Loja,Data Venda,Id Cliente,Id Produto,Qtd. Vendida,Qtd. Devolvida,Preco Unitario\n3,2023-01-01,1,2,4,1,9.90"),
        "vendas_2024_000.csv": (3, 'Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario,Observacao\n2024-01-01,1,2,3,4,0,9.90,"nota, com ""aspas"""'),
    }
    recs = sales_records(line_table(spark, files))
    got = sorted(tuple(r)[3:] for r in recs.collect())
    assert got == [
        ("2022-01-01", "1", "2", "3", "4", None, "9.90"),
        ("2023-01-01", "1", "2", "3", "4", "1", "9.90"),
        ("2024-01-01", "1", "2", "3", "4", "0", "9.90"),
    ]


def test_missing_required_product_column_fails(spark):
    recs = product_records(line_table(spark, {"p.csv": (1, "Id Produto,Nome Produto\n1,x")}))
    with pytest.raises((PySparkException, Py4JJavaError)):
        recs.collect()


STORES_1 = "Cadastro,,\n,,\nNota,,\n Id Loja ,Cidade,Estado\n1,A,B\nId Loja,Cidade,Estado\n,,\n2,C,"
STORES_3 = "Titulo,,,\n\n,,,\nNota,,,\nId Loja,Localidade,Estado,Pais\n3,D,E,F\nId Loja,Localidade,Estado,Pais\n,,,"


def test_store_header_after_preamble(spark):
    lines = line_table(spark, {"lojas_000.csv": (1, STORES_1), "lojas_atualizacao_000.csv": (3, STORES_3)})
    all_records = store_file_records(lines)
    assert sorted((r["arquivo"], r["linha"]) for r in all_records.collect()) == [
        ("lojas_000.csv", 5), ("lojas_000.csv", 6), ("lojas_000.csv", 7), ("lojas_000.csv", 8),
        ("lojas_atualizacao_000.csv", 6), ("lojas_atualizacao_000.csv", 7), ("lojas_atualizacao_000.csv", 8),
    ]
    kept = sorted(tuple(r) for r in store_records(lines).collect())
    assert kept == [
        (1, "lojas_000.csv", 5, "1", "A", "B", None),
        (1, "lojas_000.csv", 7, None, None, None, None),
        (1, "lojas_000.csv", 8, "2", "C", None, None),
        (3, "lojas_atualizacao_000.csv", 6, "3", "D", "E", "F"),
        (3, "lojas_atualizacao_000.csv", 8, None, None, None, None),
    ]
    choice = sorted(tuple(r) for r in store_column_choice(lines).collect())
    assert choice == [("lojas_000.csv", "Cidade", True, False), ("lojas_atualizacao_000.csv", "Localidade", True, True)]


def test_very_long_quoted_field(spark):
    value = "a,b" * 40_000 + '""' * 1000
    lines = line_table(spark, {"f.csv": (1, f'x,y\n1,"{value}"')})
    assert parse_records(lines).first().fields == ["1", value.replace('""', '"')]


def test_file_without_its_header_fails_by_name(spark):
    lines = line_table(spark, {"whole.csv": (1, "x\n1"), "cut.csv": (1, "x\n1\n2")}).filter("arquivo = 'whole.csv' or linha > 1")
    with pytest.raises(Exception, match="without its header line: cut.csv"):
        parse_records(lines).collect()


def test_register_without_ids_fails_by_name(spark):
    customers = line_table(spark, {"c.csv": (1, "Nome Completo,Genero,Data de Nacimento\nAna,F,2000-01-01")})
    with pytest.raises(Exception, match="customer file lacks a required column: c.csv"):
        customer_records(customers).collect()
    stores = line_table(spark, {"s.csv": (1, "t\n,,\nn\nCidade,Estado\nRecife,PE")})
    with pytest.raises(Exception, match="store file lacks a required column: s.csv"):
        store_records(stores).collect()


def test_lines_without_quotes_are_cut_at_their_commas(spark):
    lines = ["a,b", "", ",", "a,,", ",,a", " a , b\t", "a.b|c,d*", "é,\r", "a\nb,c"]
    cut = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r["line"]: r["fields"] for r in cut.collect()} == {x: x.split(",") for x in lines}


def test_width_is_tested_without_splitting_the_line(spark):
    lines = line_table(spark, {"f.csv": (1, 'a,b\n1,2\n"1,5",2\n,\n3')})
    plan = parse_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert not [node for node in plan.splitlines() if "Filter" in node and "split(" in node]
    assert [r["fields"] for r in parse_records(lines).orderBy("linha").collect()] == [["1", "2"], ["1,5", "2"], ["", ""], ["3"]]
    for wide in ("1,2,", '"1",2,3'):
        with pytest.raises((PySparkException, Py4JJavaError), match="wider than its header"):
            parse_records(line_table(spark, {"f.csv": (1, f"a,b\n{wide}")})).collect()
