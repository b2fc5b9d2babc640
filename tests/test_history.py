"""Dated dimension versions and CSV folders on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from line_tables import raw_inputs
from vitrine.sources.spreadsheets import land_csv_folders

HEADER = "Id Cliente,Nome Completo,Genero,Data de Nacimento"
FIRST = f"{HEADER}\n1,Ana,F,1990-01-01\n1,Ana Outra,F,1990-01-01\n2,Rui,M,"
UPDATE = f"{HEADER}\n1,Ana,F,1990-01-01\n2,Rui,M,1980-05-05\n3,Eva,F,"
LATER = f"{HEADER}\n1,Ana Lima,F,1990-01-01\n2,Rui,M,1980-05-05"


def customers(spark):
    files = {"c1.csv": (1, FIRST), "c2.csv": (2, UPDATE), "c3.csv": (3, LATER)}
    return raw_inputs(spark, files, files, files, files)  # only the customers are read


def test_csv_folders_need_every_table(spark, work):
    folder = Path(work, "in", "cadastro_clientes", "lote=2")
    folder.mkdir(parents=True)
    (folder / "c.csv").write_bytes("\ufeffId,Nome\r\n\r\n1,\"a, b\"".encode())
    for table in ("cadastro_produtos", "cadastro_lojas", "base_vendas"):
        Path(work, "in", table).mkdir()
    with pytest.raises(FileNotFoundError, match="cadastro_produtos"):
        land_csv_folders(spark, f"{work}/in", f"{work}/out")
    for table in ("cadastro_produtos", "cadastro_lojas", "base_vendas"):
        Path(work, "in", table, "lote=1").mkdir()
        Path(work, "in", table, "lote=1", "x.csv").write_text("Id\n")
    lines = land_csv_folders(spark, f"{work}/in", f"{work}/out").filter("tabela = 'cadastro_clientes'")
    assert sorted(tuple(r)[1:] for r in lines.collect()) == [("c.csv", 2, 1, "Id,Nome"), ("c.csv", 2, 2, ""), ("c.csv", 2, 3, '1,"a, b"')]
