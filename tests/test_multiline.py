"""Records with line breaks in quoted fields, and the date formats of files.

File contents are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime
import io
import random
from pathlib import Path

import pytest

from line_tables import line_table
from vitrine import config
from vitrine.sources.date_formats import file_date_formats
from vitrine.sources.lines import long_form
from vitrine.sources.multiline import parse_multiline, read_csv_records


def _file(rng: random.Random, rows: int, end: str) -> str:
    pieces = ["a", " b ", ",", '"', "\n", "\n\n", "\r\n", "1,2,3\n", "é"]
    text = io.StringIO()
    out = csv.writer(text, lineterminator=end)
    out.writerow(["Id", "No,me", "Linha\nDupla"])
    for i in range(rows):
        out.writerow([i, "".join(rng.choices(pieces, k=rng.randrange(5))), "".join(rng.choices(pieces, k=3)) if i % 3 else "x"])
        if i % 11 == 0:
            text.write(end)
    return text.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_in_several_splits_equal_the_csv_reader(spark, work, end):
    rng = random.Random(5)
    files = {f"f{k}.csv": _file(rng, 400 * k, end) for k in (1, 2)}
    for name, text in files.items():
        Path(work, name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set(config.NUMBERING_BLOCK_ROWS, "100")
    try:
        found = read_csv_records(spark, work, lote=1).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset(config.NUMBERING_BLOCK_ROWS)
    for name, text in files.items():
        header, *rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        mine = sorted((r.linha, r.header, r.fields) for r in found if r.arquivo == name)
        assert {tuple(h) for _, h, _ in mine} == {tuple(header)}
        assert [f for _, _, f in mine] == rows


def test_each_delivery_is_a_file_of_its_own(spark):
    old = line_table(spark, {"p.csv": (1, 'A,B\n1,"x\n\n1,2"\n\n2')})
    new = line_table(spark, {"p.csv": (2, "B,A\nNA, 7 ")})
    rows = sorted(tuple(r) for r in long_form(parse_multiline(old.union(new).repartition(5))).collect())
    assert rows == [
        ("p.csv", 1, 2, "A", "1"), ("p.csv", 1, 2, "B", "x\n\n1,2"), ("p.csv", 1, 6, "A", "2"), ("p.csv", 1, 6, "B", None),
        ("p.csv", 2, 2, "A", " 7 "), ("p.csv", 2, 2, "B", None),
    ]


@pytest.mark.parametrize(("text", "problem"), [('A,B\n1,"x\n2,y', "never closed"), ('A,B\n1,"x\ny",z', "wider than its header")])
def test_damaged_files_fail(spark, text, problem):
    with pytest.raises(Exception, match=problem):
        parse_multiline(line_table(spark, {"p.csv": (1, text)})).collect()


def test_date_formats(spark):
    files = {
        "day": ["13/02/2023", " 01/02/2023 ", "x", None, "1/2/2023"],
        "month": ["02/13/2023", "02/14/2023", "14/02/2023", "01/05/2023"],
        "year": ["2023-02-28", "2023-02-30", "03/03/2023"],
        "unclear": ["01/02/2023", "03/04/2023"],
        "none": ["2023-2-1", None],
    }
    rows = spark.createDataFrame([(name, 1, v) for name, values in files.items() for v in values], "arquivo string, lote int, data_venda string")
    day = datetime.date
    assert sorted(map(tuple, file_date_formats(rows.repartition(4)).collect())) == [
        ("day", 1, 5, "DD/MM/YYYY", 2, day(2023, 2, 1), day(2023, 2, 13)),
        ("month", 1, 4, "MM/DD/YYYY", 3, day(2023, 1, 5), day(2023, 2, 14)),
        ("none", 1, 2, None, 0, None, None),
        ("unclear", 1, 2, None, 0, None, None),
        ("year", 1, 3, None, 0, None, None),
    ]
