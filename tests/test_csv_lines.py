"""CSV text files become line tables with the right line numbers, however they are split."""

from __future__ import annotations

from pathlib import Path

from vitrine.sources.lines import csv_lines


def test_line_numbers_over_several_splits(spark, work):
    files = {f"f{k}.csv": ["Id,Nome"] + [f"{i},{'x' * (i % 50)}" if i % 7 else "" for i in range(500 * k)] for k in (1, 2, 3)}
    for name, lines in files.items():
        Path(work, name).write_text("\ufeff" + "\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = csv_lines(spark, work, lote=2)
        assert table.rdd.getNumPartitions() > len(files)
        found = sorted(tuple(r) for r in table.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted((name, 2, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1))
