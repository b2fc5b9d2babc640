"""Customer sets by month, batch by batch, against sets in plain Python."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from vitrine.plans import customer_sets


def test_spans_over_batches(spark, work):
    rng = random.Random(1)
    batches = [[(rng.choice([20221105, 20221231, 20230115, 20230301]), rng.choice([1, 7, 32768, 32769, 100_000]) + rng.randrange(3)) for _ in range(n)] for n in (6, 8)]
    batches.append([(20230301, 32769), (20230301, 5)])
    for batch in [*batches, batches[0]]:  # adding a batch again changes nothing
        fact = spark.createDataFrame(batch, "sk_tempo int, sk_cliente int").repartition(3)
        customer_sets.add_customer_sets(fact, f"{work}/sets")
    sets = customer_sets.read_customer_sets(spark, f"{work}/sets")
    months = {}
    for day, customer in sum(batches, []):
        months.setdefault(datetime.date(day // 10000, day // 100 % 100, 1), set()).add(customer)
    expected = sorted((a, b, len(set().union(*(s for m, s in months.items() if a <= m <= b)))) for a in months for b in months if a <= b)
    assert sorted(tuple(r) for r in customer_sets.unique_customers_by_span(sets).collect()) == expected
    first, last = min(months), max(months)
    assert customer_sets.unique_customers(sets, F.lit(first), F.lit(last)) == expected[len(months) - 1][2]
    assert customer_sets.unique_customers(sets, F.lit(last + datetime.timedelta(40)), F.lit(last + datetime.timedelta(80))) == 0


def test_new_batch_touches_only_its_months(spark, work):
    for day in (20230105, 20230205):
        customer_sets.add_customer_sets(spark.createDataFrame([(day, 1)], "sk_tempo int, sk_cliente int"), f"{work}/sets")
    stored = spark.read.parquet(f"{work}/sets")
    assert sorted(r["mes"].month for r in stored.collect()) == [1, 2]


def test_no_sales(spark, work):
    customer_sets.add_customer_sets(spark.createDataFrame([], "sk_tempo int, sk_cliente int"), f"{work}/sets")
    assert customer_sets.unique_customers_by_span(customer_sets.read_customer_sets(spark, f"{work}/sets")).collect() == []
