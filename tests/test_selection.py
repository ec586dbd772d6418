"""Selection by rank and running totals against sorted lists."""

import random

import pytest
from pyspark.sql import functions as F

from tunelake.operators import selection
from tunelake.operators.ranking import with_running_total
from tunelake.operators.selection import values_at_ranks

INF = float("inf")


@pytest.mark.parametrize("bins", [4, 4096])
def test_values_at_ranks_equal_sorted_lists(spark, monkeypatch, bins):
    monkeypatch.setattr(selection, "BINS", bins)
    rng = random.Random(bins)
    groups = {
        "even": [rng.random() for _ in range(900)],
        "ties": [float(rng.randint(0, 3)) for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)] + [INF, -INF],
        "one": [5.0],
        None: [1.0, 2.0, 2.0],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    ranks = lambda n: F.array(F.lit(0), F.lit(1), F.ceil(n / 3), n, n + 1)
    found = values_at_ranks(df, ["g"], "v", ranks).collect()
    for name, values in groups.items():
        values = sorted(values)
        wanted = {1, -(-len(values) // 3), len(values)}
        rows = [r for r in found if r["g"] == name]
        assert {r["rank"] for r in rows} == wanted
        for r in rows:
            assert r["value"] == values[r["rank"] - 1] and r["size"] == len(values)
            assert r["below"] == sum(v < r["value"] for v in values) and r["rows"] == values.count(r["value"])


def test_values_at_ranks_of_counted_large_numbers(spark):
    big = 1 << 60
    df = spark.createDataFrame([(big + i, i + 1) for i in range(5)], "v long, n int")
    found = values_at_ranks(df, [], "v", lambda n: F.array(F.lit(1), F.lit(2), F.lit(15)), rows="n").collect()
    assert {r["rank"]: r["value"] - big for r in found} == {1: 0, 2: 1, 15: 4}
    assert values_at_ranks(df.limit(0), [], "v", lambda n: F.array(n), rows="n").count() == 0


def test_running_totals_equal_a_loop(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, at int, n long")
    found = {r["at"]: r["before"] for r in with_running_total(df, ["g"], [F.col("at")], "n", "before").collect()}
    assert found == {at: sum(n for h, b, n in rows if h == g and b < at) for g, at, _ in rows}
