"""Partitions of the training rows of a grid search."""

from tunelake.plans.classify import in_few_partitions


def test_small_tables_are_read_in_few_partitions(spark):
    rows = spark.range(1000).repartition(30)
    assert in_few_partitions(rows, 50_000).rdd.getNumPartitions() == 1
    some = in_few_partitions(rows, 300)
    assert 1 < some.rdd.getNumPartitions() <= 4
    assert sorted(r.id for r in some.collect()) == list(range(1000))
    assert in_few_partitions(rows.limit(0), 300).count() == 0
