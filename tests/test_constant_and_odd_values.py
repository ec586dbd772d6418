"""Constant columns, empty inputs and unusual texts have exact results."""

import pytest
from pyspark.sql import functions as F

from tunelake.operators.features import scale_by_training_std
from tunelake.operators.metrics import auroc
from tunelake.operators.profile import correlation_pairs
from tunelake.plans.recommend import split_line_counts
from tunelake.sources.csv_files import read_csv_with_header, write_csv
from tunelake.sources.features import family_columns


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(0, 1000, 1, 3).select(F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y"), F.lit(True).alias("is_train"))


def test_constant_feature_scales_to_zero(constant):
    assert [r.x for r in scale_by_training_std(constant, ["x"]).select("x").distinct().collect()] == [0.0]


def test_constant_feature_has_no_correlation(constant):
    assert correlation_pairs(constant, ["x", "y"]).first()["r"] is None


def test_csv_gives_back_every_text(spark, tmp_path):
    # texts made up for this test
    texts = ["two\nlines", 'say "hi"', "back\\slash\\", " edges ", "", None, "a,b", "Soundtrack "]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "n int, t string"), str(tmp_path / "out"))
    back = read_csv_with_header(spark, str(tmp_path / "out"), "n int, t string")
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_unknown_attribute_type_fails_even_when_counted(spark):
    attributes = spark.createDataFrame([("f", 1, "a", "blob")], "family string, position int, attr_name string, attr_type string")
    with pytest.raises(Exception, match="unknown attribute type"):
        family_columns(attributes).count()


def test_empty_split_counts_zero(spark):
    counts = split_line_counts(spark.createDataFrame([], "user_id string, is_train boolean"), "s").first()
    assert (counts.train_rows, counts.test_rows, counts.cold_rows) == (0, 0, 0)


def test_feature_without_values_keeps_its_auroc_row(spark):
    rows = [("f", 1, 0.9, "a"), ("f", 0, 0.1, "b"), ("g", 1, None, "a"), ("g", 0, None, "b")]
    df = spark.createDataFrame(rows, "feature string, y int, s double, k string")
    found = {r.feature: (r.positives, r.negatives, r.auroc) for r in auroc(df, "y", "s", ["feature"]).collect()}
    assert found == {"f": (1, 1, 1.0), "g": (0, 0, None)}
