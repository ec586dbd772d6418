"""Classifier jobs over tables without rows give no rows."""

import pytest

from tunelake.plans import classify
from tunelake.sources.tables import read_table


@pytest.fixture(scope="module")
def empty_root(spark, root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name in ("track_features", "genre_labels"):
        read_table(spark, root, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        classify.binary_genre_classification,
        classify.multiclass_genre_classification,
        classify.missing_genre_predictions,
        classify.tune_gbt_grid,
    ],
)
def test_no_tracks_give_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).collect() == []
