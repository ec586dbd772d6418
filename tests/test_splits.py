"""Split and resampling jobs compared with their SQL statements."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from tunelake.plans import splits

CASES = [
    (splits.stratified_split, splits.STRATIFIED_SPLIT_SQL),
    (splits.split_class_balance, splits.SPLIT_CLASS_BALANCE_SQL),
    (splits.scale_features, splits.SCALE_FEATURES_SQL),
    (splits.downsample_majority, splits.DOWNSAMPLE_MAJORITY_SQL),
    (splits.upsample_minority, splits.UPSAMPLE_MINORITY_SQL),
    (splits.resampled_class_balance, splits.RESAMPLED_CLASS_BALANCE_SQL),
    (splits.multiclass_stratified_split, splits.MULTICLASS_STRATIFIED_SPLIT_SQL),
    (splits.resample_to_band, splits.RESAMPLE_TO_BAND_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)
