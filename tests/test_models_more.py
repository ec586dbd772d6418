"""Laws of the remaining model and reader jobs on the landed tables."""

from __future__ import annotations

import pytest

from tunelake.plans import als, attributes, classify, recommend
from tunelake.sources.tables import read_table


def test_read_all_feature_families(spark, root):
    rows = {r.family: r for r in attributes.read_all_feature_families(spark, root).collect()}
    shapes = {r.family: r for r in attributes.attribute_file_summary(spark, root).collect()}
    assert set(rows) == set(shapes) and len(rows) == 13
    for fam, r in rows.items():
        assert r.columns == shapes[fam].attributes
        assert r.id_column == shapes[fam].id_column
    assert rows["methods_of_moments"].rows == read_table(spark, root, "track_features").count()
    generic = {r.family: r for r in attributes.read_all_feature_families(spark, root, generic_names=True).collect()}
    assert generic["methods_of_moments"].first_column == "feature_0000"
    assert generic["methods_of_moments"].id_column == "track_id"


def test_remedy_comparison_laws(spark, root):
    rows = classify.imbalance_remedy_comparison(spark, root).collect()
    assert {(r.model, r.remedy) for r in rows} == {
        (m, x) for m in ("logistic", "gbt", "forest", "tree") for x in ("none", "down", "up")
    }
    assert len({r.tp + r.fp + r.fn + r.tn for r in rows}) == 1
    recall = {(r.model, r.remedy): r.recall for r in rows}
    for m in ("logistic", "gbt", "forest", "tree"):
        assert max(recall[(m, "down")], recall[(m, "up")]) >= recall[(m, "none")]


def test_band_resampled_multiclass_laws(spark, root):
    rows = classify.band_resampled_multiclass(spark, root).collect()
    assert {r.model for r in rows} == {"forest", "tree"}
    plain = {r.model: r.test_rows for r in classify.multiclass_genre_classification(spark, root).collect()}
    for r in rows:
        assert r.test_rows == plain[r.model]
        assert r.weighted_recall == pytest.approx(r.accuracy)


def test_user_subset_recommendations(spark, root):
    rows = als.user_subset_recommendations(spark, root).collect()
    split = recommend.repair_cold_start(spark, root)
    users = sorted(r.user_id for r in split.where("NOT is_train").select("user_id").distinct().collect())[:3]
    assert [r.user_id for r in sorted(rows, key=lambda r: r.user_id)] == users
    relevant = {r.user_id: r.songs for r in recommend.relevant_songs(split).collect()}
    for r in rows:
        assert len(set(r.recommended)) == len(r.recommended) <= 10
        assert r.relevant == relevant[r.user_id]


def test_grid_search_marks_one_best(spark, root):
    rows = classify.tune_gbt_grid(spark, root, parallelism=8).collect()
    assert len(rows) == 12
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].cv_auroc == max(r.cv_auroc for r in rows)
    assert all(0.0 <= r.cv_auroc <= 1.0 for r in rows)


def test_threshold_sweep_is_monotone(spark, root):
    rows = classify.genre_model_thresholds(spark, root).collect()
    assert len(rows) == 4 * 19
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r)
    for model_rows in by_model.values():
        model_rows.sort(key=lambda r: r.threshold)
        predicted = [r.tp + r.fp for r in model_rows]
        assert predicted == sorted(predicted, reverse=True)
        assert len({r.tp + r.fn for r in model_rows}) == 1
        assert len({round(r.auroc, 12) for r in model_rows}) == 1


def test_read_all_feature_families_from_csv_files(spark, root, tmp_path):
    import gzip

    # made-up values for one family, in its declared column order (20 numbers, then the id)
    folder = tmp_path / "area_moments"
    folder.mkdir()
    with gzip.open(folder / "part-0.csv.gz", "wt") as f:
        f.write(",".join(["1.5"] * 20) + ",'TRAAAAAAAAAAAAAAAA'\n")
        f.write(",".join(["2.5"] * 20) + ",'TRBBBBBBBBBBBBBBBB'\n")
    rows = {r.family: r for r in attributes.read_all_feature_families(spark, root, files_root=str(tmp_path)).collect()}
    assert rows["area_moments"].columns == 21
    assert rows["area_moments"].rows == 2
    assert rows["linear_prediction"].rows is None
