"""Landed values of the audio feature families, and what each family tells about genres."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.features import binarize_label
from tunelake.operators.metrics import auroc, probability_of_one
from tunelake.operators.models import SEED, binary_classifiers
from tunelake.operators.sampling import stratified_split
from tunelake.plans.tracks import ELECTRONIC, track_features
from tunelake.session import materialized, run_dir
from tunelake.sources.features import MOMENT_FEATURES, family_columns
from tunelake.sources.labels import single_labels
from tunelake.sources.tables import read_table

#: The family whose values land as a table of their own.
MOMENTS_FAMILY = "methods_of_moments"

#: A decimal number with an optional sign and exponent.
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _is_missing(text: Column) -> Column:
    return text.isNull() | text.isin("", "?")


def parsed_lines(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """``line_no, family, fields, track_id, values, reason`` of every landed feature line.

    ``columns`` are the attributes as :func:`family_columns` gives them. ``reason`` is null for a good
    line, else the first fault: ``field_count``, ``missing_track_id`` or ``not_a_number``.
    """
    declared = columns.groupBy("family").agg(F.sort_array(F.collect_list(F.struct("position", "spark_type"))).alias("declared"))
    known = lines.join(F.broadcast(declared), "family", "left")  # one row per family
    paired = F.zip_with("fields", "declared", lambda text, column: F.struct(text.alias("text"), column["spark_type"].alias("type")))
    known = known.withColumn("texts", F.transform(F.filter(paired, lambda x: x["type"] == "double"), lambda x: x["text"]))
    track_id = F.regexp_replace(F.try_element_at("fields", F.lit(-1)), "'", "")
    reason = (
        F.when(~F.size("fields").eqNullSafe(F.size("declared")) | F.col("declared").isNull(), "field_count")
        .when(F.coalesce(track_id, F.lit("")) == "", "missing_track_id")
        .when(F.exists("texts", lambda x: ~_is_missing(x) & ~x.rlike(NUMBER)), "not_a_number")
    )
    values = F.transform("texts", lambda x: F.when(~_is_missing(x), x.try_cast("double")))
    return known.select("line_no", "family", "fields", track_id.alias("track_id"), values.alias("values"), reason.alias("reason"))


def family_values(good_lines: DataFrame) -> DataFrame:
    """One row per family and track: equal lines count once, and tracks whose lines disagree drop."""
    per_track = good_lines.groupBy("family", "track_id").agg(F.min("values").alias("values"), F.max("values").alias("_high"))
    return per_track.filter("values = _high or values <=> _high").select("family", "track_id", "values")


def attribute_profile(values: DataFrame, columns: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every numeric attribute."""
    numeric = columns.filter("spark_type = 'double'").groupBy("family").agg(F.sort_array(F.collect_list(F.struct("position", "attr_name"))).alias("names"))
    cells = values.select("family", F.posexplode("values").alias("place", "value"))
    moments = cells.groupBy("family", "place").agg(
        F.count("value").alias("count"),
        F.mean("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    named = numeric.select("family", F.posexplode("names").alias("place", "name"))
    return named.join(moments, ["family", "place"], "left").select(
        "family", "name.position", "name.attr_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "max"
    )


def feature_family_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Values of every landed feature family: ``family, track_id, values``.

    Writes under ``out`` (a new run folder by default) the bad lines with their reason
    (``quarantine``), one table per family with columns named by its attribute list
    (``families/<family>``), and a profile of every attribute (``profile``).
    """
    out = out or run_dir(spark, "feature_family_values")
    columns = materialized(family_columns(read_table(spark, root, "feature_attributes")))
    parsed = materialized(parsed_lines(read_table(spark, root, "feature_lines"), columns))
    parsed.filter("reason is not null").select("line_no", "family", "fields", "reason").write.parquet(f"{out}/quarantine")
    values = materialized(family_values(parsed.filter("reason is null")))
    attribute_profile(values, columns).write.parquet(f"{out}/profile")

    names: dict[str, list[tuple[str, str]]] = {}
    for row in columns.orderBy("family", "position").collect():  # the attribute lists have a fixed size
        names.setdefault(row.family, []).append((row.attr_name, row.spark_type))

    def write(family: str) -> None:
        numeric = [name for name, kind in names[family] if kind == "double"]
        cells = [F.get("values", F.lit(i)).alias(name) for i, name in enumerate(numeric)]
        own = values.filter(F.col("family") == family)
        own.select(*cells, F.col("track_id").alias(names[family][-1][0])).write.parquet(f"{out}/families/{family}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, [family for family in names if family != MOMENTS_FAMILY]))
    return values


def genre_signal_by_family(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """How well boosted trees on each family alone tell Electronic tracks from the rest.

    All families are judged on the same tracks: labelled ones with every value of every family.
    """
    from pyspark.ml.functions import array_to_vector

    columns = materialized(family_columns(read_table(spark, root, "feature_attributes")))
    good = parsed_lines(read_table(spark, root, "feature_lines"), columns).filter("reason is null")
    moments = track_features(spark, root).select(F.lit(MOMENTS_FAMILY).alias("family"), "track_id", F.array(*MOMENT_FEATURES).alias("values"))
    values = family_values(good).filter(F.col("family") != MOMENTS_FAMILY).unionByName(moments)
    values = materialized(values.filter(~F.exists("values", lambda x: x.isNull())))
    widths = {
        r.family: r.n for r in columns.filter("spark_type = 'double'").groupBy("family").agg(F.count("*").alias("n")).collect()
    }
    complete = values.groupBy("track_id").agg(F.count("*").alias("n")).filter(F.col("n") == len(widths))
    labels = single_labels(read_table(spark, root, "genre_labels")).select(
        F.col("TRACK_ID").alias("track_id"), binarize_label("GENRE_LABEL", ELECTRONIC).alias("label")
    )
    tracks = materialized(stratified_split(complete.join(labels, "track_id").select("track_id", "label"), "label", "track_id", seed))
    sizes = {(r.is_train, r.label): r["count"] for r in tracks.groupBy("is_train", "label").count().collect()}
    size = lambda is_train: sum(n for (side, _), n in sizes.items() if side == is_train)

    data = materialized(values.join(tracks, "track_id").withColumn("features", array_to_vector("values")).drop("values"))
    report = spark.createDataFrame(
        [(f, n, size(True), size(False), sizes.get((False, 1), 0)) for f, n in widths.items()],
        "family string, features long, train_rows long, test_rows long, test_positives long",
    )
    if len(sizes) < 4:  # training or test tracks hold one class only
        return report.withColumn("auroc", F.lit(None).cast("double"))

    def scored(family: str) -> DataFrame:
        own = data.filter(F.col("family") == family)
        train = own.filter("is_train").persist()
        try:
            model = binary_classifiers(seed=seed)["gbt"].fit(train)
        finally:
            train.unpersist()
        return model.transform(own.filter("not is_train")).select("family", "track_id", "label", probability_of_one().alias("score"))

    with ThreadPoolExecutor(4) as pool:
        parts = list(pool.map(scored, widths))
    tests = parts[0]
    for part in parts[1:]:
        tests = tests.unionByName(part)
    return report.join(auroc(materialized(tests), "label", "score", ["family"]).select("family", "auroc"), "family", "left")
