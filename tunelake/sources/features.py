"""Audio feature families: schemas from attribute lists, readers and id normalisation.

An attribute list describes one family's columns in order: ``position``, ``attr_name`` and
``attr_type``. Type names are compared after stripping surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Attribute type names (after stripping) that give a double column.
NUMERIC_TYPES = ("NUMERIC", "real")
#: Attribute type names (after stripping) that give a string column.
TEXT_TYPES = ("string", "STRING")

#: The ten method-of-moments features, in column order.
MOMENT_FEATURES = [
    "Method_of_Moments_Overall_Standard_Deviation_1",
    "Method_of_Moments_Overall_Standard_Deviation_2",
    "Method_of_Moments_Overall_Standard_Deviation_3",
    "Method_of_Moments_Overall_Standard_Deviation_4",
    "Method_of_Moments_Overall_Standard_Deviation_5",
    "Method_of_Moments_Overall_Average_1",
    "Method_of_Moments_Overall_Average_2",
    "Method_of_Moments_Overall_Average_3",
    "Method_of_Moments_Overall_Average_4",
    "Method_of_Moments_Overall_Average_5",
]
#: The seven model features: one of each strongly correlated pair is left out.
MODEL_FEATURES = [
    "Method_of_Moments_Overall_Standard_Deviation_1",
    "Method_of_Moments_Overall_Standard_Deviation_2",
    "Method_of_Moments_Overall_Standard_Deviation_3",
    "Method_of_Moments_Overall_Standard_Deviation_4",
    "Method_of_Moments_Overall_Average_1",
    "Method_of_Moments_Overall_Average_3",
    "Method_of_Moments_Overall_Average_5",
]
#: Raw id column of the method-of-moments feature files.
RAW_TRACK_ID = "MSD_TRACKID"


def stripped(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def spark_type_name(attr_type: str = "attr_type") -> Column:
    """``double`` or ``string`` for a known attribute type; an unknown type fails the job."""
    t = stripped(attr_type)
    unknown = F.concat(F.lit("unknown attribute type: "), F.coalesce(F.col(attr_type), F.lit("null")))
    return (
        F.when(t.isin(*NUMERIC_TYPES), F.lit("double"))
        .when(t.isin(*TEXT_TYPES), F.lit("string"))
        .otherwise(F.raise_error(unknown))
    )


def family_columns(attributes: DataFrame) -> DataFrame:
    """``family, position, attr_name, spark_type`` for every attribute, failing on an unknown
    type name, also where the type is not read: a filter is never pruned."""
    return attributes.where(spark_type_name("attr_type").isNotNull()).select(
        "family", "position", "attr_name", spark_type_name("attr_type").cast("string").alias("spark_type")
    )


def family_schema(attributes: DataFrame, family: str, generic_names: bool = False) -> StructType:
    """The Spark schema one family's attribute list declares, in position order.

    Only the family's attribute rows (at most a few thousand) reach the driver. With
    ``generic_names`` columns are named ``feature_0000``, ``feature_0001``… and the last one
    ``track_id``.
    """
    rows = (
        family_columns(attributes.where(F.col("family") == family))
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no attributes for feature family {family!r}")
    fields = []
    for i, r in enumerate(rows):
        name = r["attr_name"]
        if generic_names:
            name = "track_id" if i == len(rows) - 1 else f"feature_{i:04d}"
        dtype = DoubleType() if r["spark_type"] == "double" else StringType()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def read_feature_files(
    spark: SparkSession, path: str, attributes: DataFrame, family: str, generic_names: bool = False
) -> DataFrame:
    """Read a family's headerless CSV feature files (gzipped or not) under its declared schema."""
    schema = family_schema(attributes, family, generic_names)
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def conform_to_family(table: DataFrame, attributes: DataFrame, family: str, generic_names: bool = False) -> DataFrame:
    """Check that ``table`` has the family's columns by name, order and type, failing otherwise;
    with ``generic_names`` the columns are renamed to the generic names."""
    declared = family_schema(attributes, family)
    actual = [(f.name, f.dataType) for f in table.schema.fields]
    expected = [(f.name, f.dataType) for f in declared.fields]
    if actual != expected:
        raise ValueError(
            f"columns of the {family} table differ from its attribute list: {actual} != {expected}"
        )
    if generic_names:
        names = family_schema(attributes, family, generic_names=True).fieldNames()
        return table.toDF(*names)
    return table


def track_id_from_raw(col: str = RAW_TRACK_ID) -> Column:
    """Track id with every single quote removed."""
    return F.regexp_replace(F.col(col), "'", "")


def normalized_features(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``track_id`` (the raw id without quotes) with its feature values.

    Rows without an id are dropped; exact repeats collapse; a track whose rows disagree on any
    feature is dropped. The smallest and largest feature struct per track are compared
    (null-safe), so one aggregation decides both.
    """
    cols = columns or MOMENT_FEATURES
    values = F.struct(*cols)
    grouped = (
        features.where(F.col(RAW_TRACK_ID).isNotNull())
        .withColumn("track_id", track_id_from_raw())
        .groupBy("track_id")
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    )
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "track_id", *[F.col(f"_lo.{c}").alias(c) for c in cols]
    )


def conflicting_feature_rows(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw feature rows set aside by :func:`normalized_features`, with a ``reason``:
    ``missing_id`` or ``conflicting_values``."""
    cols = columns or MOMENT_FEATURES
    values = F.struct(*cols)
    missing = features.where(F.col(RAW_TRACK_ID).isNull()).withColumn("reason", F.lit("missing_id"))
    keyed = features.where(F.col(RAW_TRACK_ID).isNotNull()).withColumn("_track", track_id_from_raw())
    bad = (
        keyed.groupBy("_track")
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("_track")
    )
    conflicting = keyed.join(bad, "_track", "left_semi").drop("_track").withColumn(
        "reason", F.lit("conflicting_values")
    )
    return missing.unionByName(conflicting)
