"""Jobs over the feature attribute lists: shapes, type names and declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.features import (
    NUMERIC_TYPES,
    TEXT_TYPES,
    conform_to_family,
    family_columns,
    family_schema,
    read_feature_files,
    stripped,
)
from tunelake.sources.tables import read_table

#: Families whose feature values are landed as a table in the data folder.
FAMILY_TABLES = {"methods_of_moments": "track_features"}

ATTRIBUTE_FILE_SUMMARY_SQL = r"""
SELECT family, count(*) AS attributes,
       count(*) FILTER (WHERE regexp_replace(attr_type, '^\s+|\s+$', '', 'g') IN ('NUMERIC', 'real')) AS numeric,
       count(*) FILTER (WHERE regexp_replace(attr_type, '^\s+|\s+$', '', 'g') IN ('string', 'STRING')) AS text,
       count(*) FILTER (WHERE regexp_replace(attr_type, '^\s+|\s+$', '', 'g') NOT IN ('NUMERIC', 'real', 'string', 'STRING')) AS other,
       arg_max(attr_name, position) AS id_column
FROM feature_attributes GROUP BY family
"""

ATTRIBUTE_TYPE_NAMES_SQL = """
SELECT attr_type, count(*) AS attributes, count(DISTINCT family) AS families
FROM feature_attributes GROUP BY attr_type
"""

FEATURE_SCHEMA_FROM_ATTRIBUTES_SQL = r"""
SELECT family, position, attr_name,
       CASE WHEN regexp_replace(attr_type, '^\s+|\s+$', '', 'g') IN ('NUMERIC', 'real') THEN 'double'
            WHEN regexp_replace(attr_type, '^\s+|\s+$', '', 'g') IN ('string', 'STRING') THEN 'string'
       END AS spark_type
FROM feature_attributes
"""


def attribute_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per family: attribute count, numeric, text and other columns, and the id column (the
    attribute at the largest position)."""
    attrs = read_table(spark, root, "feature_attributes")
    t = stripped("attr_type")
    return attrs.groupBy("family").agg(
        F.count(F.lit(1)).alias("attributes"),
        F.count_if(t.isin(*NUMERIC_TYPES)).alias("numeric"),
        F.count_if(t.isin(*TEXT_TYPES)).alias("text"),
        F.count_if(~t.isin(*NUMERIC_TYPES, *TEXT_TYPES)).alias("other"),
        F.max_by("attr_name", "position").alias("id_column"),
    )


def attribute_type_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct type names exactly as written, with attribute and family counts."""
    attrs = read_table(spark, root, "feature_attributes")
    return attrs.groupBy("attr_type").agg(
        F.count(F.lit(1)).alias("attributes"), F.count_distinct("family").alias("families")
    )


def feature_schema_from_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each family's column schema: one row per attribute with its Spark type; an unknown type
    name fails the job."""
    return family_columns(read_table(spark, root, "feature_attributes"))


def read_all_feature_families(
    spark: SparkSession, root: str, generic_names: bool = False, files_root: str | None = None
) -> DataFrame:
    """Read every feature family under the schema its attribute list declares.

    Families whose values are landed as a table in the data folder are read, checked against
    their declared columns (optionally renamed to generic names) and counted. With
    ``files_root``, a family whose headerless CSV files sit in ``<files_root>/<family>`` is read
    from them under its declared schema and counted. Other families report their declared shape
    with ``rows`` null. One row per family: ``family``, ``columns``, ``numeric_columns``,
    ``id_column``, ``first_column``, ``rows``.
    """
    attrs = read_table(spark, root, "feature_attributes").cache()
    families = [r["family"] for r in attrs.select("family").distinct().orderBy("family").collect()]
    parts = []
    for family in families:
        schema = family_schema(attrs, family, generic_names)
        numeric = sum(1 for f in schema.fields if f.dataType.typeName() == "double")
        shape = [
            F.lit(family).alias("family"),
            F.lit(len(schema.fields)).cast("long").alias("columns"),
            F.lit(numeric).cast("long").alias("numeric_columns"),
            F.lit(schema.fields[-1].name).alias("id_column"),
            F.lit(schema.fields[0].name).alias("first_column"),
        ]
        values = None
        table = FAMILY_TABLES.get(family)
        if table is not None:
            values = conform_to_family(read_table(spark, root, table), attrs, family, generic_names)
        elif files_root is not None:
            try:
                values = read_feature_files(spark, f"{files_root.rstrip('/')}/{family}", attrs, family, generic_names)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
        if values is not None:
            parts.append(values.agg(F.count(F.lit(1)).alias("rows")).select(*shape, "rows"))
        else:
            parts.append(spark.range(1).select(*shape, F.lit(None).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
