"""Loading of listening and genre files as their source delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.session import run_dir
from tunelake.sources.csv_files import LABEL_FILE_SCHEMA, PLAY_FILE_SCHEMA, read_delimited, write_delimited
from tunelake.sources.tables import read_table

#: File schema of each delivered table.
DELIVERED = {"taste_plays": PLAY_FILE_SCHEMA, "genre_labels": LABEL_FILE_SCHEMA}

RAW_FILE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS dataset, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS type, "
    f"count(*) AS rows, count(*) - count({field.name}) AS nulls, count(DISTINCT {field.name}) AS distinct_values FROM {table}"
    for table, schema in DELIVERED.items()
    for field in schema
)


def column_profile(df: DataFrame, schema: StructType) -> DataFrame:
    """``column_name, type, rows, nulls, distinct_values`` of every column of ``schema``.

    Equal values are combined per column before they are shuffled, so frequent ones cost nothing.
    A table without rows gives zeros.
    """
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in schema]))
    )
    per_column = (
        cells.groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema], "column_name string, type string"
    )
    return columns.join(per_column, "column_name", "left").na.fill(0)


def raw_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Write plays and genre labels as gzipped tab-separated files, load them under fixed schemas
    and profile every loaded column: a value that a file cannot carry shows in the counts."""
    out = run_dir(spark, "raw_file_load")
    parts = []
    for table, schema in DELIVERED.items():
        write_delimited(read_table(spark, root, table).select(*schema.names), f"{out}/{table}")
        loaded = read_delimited(spark, f"{out}/{table}", schema)
        parts.append(column_profile(loaded, schema).select(F.lit(table).alias("dataset"), "*"))
    return parts[0].unionByName(parts[1])
