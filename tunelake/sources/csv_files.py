"""CSV and tab-separated files: fixed-schema readers and a header-writing exporter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

#: Landed play files: headerless, tab-separated, usually gzipped.
PLAY_FILE_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("song_id", StringType(), True),
        StructField("plays", IntegerType(), True),
    ]
)

#: Genre label files: headerless, tab-separated.
LABEL_FILE_SCHEMA = StructType(
    [StructField("TRACK_ID", StringType(), True), StructField("GENRE_LABEL", StringType(), True)]
)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "\t", header: bool = False
) -> DataFrame:
    """Read delimited text (gzip is detected from the file names) under a fixed schema.

    Values are kept exactly: no blanks are trimmed, an empty field is null and a quoted one may
    be empty or hold separators, doubled quotes and line breaks. Lines end with a line feed. Each file is one task;
    repartition after the scan when files are few and large.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("multiLine", True)
        .option("lineSep", "\n")  # otherwise guessed from the first line breaks, also those inside values
        .option("escape", '"')
        .option("nullValue", "\0")  # only an empty field is null, no text is
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` to the new folder ``path`` as gzipped text without a header, in the form that
    :func:`read_delimited` reads back exactly."""
    (
        df.write.option("sep", sep)
        .option("header", False)
        .option("compression", "gzip")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_play_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed play files as ``user_id, song_id, plays``."""
    return read_delimited(spark, path, PLAY_FILE_SCHEMA)


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Genre label files as ``TRACK_ID, GENRE_LABEL``."""
    return read_delimited(spark, path, LABEL_FILE_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, replacing what was there.

    Leading and trailing blanks are written as they are (Spark trims them by default). Quotes
    are doubled, a null is an empty field and an empty text a quoted one, so that
    :func:`read_csv_with_header` gives back every value.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_with_header(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV folder written with a header; types come from ``schema`` when given,
    otherwise they are inferred from the data (one extra pass)."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")  # otherwise guessed from the first line breaks, also those inside values
        .option("escape", '"')
        .option("nullValue", "\0")  # only an empty field is null, no text is
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
