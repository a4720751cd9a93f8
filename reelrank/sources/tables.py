"""Typed access to the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

LOG_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

HISTORY_LISTS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("entries", T.ArrayType(T.StringType())),
])

FACTORS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "tag_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "log_records": LOG_RECORDS_SCHEMA,
    "history_lists": HISTORY_LISTS_SCHEMA,
    "movie_factors": FACTORS_SCHEMA,
    "user_factors": FACTORS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A file-stream path for a table stored as one file or as a folder of files.

    The file stream source needs a folder or a glob; the trailing ``*`` makes
    a single Parquet file readable as a stream as well as a folder of files.
    """
    return table_path(data_dir, name) + "*"


class Tables:
    """The input tables of one data folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
