"""Declared schemas of the service's tables and a validating reader.

Nothing is inferred: a table is read with its declared schema, after the
file's own schema has been checked, so a missing column or a changed type
fails the job instead of silently turning into nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("repost_of", T.LongType()),
])

BOARD_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SERIES_POINTS = T.StructType([
    T.StructField("series_key", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

LANG_CATALOG = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
])

LANG_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "board_messages": BOARD_MESSAGES,
    "series_points": SERIES_POINTS,
    "lang_catalog": LANG_CATALOG,
    "lang_lists": LANG_LISTS,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as one of its paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = fs_path(spark, path)
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema after checking the stored one.

    The check reads only Parquet footers.  The returned DataFrame carries
    exactly the declared columns, so Catalyst prunes the rest at the scan.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, name or path)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the service's tables by name from folder ``root``."""
    return read_table(spark, table_path(root, name), SCHEMAS[name], name)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a Parquet table as a stream with a declared schema.

    ``path`` may be a folder that receives new files, or one file, in which
    case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hadoop_path = fs_path(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
