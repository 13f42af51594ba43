"""Readers for the landed tables, batch and streaming, always with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in folder ``path``.

    ``file_glob`` names the table within the folder (for a folder holding several tables,
    ``'feed_posts.parquet'``); it may be one file or a folder of part files.  New files that land in the folder are
    picked up by later micro-batches; files already processed are remembered in the
    query's checkpoint, so a restart neither repeats nor skips a file.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is not None:
        # A file source takes a single file only through a pattern: its last letter becomes one.
        path = f"{path}/{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(path)


def stream_messages(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", schema=None, **options
) -> DataFrame:
    """Unbounded subscription to a message log, one row per message.

    A Parquet log folder by default; ``fmt`` and ``options`` select any streaming
    connector that yields at least ``subject`` and ``value`` (a file source needs
    the schema, which defaults to the message log's).  Cancelling is
    ``StreamingQuery.stop()`` on the query that reads it.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None or fmt in ("parquet", "json", "orc", "csv"):
        reader = reader.schema(schema if schema is not None else TABLES["message_log"])
    return reader.load(path) if path is not None else reader.load()


def stream_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming read of one landed table stored as ``<name>.parquet`` in ``data_dir``."""
    return stream_table(spark, data_dir, name, file_glob=f"{name}.parquet")

