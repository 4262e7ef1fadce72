"""Appended-file feeds and exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import checkpoint_dir


def read_feed(spark: SparkSession, path: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appended under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of a table folder read as a feed of appended files.

    The path is a pattern, which fits a table that is one file as well as one that is a folder.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return read_feed(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, then return it."""
    query.awaitTermination()
    return query


def scratch_run(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerloom-{name}-{uuid.uuid4().hex}"
