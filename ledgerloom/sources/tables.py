"""Reading and writing the named tables of a folder.

A *table folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Readers select columns early so Spark prunes the
scan; filters written on the result are pushed into the Parquet reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

T = TypeVar("T")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read the table ``name`` of ``folder``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` of ``folder``; returns the path written.

    The default refuses to overwrite, so a job never replaces a table it may
    still be reading: each new state goes to a new folder.
    """
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def work_folder(spark: SparkSession, purpose: str = "work") -> str:
    """A new folder for ``purpose`` under the checkpoint folder that the cluster shares."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    It is computed once, survives lost executors, and is smaller than a checkpoint.
    """
    path = f"{work_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(*writes: Callable[[], T]) -> list[T]:
    """Results of writes that don't depend on each other; Spark runs their small jobs side by side."""
    with ThreadPoolExecutor(len(writes)) as pool:
        return [done.result() for done in [pool.submit(w) for w in writes]]


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT`` with a column list: columns missing from ``rows`` become null.

    Columns are matched by name and cast to the target's types, so the result
    keeps the target's schema exactly.
    """
    filled = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
          else F.lit(None).cast(f.dataType).alias(f.name)
          for f in target.schema.fields])
    return target.unionByName(filled)
