"""Running array code over the rows of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import ship_package

# Texts are handled in slices of about so many characters, so that the arrays made from one slice
# stay small whatever the batch holds. A longer text is a slice of its own.
SLICE_CHARS = 1_000_000


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType, bytes_at_once: int | None = None) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it may return None for no rows.

    With ``bytes_at_once`` a larger batch is handed over in runs of rows of about that size.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = -(-batch.nbytes // bytes_at_once) if bytes_at_once else 1
            rows = max(1, -(-batch.num_rows // max(1, parts)))
            for low in range(0, batch.num_rows, rows):
                if (out := function(batch.slice(low, rows))) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and the whole text (null as empty), with no other column."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def slices(lengths: np.ndarray, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose lengths sum to at most ``limit``, or that hold one row."""
    ends = np.cumsum(lengths)
    start, done = 0, 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, end
        start, done = end, int(ends[end - 1])


def binary_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column without nulls, and where each row starts and the last ends."""
    wide = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]: offsets[-1]], offsets - offsets[0]


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes offsets[i] to offsets[i + 1] of ``flat``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)
