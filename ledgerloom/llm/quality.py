"""Choosing documents that read like good ones, by importance resampling.

A document is a bag of hashed n-grams. One model holds how often each hash occurs in documents known
to be good, another how often in the whole corpus. The mean log ratio of the two over a document's
n-grams says how much it reads like a good one, whatever its length; its importance weight is that of
a passage of fixed length. With Gumbel noise added to the logs of the weights, the documents of the
largest keys are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, slices, texts_of
from ledgerloom.llm.pieces import span_hashes
from ledgerloom.sources.tables import stored

BUCKET_BITS = 16     # log2 of the number of n-gram hashes
PRIOR = 5.0          # occurrences of each hash that count as seen at the corpus's rate
TARGET_ROWS = 20_000 # labelled documents of either quality that are used at most, picked by a hash of their id
PASSAGE = 100        # n-grams of the passage that a document's weight stands for
SEED = 11

# Kinds of bytes: white space, signs, and what makes up words.
KIND = np.array([0 if b in b" \t\n\r\x0b\x0c" else 2 if b > 127 or chr(b).isalnum() else 1 for b in range(256)],
                np.uint8)
DITTO = np.uint64(0x5851F42D4C957F2D)


def hashed_ngrams(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs, and the text that each belongs to.

    Tokens are runs of word characters or of signs. A token that repeats the one before it becomes
    a ditto mark, so that text which only repeats itself has n-grams of its own.
    """
    kind = KIND[flat]
    change = np.ones(len(flat) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    token = np.flatnonzero(kind[edges[:-1]] > 0) if len(flat) else np.zeros(0, np.int64)
    starts = edges[token]
    hashes = span_hashes(flat, starts, edges[token + 1])
    text = np.searchsorted(offsets, starts, "right") - 1
    together = text[1:] == text[:-1]
    hashes[1:][together & (hashes[1:] == hashes[:-1])] = DITTO
    pairs = (hashes[:-1] * np.uint64(0x2545F4914F6CDD1D) ^ hashes[1:])[together] * np.uint64(0x9E3779B97F4A7C15)
    buckets = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([text, text[1:][together]])


def _binary(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.col("text").cast("binary"))


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows, and in those whose ``good`` is true."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, offsets = binary_rows(batch["text"])
        good = batch["good"].to_numpy(zero_copy_only=False)
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for low, high in slices(np.diff(offsets)):
            buckets, text = hashed_ngrams(flat[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low])
            totals[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            totals[1] += np.bincount(buckets[good[low + text]], minlength=1 << BUCKET_BITS)
        seen = np.flatnonzero(totals[0])
        return pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)],
                                          ["bucket", "raw", "target"])

    counted = map_batches(_binary(docs.select("text", "good")), count, "bucket long, raw long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy(np.int64)
    totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    totals[:, rows[:, 0]] = rows[:, 1:].T
    return totals


def log_ratios(totals: np.ndarray) -> np.ndarray:
    """For each bucket the log of its rate in good documents over that in the corpus."""
    raw, target = totals
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + PRIOR) / (expected + PRIOR))


def weigh(docs: DataFrame, ratios: np.ndarray, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with ``log_weight`` in place of ``text``; a text without n-grams has weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    others = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in others]

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, offsets = binary_rows(batch["text"])
        weights = []
        for low, high in slices(np.diff(offsets)):
            buckets, text = hashed_ngrams(flat[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low])
            total = np.bincount(text, shared.value[buckets], minlength=high - low)
            weights.append(passage * total / np.maximum(1, np.bincount(text, minlength=high - low)))
        return pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(np.concatenate(weights))],
                                          [*names, "log_weight"])

    return map_batches(_binary(docs), compute, StructType([*others]).add("log_weight", "double"))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents count as good with the fewest errors of both kinds."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum((~good)[::-1])[::-1], [0]])
    at = int(np.argmin(errors))
    if at == 0:
        return -np.inf
    return float(weights[at - 1] + weights[at]) / 2 if at < len(weights) else np.inf


def nth_largest(keys: DataFrame, n: int) -> float | None:
    """The n-th largest ``key``, found by counting ever narrower ranges; no sort of all rows.

    Each pass brings at most 4,096 counts to the driver.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while n > 0 and low is not None and low < high:
        width = (high - low) / 4095
        if low + width == low or high - width == high:
            break
        place = F.floor((F.col("key") - low) / width)
        counts = keys.where((F.col("key") >= low) & (F.col("key") <= high)).groupBy(place.alias("place")) \
            .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")) \
            .orderBy(F.desc("place")).collect()
        for row in counts:
            if n <= row["n"]:
                low, high = row["low"], row["high"]
                break
            n -= row["n"]
    return low


def gumbel(seed: int) -> Column:
    """Gumbel noise that follows from ``doc_id`` alone, so a task that runs again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


@dataclass(frozen=True)
class Sampler:
    """What decides on a document, given its id and text alone."""

    ratios: np.ndarray   # of the n-gram models
    last: float          # the smallest key that is kept

    def keys(self, docs: DataFrame, seed: int = SEED) -> DataFrame:
        """``docs`` with ``log_weight`` and ``key`` in place of ``text``."""
        return weigh(docs, self.ratios).withColumn("key", F.col("log_weight") + gumbel(seed))


def fit_sampler(docs: DataFrame, labels: DataFrame, target_rows: int = TARGET_ROWS, seed: int = SEED) -> Sampler:
    """Learn the models from the corpus and its labels, and find out how many documents to keep.

    The corpus's model counts all of ``docs``, the target's the documents with ``quality`` 1. As many
    are kept as have at least the weight that best parts good from bad labelled documents; which
    ones, the noisy keys decide. Without labels of both qualities everything is kept.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good")).distinct()
    picked = [usable.where(part).orderBy(F.xxhash64("doc_id")).limit(target_rows) for part in ("good", "not good")]
    sample = stored(picked[0].unionByName(picked[1]).groupBy("doc_id").agg(F.max("good").alias("good")))
    marked = texts_of(docs).join(F.broadcast(sample.withColumnRenamed("good", "label")), "doc_id", "left")
    ratios = log_ratios(count_ngrams(marked.withColumn("good", F.coalesce("label", F.lit(False)))))
    weighed = stored(Sampler(ratios, 0.0).keys(marked, seed))
    known = weighed.where("label is not null").select("log_weight", "label").toPandas()
    if known["label"].nunique() < 2:
        return Sampler(ratios, float("-inf"))
    cut = best_cut(known["log_weight"].to_numpy(), known["label"].to_numpy(bool))
    size = weighed.where(F.col("log_weight") >= cut).count()
    return Sampler(ratios, nth_largest(weighed, size) if size else float("inf"))


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample the documents that read like those labelled good: ``doc_id, log_weight, key, kept``.

    There is a row for every row of ``docs``; those with the same key as the last one kept are kept
    too. Null and empty texts have weight 0.
    """
    sampler = fit_sampler(docs, labels)
    return sampler.keys(texts_of(docs)).withColumn("kept", F.col("key") >= sampler.last)


def keep_sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the sample holds, with all their columns.

    Each row is weighed again where it is read, so no text has to be moved to meet its decision.
    """
    sampler = fit_sampler(docs, labels)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row"))
    return sampler.keys(rows).where(F.col("key") >= sampler.last).select("row.*")


def quality_sample_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their weights."""
    sample = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return sample.where("kept").select("doc_id", "log_weight", "key")
