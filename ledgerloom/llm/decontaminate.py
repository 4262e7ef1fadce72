"""Finding benchmark passages in training documents by winnowing.

Words are hashed in runs of ``gram`` words, and of every ``window - gram + 1`` neighbouring runs the
one with the smallest hash becomes a fingerprint. Two texts that share ``window`` consecutive words
therefore share a fingerprint. Documents look up theirs in a small bitmap of the benchmark's
fingerprints; around the few that are in it, whole windows are taken out of the text and joined with
those of the benchmark word for word, so nothing rests on hashes alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, slices, texts_of
from ledgerloom.llm.pieces import span_hashes
from ledgerloom.sources.tables import stored

WINDOW = 10          # words that a document and an item must share
GRAM = 5             # words in a hashed run
BITMAP_BITS = 24     # log2 of the size of the bitmap: 2 MB, whatever the benchmark holds
BUCKET_BITS = 32768  # bits in one row of Spark's bitmap aggregation

# Words are runs of 0-9, a-z (also from A-Z) and everything beyond ASCII; other bytes map to zero.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0
                       for b in range(256)], np.uint8)


class Words:
    """The words of several texts in one array of bytes, with their hashes."""

    def __init__(self, flat: np.ndarray, offsets: np.ndarray):
        self.bytes = WORD_BYTES[flat]
        size = len(flat)
        edge = np.zeros(size + 1, bool)
        edge[offsets] = True
        inside = self.bytes != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:size]
        closes[:-1] &= ~inside[1:] | edge[1:size]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text_end = np.repeat(self.first[1:], self.counts)
        self.hashes = span_hashes(self.bytes, self.starts, self.ends)

    def runs(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of so many words within one text."""
        at = np.flatnonzero(np.arange(words, len(self.starts) + words) <= self.text_end)
        return at, span_hashes(self.hashes, at, at + words)

    def fingerprints(self, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of the smallest run in every window."""
        hashes = np.full(len(self.starts), np.iinfo(np.uint64).max)
        at, values = self.runs(gram)
        hashes[at] = values
        windows = np.flatnonzero(np.arange(window, len(self.starts) + window) <= self.text_end)
        least, chosen = hashes[windows], windows
        for step in range(1, window - gram + 1):
            other = hashes[windows + step]
            better = other <= least
            least, chosen = np.where(better, other, least), np.where(better, windows + step, chosen)
        chosen = np.unique(chosen)
        return chosen, hashes[chosen]

    def text(self, word: int, words: int) -> bytes:
        return b" ".join(self.bytes[a:b].tobytes() for a, b in
                         zip(self.starts[word: word + words].tolist(), self.ends[word: word + words].tolist()))


def bit_of(hashes: np.ndarray) -> np.ndarray:
    """Position in the bitmap."""
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def item_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every window of every item: ``item_id, window, words, bits``.

    An item of fewer words is one window, and one without words has none. ``bits`` are the
    positions that the window's hash and the item's fingerprints have in the bitmap.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, windows, sizes, bits = [], [], [], []
        flat, offsets = binary_rows(batch["text"])
        for row, item in enumerate(batch["item_id"].to_pylist()):
            words = Words(flat[offsets[row]: offsets[row + 1]], np.array([0, offsets[row + 1] - offsets[row]]))
            size = min(window, len(words.starts))
            if not size:
                continue
            prints = bit_of(words.fingerprints(window, gram)[1]).tolist() if size == window else []
            for start, value in zip(*words.runs(size)):
                items.append(item)
                windows.append(words.text(int(start), size))
                sizes.append(size)
                bits.append([int(bit_of(value)), *prints])
                prints = []
        return pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.binary()),
                                           pa.array(sizes, pa.int32()), pa.array(bits, pa.list_(pa.int64()))],
                                          ["item_id", "window", "words", "bits"])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_batches(rows, cut, "item_id string, window binary, words int, bits array<long>")


def benchmark_bitmap(windows: DataFrame) -> np.ndarray:
    """One byte for each position of the bitmap; what reaches the driver is 2 MB at most."""
    position = F.explode("bits").alias("bit")
    rows = (windows.select(position).select((F.col("bit") + 1).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros(1 << BITMAP_BITS, np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * BUCKET_BITS
        bitmap[start: start + BUCKET_BITS] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return bitmap


def _candidates(texts: DataFrame, bitmap: np.ndarray, short: list[int], window: int, gram: int) -> DataFrame:
    """``n_words`` of every row in place of ``text``, and ``hits``: its windows that may be the benchmark's."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bitmap))
    others = [f for f in texts.schema.fields if f.name != "text"]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = np.unpackbits(shared.value)
        flat, offsets = binary_rows(batch["text"])
        counts, starts, sizes, texts, per_doc = [], [], [], [], []
        for low, high in slices(np.diff(offsets)):
            words = Words(flat[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low])
            found = []
            at, values = words.fingerprints(window, gram)
            at = at[known[bit_of(values)] == 1]
            # Each window that holds the run of a known fingerprint, if its own hash is known too.
            at = np.unique((at[:, None] - np.arange(window - gram + 1)).reshape(-1))
            at = at[at >= 0]
            at = at[at + window <= words.text_end[at]]
            hashes = span_hashes(words.hashes, at, at + window)
            found.append((window, at[known[bit_of(hashes)] == 1]))
            for size in short:
                at, values = words.runs(size)
                found.append((size, at[known[bit_of(values)] == 1]))
            at = np.concatenate([f[1] for f in found])
            size = np.concatenate([np.full(len(f[1]), f[0]) for f in found])
            order = np.argsort(at, kind="stable")
            at, size = at[order], size[order]
            doc = np.searchsorted(words.first, at, "right") - 1
            counts.append(words.counts)
            per_doc.append(np.bincount(doc, minlength=high - low))
            starts.append(at - words.first[doc])
            sizes.append(size)
            texts += [words.text(a, s) for a, s in zip(at.tolist(), size.tolist())]
        ends = np.concatenate([[0], np.cumsum(np.concatenate(per_doc))]).astype(np.int32)
        hits = pa.StructArray.from_arrays([pa.array(np.concatenate(starts), pa.int64()),
                                           pa.array(np.concatenate(sizes), pa.int32()),
                                           pa.array(texts, pa.binary())], ["start", "words", "window"])
        return pa.RecordBatch.from_arrays(
            [*(batch[f.name] for f in others), pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(ends, hits)],
            [*(f.name for f in others), "n_words", "hits"])

    hits = StructType().add("start", "long").add("words", "integer").add("window", "binary")
    return map_batches(texts.withColumn("text", F.col("text").cast("binary")), scan,
                       StructType([*others]).add("n_words", "long").add("hits", ArrayType(hits)))


def _scanned(texts: DataFrame, windows: DataFrame, window: int, gram: int) -> DataFrame:
    """The candidates of all texts, stored, with a number for each row."""
    short = [r["words"] for r in windows.where(F.col("words") < window).select("words").distinct().collect()]
    return stored(_candidates(texts, benchmark_bitmap(windows), sorted(short), window, gram)
                  .withColumn("number", F.monotonically_increasing_id()))


def _matches(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """The candidates that equal a ``window`` of ``known``, word for word."""
    hits = scanned.where(F.size("hits") > 0).select("number", F.explode("hits").alias("hit"))
    return hits.select("number", "hit.*").join(known, "window")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Which words of each document stand in a window of the benchmark.

    Returns a row for every row of ``docs``: ``doc_id, n_words, n_hit`` (words inside any matching
    window), ``items`` (the matching items' ids as sorted strings) and ``contaminated``. Null and
    empty texts have no words. Repeated items count once; an item whose id is null still marks words
    but is not listed. With an empty benchmark nothing is contaminated.
    """
    windows = stored(item_windows(benchmark, window, gram))
    scanned = _scanned(texts_of(docs), windows, window, gram)
    known = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    # A word counts once: each match adds what lies beyond the furthest end before it.
    matched = _matches(scanned, known).groupBy("number").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], done["end"])))
            .alias("n"), F.greatest(done["end"], span["end"]).alias("end")), lambda done: done["n"])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return scanned.select("number", "doc_id", "n_words") \
        .join(matched.select("number", covered.alias("n_hit"), "items"), "number", "left") \
        .select("doc_id", "n_words", n_hit.alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with all their columns.

    Rows without a candidate are clean as they stand. Only the others, mostly few, are shuffled to
    leave out those whose candidates prove right.
    """
    windows = stored(item_windows(benchmark, window, gram))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row"))
    scanned = _scanned(texts, windows, window, gram)
    found = _matches(scanned, windows.select("window").distinct()).select("number")
    suspects = scanned.where(F.size("hits") > 0).select("number", "row").join(found, "number", "left_anti")
    return scanned.where(F.size("hits") == 0).select("row.*").unionByName(suspects.select("row.*"))


def benchmark_overlap_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of all documents with the benchmark, with a digest of the matching items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
