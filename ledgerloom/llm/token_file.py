"""Token ids of a corpus in compact files: canonical length-limited Huffman codes.

One code serves the whole corpus. It is built from the counts of all ids and stored as code lengths
only, since a canonical code follows from them. A token folder holds three Parquet tables, so it can
lie in any store that Spark writes to, and lost tasks are redone by Spark:

* ``segments``: runs of documents in ascending ``doc_id``: their ids, lengths and coded ids, with the
  bit offset of every block of 256 ids, from which blocks are decoded independently;
* ``index``: for each segment, how many ids of the corpus come before it;
* ``code``: the code length of every id that occurs.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, slices, spans, texts_of, to_binary
from ledgerloom.llm.bpe import default_path
from ledgerloom.llm.pieces import PieceCoder
from ledgerloom.sources.tables import work_folder

BLOCK = 256              # ids between two checkpoints
CODE_LIMIT = 18          # longest code in bits; ids fit 16 bits, so codes of up to 16 bits always suffice
SEGMENT_IDS = 1_000_000  # ids in a segment, unless one document has more
NO_ID = -1 << 63         # stands for a null doc_id in a segment; like null, it comes first


def code_lengths(counts: np.ndarray, limit: int = CODE_LIMIT) -> np.ndarray:
    """Bit lengths of an optimal prefix code with no code longer than ``limit`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    packages, single = np.zeros(0, np.int64), []
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        single.append(rank < n)
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(single):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class CanonicalCode:
    """Coding and table-driven decoding with the code that the given lengths define."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, limit: int = CODE_LIMIT):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order], lengths[order]
        share = np.left_shift(1, limit - lengths)
        self.limit = limit
        self.length = np.zeros(1 << 16, np.int64)
        self.code = np.zeros(1 << 16, np.uint64)
        self.length[symbols] = lengths
        self.code[symbols] = (np.cumsum(share) - share) >> (limit - lengths)
        # The next `limit` bits of the input, as a number, give the symbol and its length.
        self.symbol_at = np.zeros(1 << limit, np.uint16)
        self.length_at = np.ones(1 << limit, np.uint8)
        self.symbol_at[: share.sum()] = np.repeat(symbols, share)
        self.length_at[: share.sum()] = np.repeat(lengths, share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit offset of each block."""
        lengths, codes = self.length[ids], self.code[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, room = starts >> 6, 64 - (starts & 63) - lengths
        fits = room >= 0
        high = np.where(fits, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        out[: len(firsts)] = np.bitwise_or.reduceat(high, firsts)
        split = np.flatnonzero(~fits)
        out[word[split] + 1] |= codes[split] << (64 + room[split]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::BLOCK]

    def decode(self, coded: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids; all blocks advance side by side, one id at a time."""
        padded = np.concatenate([coded, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        at = offsets.astype(np.int64)
        out = np.zeros((min(BLOCK, n), len(at)), np.uint16)
        last, mask = len(window) - 1, (1 << self.limit) - 1
        for i in range(len(out)):
            key = (window[np.minimum(at >> 3, last)] >> (32 - self.limit - (at & 7))) & mask
            out[i] = self.symbol_at[key]
            at += self.length_at[key]
        return out.T.reshape(-1)[:n]


def library_encoder(definition: str):
    """Encodes distinct pieces with the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        return counts, np.fromiter((i for ids in coded for i in ids), np.int64, int(counts.sum()))

    return encode


@functools.lru_cache(maxsize=1)
def worker_coder(definition: str) -> PieceCoder:
    """The worker's coder, which keeps the pieces of earlier tasks."""
    return PieceCoder(library_encoder(definition))


def _encode_segments(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Segments of documents in ascending order, with plain 16-bit ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    state: dict = {}

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        part = TaskContext.get().partitionId()
        if state.get("part") != part:
            state.update(part=part, segment=0)
        counts, ids = worker_coder(shared.value).encode_texts(batch["text"].to_pylist())
        ends = np.cumsum(counts + 1)
        flat = np.full(int(ends[-1]), end_id, np.uint16)
        flat[spans(ends - counts - 1, counts)] = ids
        doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy().astype("<i8")
        rows = []
        for low, high in slices(counts + 1, SEGMENT_IDS):
            begin = int(ends[low] - counts[low] - 1)
            rows.append((part, state["segment"], int(ends[high - 1]) - begin, doc_ids[low:high].tobytes(),
                         (counts[low:high] + 1).astype("<i8").tobytes(), flat[begin: ends[high - 1]].tobytes()))
            state["segment"] += 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                          ["part", "segment", "n_ids", "doc_ids", "lengths", "ids"])

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return map_batches(ordered, encode, "part long, segment long, n_ids long, "
                                        "doc_ids binary, lengths binary, ids binary")


def _count_ids(segments: DataFrame) -> dict[int, int]:
    """How often each id occurs; at most 65,536 entries."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.bincount(binary_rows(batch["ids"])[0].view("<u2"))
        seen = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counted = map_batches(segments.select("ids"), count, "id long, n long")
    return {r["id"]: r["n"] for r in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text and write a token folder.

    ``definition`` is the JSON text of a vocabulary of at most 65,536 ids. ``end_id`` follows every
    document, so an empty or null text has that id alone. Rows with equal ``doc_id`` are ordered by
    text, and those without one come first. An empty table gives empty tables.
    """
    spark = docs.sparkSession
    plain = f"{work_folder(spark)}/plain"
    _encode_segments(docs, definition, end_id).write.option("compression", "zstd").parquet(plain)
    segments = spark.read.parquet(plain)
    counts = _count_ids(segments)
    symbols = np.array(sorted(counts), np.int64)
    lengths = code_lengths(np.array([counts[s] for s in symbols.tolist()], np.int64))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id int, bits int") \
        .coalesce(1).write.parquet(f"{folder}/code")

    code = spark.sparkContext.broadcast((symbols, lengths))
    state: dict[str, CanonicalCode] = {}

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state["code"] = CanonicalCode(*code.value)
        packed = [state["code"].encode(np.frombuffer(ids.as_py(), "<u2")) for ids in batch["ids"]]
        return pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("part", "segment", "n_ids", "doc_ids", "lengths")),
             pa.array([p[0] for p in packed], pa.binary()),
             pa.array([p[1].astype("<i8").tobytes() for p in packed], pa.binary())],
            ["part", "segment", "n_ids", "doc_ids", "lengths", "coded", "offsets"])

    map_batches(segments, pack, "part long, segment long, n_ids long, doc_ids binary, lengths binary, "
                                "coded binary, offsets binary").write.parquet(f"{folder}/segments")

    sizes = segments.select("part", "segment", "n_ids")
    # Only one row for each partition goes through the window without a key.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    (sizes.withColumn("within", within).join(parts.select("part", earlier.alias("earlier")), "part")
     .select("part", "segment", (F.col("earlier") + F.col("within")).alias("start"))
     .write.parquet(f"{folder}/index"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds unsigned 32-bit
    little-endian integers.
    """
    rows = spark.read.parquet(f"{folder}/code").collect()  # at most 65,536
    code = spark.sparkContext.broadcast((np.array([r["id"] for r in rows], np.int64),
                                         np.array([r["bits"] for r in rows], np.int64)))
    state: dict[str, CanonicalCode] = {}

    def unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state["code"] = CanonicalCode(*code.value)
        out = []
        for row in batch.to_pylist():
            ids = state["code"].decode(np.frombuffer(row["coded"], np.uint8),
                                       np.frombuffer(row["offsets"], "<i8"), row["n_ids"])
            lengths = np.frombuffer(row["lengths"], "<i8")
            ends = np.concatenate([[0], np.cumsum(lengths)])
            n, doc_ids = len(lengths), np.frombuffer(row["doc_ids"], "<i8")
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["part"])), pa.array(np.full(n, row["segment"])),
                 pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(ends[:-1]), pa.array(lengths),
                 to_binary(ids.astype("<u4"), ends * 4)],
                ["part", "segment", "doc_id", "within", "n_tokens", "ids"]))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    docs = map_batches(spark.read.parquet(f"{folder}/segments"), unpack,
                       "part long, segment long, doc_id long, within long, n_tokens long, ids binary")
    index = spark.read.parquet(f"{folder}/index")
    return docs.join(index, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids")


def token_file_round_trip_from_folder(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token folder, and describe what is read back from it."""
    with open(vocabulary or default_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    out = f"{work_folder(spark)}/tokens"
    write_tokens(read_table(spark, folder, "documents"), definition, out)
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
