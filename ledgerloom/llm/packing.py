"""Token sequences of fixed length in which similar documents stand together.

A document's tokens are counted in hashed buckets, and this vector is projected to a few dimensions.
Its place on the Hilbert curve through them orders the corpus, so that neighbours resemble each
other. Each range of the curve is packed by one task: the ids run on from document to document and are
cut wherever a sequence is full. What is left at the end of a range fills sequences whose lengths are
powers of two, which need no padding, so no sequence is padded at all.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, slices, spans, texts_of, to_binary
from ledgerloom.llm.bpe import default_path
from ledgerloom.llm.pieces import LETTER, OTHER, SPACE, PieceCoder, character_classes
from ledgerloom.llm.token_file import library_encoder
from ledgerloom.sources.tables import stored

SEQUENCE = 4096          # ids in a full sequence
BUCKETS = 4096           # of the hashed document vectors
DIMENSIONS, BITS = 4, 15  # of the curve; its keys have 60 bits
BYTES_AT_ONCE = 8_000_000
IDS_AT_ONCE = 2_000_000

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def word_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words start, and the signs after them, for vocabularies that drop white space.

    An apostrophe stays with its word, since contractions have ids of their own, and so do signs
    beyond ASCII, which may be accents of the letter before them.
    """
    kind = character_classes()[chars]
    start = np.zeros(len(chars), bool)
    start[1:] = (kind[:-1] == SPACE) & (kind[1:] != SPACE)
    sign = (kind == OTHER) & (chars < 128) & (chars != ord("'"))
    start[1:] |= (kind[:-1] == LETTER) & sign[1:]
    start[text_starts] = True
    return np.flatnonzero(start)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on the Hilbert curve; coordinates are whole numbers of ``bits`` bits."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    # From the coarsest level down, turn and mirror the axes as the curve does in each half.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(n):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit) & 1
    return keys


@functools.cache
def projection() -> np.ndarray:
    """For each dimension, the weight of every id; ids in the same bucket weigh the same."""
    draw = np.random.default_rng(11)
    return draw.normal(size=(DIMENSIONS, BUCKETS))[:, draw.integers(0, BUCKETS, 1 << 16)]


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each document's place on the curve, from the ids of all documents one after another."""
    full = np.flatnonzero(counts)
    points = np.zeros((len(counts), DIMENSIONS))
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        for i, weights in enumerate(projection()):
            points[full, i] = np.add.reduceat(weights[ids], starts) / counts[full]
    top = (1 << BITS) - 1
    return hilbert_keys(np.clip((points + 1) / 2 * top, 0, top).astype(np.int64), BITS)


@functools.lru_cache(maxsize=1)
def worker_coder(definition: str) -> PieceCoder:
    """The worker's coder, which keeps the words of earlier tasks."""
    return PieceCoder(library_encoder(definition), split=word_starts)


def encoded_on_curve(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id, curve, ids`` of every whole text; ids are unsigned 16-bit integers with the end id last."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids = worker_coder(shared.value).encode_texts(batch["text"].to_pylist())
        ends = np.concatenate([[0], np.cumsum(counts + 1)])
        flat = np.full(int(ends[-1]), end_id, np.uint16)
        flat[spans(ends[:-1], counts)] = ids
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(curve_keys(ids, counts)), to_binary(flat.view(np.uint8), ends * 2)],
                                          ["doc_id", "curve", "ids"])

    return map_batches(texts_of(docs), encode, "doc_id long, curve long, ids binary", BYTES_AT_ONCE)


class Packer:
    """Cuts a stream of documents into sequences; keeps only the ids of the one that is not full yet."""

    def __init__(self, first_sequence: int, size: int):
        self.sequence, self.size = first_sequence, size
        self.docs, self.starts, self.totals = pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.edges, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint16)

    def add(self, docs: pa.Array, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Take more documents, and give the pieces of all sequences that are full now."""
        self.docs = pa.concat_arrays([self.docs, docs])
        self.starts = np.append(self.starts, np.zeros(len(counts), np.int64))
        self.totals = np.append(self.totals, counts)
        self.edges = np.append(self.edges, self.edges[-1] + np.cumsum(counts))
        self.ids = np.append(self.ids, ids)
        return self._cut(np.arange(0, len(self.ids) + 1, self.size))

    def finish(self) -> pa.RecordBatch:
        """The pieces of what is left, in sequences of 2, 4, 8, ... ids, the longest first."""
        left = len(self.ids)
        lengths = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
        return self._cut(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def _cut(self, cuts: np.ndarray) -> pa.RecordBatch:
        done = int(cuts[-1])
        bounds = np.union1d(self.edges[self.edges < done], cuts)
        at, length = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(self.edges, at, "right") - 1
        sequence = np.searchsorted(cuts, at, "right") - 1
        pieces = pa.RecordBatch.from_arrays(
            [self.docs.take(pa.array(doc)), pa.array(self.starts[doc] + at - self.edges[doc]), pa.array(length),
             pa.array(self.totals[doc]), pa.array(self.sequence + sequence), pa.array(at - cuts[sequence]),
             to_binary(self.ids[:done].astype("<u4").view(np.uint8), bounds * 4)],
            [part.split()[0] for part in PIECE_SCHEMA.split(", ")])
        self.sequence += len(cuts) - 1
        # The document that the last cut went through goes on in the next sequence.
        first = int(np.searchsorted(self.edges, done, "right")) - 1
        self.docs, self.totals = self.docs.slice(first), self.totals[first:]
        self.starts = self.starts[first:].copy()
        if len(self.starts):
            self.starts[0] += done - self.edges[first]
        self.edges, self.ids = np.maximum(self.edges[first:] - done, 0), self.ids[done:]
        return pieces


def pack_documents(docs: DataFrame, definition: str, end_id: int = 2, size: int = SEQUENCE) -> DataFrame:
    """Pack all texts into sequences of ``size`` ids: one row for each piece of a document.

    ``definition`` is the JSON text of a vocabulary of at most 65,536 ids that drops white space.
    ``end_id`` follows every document, so an empty or null text has that id alone. Repeated rows are
    packed as often as they occur, a null ``doc_id`` stays null, and other columns are ignored. An
    empty table gives no piece. ``size`` is a power of two.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``
    (ids of the document), ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (unsigned
    32-bit little-endian integers). Sequences that resemble each other have neighbouring numbers.
    """
    # Stored, since the texts would else be encoded once more to find the ranges.
    encoded = stored(encoded_on_curve(docs, definition, end_id))
    ordered = encoded.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, size)
        for batch in batches:
            flat, offsets = binary_rows(batch["ids"])
            flat, offsets = np.frombuffer(flat, "<u2"), offsets // 2
            for low, high in slices(np.diff(offsets), IDS_AT_ONCE):
                yield packer.add(batch["doc_id"].slice(low, high - low), np.diff(offsets[low: high + 1]),
                                 flat[offsets[low]: offsets[high]])
        yield packer.finish()

    return ordered.mapInArrow(pack, PIECE_SCHEMA)


def packed_documents_from_folder(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents, and describe every piece with a checksum of its ids."""
    with open(vocabulary or default_path("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(read_table(spark, folder, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
