"""Byte-level BPE encoding and decoding by replaying merges over a whole batch of pieces.

Instead of coding one word after another, all distinct pieces of a batch stand in one array. An
inverted index lists, for each merge, the positions of the token pairs it joins. Merges are applied
in rank order, each to all its positions at once, and only the pairs beside a merge are looked up
anew. The ids equal those of coding every piece alone, lowest rank first and leftmost first.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, spans, texts_of, to_binary
from ledgerloom.llm.pieces import PieceCoder

NO_MERGE = np.iinfo(np.int32).max
DECODED_AT_ONCE = 500_000  # ids
BYTES_AT_ONCE = 8_000_000  # of a batch


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))) or len(tokens) > 1 << 16:
        raise ValueError("ranks must run from 0 without gaps and fit 16 bits")
    return tuple(tokens[i] for i in range(len(tokens)))


class MergeReplay:
    """Encodes lists of pieces with one vocabulary."""

    def __init__(self, tokens: tuple[bytes, ...]):
        rank = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        merges = {(rank[t[:i]] << 16) | rank[t[i:]]: r for r, t in enumerate(tokens)
                  for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[p] for p in self.pairs.tolist()], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair joins to, or NO_MERGE."""
        pair = (left.astype(np.int64) << 16) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all pieces one after another."""
        coded = [p.encode("utf-8", "surrogatepass") for p in pieces]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        n = len(ids)
        word = np.repeat(np.arange(len(coded)), lengths)
        # Neighbours by position; position n stands for no neighbour.
        after = np.arange(1, n + 1)
        after[np.cumsum(lengths[lengths > 0]) - 1] = n
        before = np.full(n + 1, n)
        before[after] = np.arange(n)
        ids = np.append(ids, 0)
        merge = np.full(n + 1, NO_MERGE, np.int32)
        inner = np.flatnonzero(after < n)
        merge[inner] = self.rank_of(ids[inner], ids[after[inner]])
        alive = np.ones(n, bool)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(positions: np.ndarray) -> None:
            """List positions in the index under the merge that now applies there."""
            positions = positions[merge[positions] != NO_MERGE]
            if len(positions) == 1:
                groups = [positions]
            else:
                positions = positions[np.argsort(merge[positions], kind="stable")]
                ranks = merge[positions]
                groups = np.split(positions, np.flatnonzero(ranks[1:] != ranks[:-1]) + 1) if len(ranks) else []
            for group in groups:
                rank = int(merge[group[0]])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(group)

        add(inner)
        while queue:
            rank = heapq.heappop(queue)
            listed = index.pop(rank)
            at = np.unique(np.concatenate(listed)) if len(listed) > 1 else listed[0]
            at = at[merge[at] == rank]
            if not len(at):
                continue
            # One merge in each word at a time: a merge can make room for one of lower rank.
            first = np.ones(len(at), bool)
            first[1:] = word[at[1:]] != word[at[:-1]]
            later, at = at[~first], at[first]
            gone = after[at]
            ids[at] = rank
            alive[gone] = False
            merge[gone] = NO_MERGE
            after[at] = after[gone]
            before[after[at]] = at
            merge[at] = NO_MERGE
            follow = at[after[at] < n]
            merge[follow] = self.rank_of(ids[follow], ids[after[follow]])
            lead = before[at]
            lead = lead[lead < n]
            merge[lead] = self.rank_of(ids[lead], ids[after[lead]])
            add(np.concatenate([follow, lead, later]))
        return np.bincount(word[alive], minlength=len(coded)), ids[:n][alive]


@functools.lru_cache(maxsize=1)
def worker_coder(tokens: tuple[bytes, ...]) -> PieceCoder:
    """The worker's coder, which keeps the pieces of earlier tasks."""
    return PieceCoder(MergeReplay(tokens).encode)


def encode_documents(docs: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids``.

    ``ids`` holds unsigned 32-bit little-endian integers. A null text counts as empty and has no
    ids; repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # at most 65,536 short strings

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids = worker_coder(shared.value).encode_texts(batch["text"].to_pylist())
        ends = np.concatenate([[0], np.cumsum(counts)])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), to_binary(ids.astype("<u4"), ends * 4)],
            ["doc_id", "n_tokens", "ids"])

    return map_batches(texts_of(docs), encode, "doc_id long, n_tokens long, ids binary", BYTES_AT_ONCE)


def decode_documents(encoded: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """The bytes that the ids of every row stand for, as ``decoded`` beside the given columns."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    state: dict[str, np.ndarray] = {}
    names = encoded.columns

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state["bytes"] = np.frombuffer(b"".join(shared.value), np.uint8)
            state["length"] = np.fromiter(map(len, shared.value), np.int32)
            state["start"] = np.cumsum(state["length"]) - state["length"]
        flat, offsets = binary_rows(batch["ids"])
        ids = np.frombuffer(flat, "<u4")
        ends = np.concatenate([[0], np.cumsum(state["length"][ids])])[offsets // 4]
        decoded = np.empty(int(ends[-1]), np.uint8)
        done = 0
        for low in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[low: low + DECODED_AT_ONCE]
            lengths = state["length"][part]
            found = state["bytes"][spans(state["start"][part], lengths)]
            decoded[done: done + len(found)] = found
            done += len(found)
        return pa.RecordBatch.from_arrays([*batch.columns, to_binary(decoded, ends)], [*names, "decoded"])

    return map_batches(encoded, decode, ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes) + ", decoded binary",
                       BYTES_AT_ONCE)


def byte_bpe_round_trip_from_folder(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give a digest of both."""
    tokens = read_ranks(ranks_path or default_path("byte_bpe_multi_50k.tiktoken"))
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), tokens), tokens)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
