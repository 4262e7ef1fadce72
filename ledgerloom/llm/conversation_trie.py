"""The prefix trie of conversations: which openings they share, and what storing each only once saves.

Conversations are sorted by their turns, so those that share an opening stand together. The longest
common prefix (LCP) of neighbours is kept in a sparse table of range minima. Every prefix of every
conversation then finds the first and the last conversation that share it with two binary searches
of its own, without a stack or an order in which prefixes have to be visited.

The sorted table is cut into blocks of equal size, so a common opening is spread over many tasks. A
node that goes beyond its block is described in parts, one for each block, whose figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerloom.llm.batches import binary_rows, spans
from ledgerloom.operators.ordering import assign_ids
from ledgerloom.session import ship_package
from ledgerloom.sources.tables import stored

BLOCK_ROWS = 2048   # conversations in a block
DIGEST = 16         # bytes that stand for a turn

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = ("block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
               "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary")
ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
NODES = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, NODE_SCHEMA.split(", "))])


class RangeMinima:
    """The smallest value of any range, from minima of runs whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def smallest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima of the ranges first..last, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def extents(self, row: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far one can go from each row to both sides over values of at least ``least``.

        A value says what a row has in common with the row before it.
        """
        left, right = row.copy(), row.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            to = left - step + 1
            left = np.where((to >= 1) & (level[np.clip(to, 0, len(level) - 1)] >= least), left - step, left)
            to = right + 1
            right = np.where((to < len(level)) & (level[np.minimum(to, len(level) - 1)] >= least), right + step, right)
        return left, right


def common_prefixes(turns: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    both = np.minimum(counts[1:], counts[:-1])
    differ = np.flatnonzero((turns[spans(starts[:-1], both)] != turns[spans(starts[1:], both)]).any(axis=1))
    begins = np.cumsum(both) - both
    pair = np.searchsorted(np.cumsum(both), differ, "right")
    pair, first = np.unique(pair, return_index=True)
    both[pair] = differ[first] - begins[pair]
    return np.concatenate([[-1], both])


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A name for each prefix of one conversation, from none of its turns to all."""
    state = hashlib.sha256()
    keys = [state.digest()]
    for turn in turns:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def block_nodes(block: int, rows: pa.Table, size: int) -> pa.Table:
    """The trie nodes of one block; ``rows`` may also hold the rows next to it on either side."""
    rows = rows.sort_by("place").combine_chunks()
    place, conv = rows["place"].to_numpy(), rows["conv_id"].to_numpy()
    path = rows["path"].chunk(0)
    counts = np.diff(path.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(counts) - counts
    turns = binary_rows(path.flatten())[0].reshape(-1, DIGEST).view(np.uint64)
    sizes = np.concatenate([[0], np.cumsum(rows["sizes"].chunk(0).flatten().to_numpy())])
    n = len(place)
    low, high = int(place[0] < block * size), n - int(place[-1] >= (block + 1) * size)
    if low >= high:
        return NODES.empty_table()

    shared = common_prefixes(turns, starts, counts)
    minima = RangeMinima(shared)
    own = np.arange(low, high)
    row = np.repeat(own, counts[own] + 1)
    depth = spans(np.zeros(len(own), np.int64), counts[own] + 1)
    left, right = minima.extents(row, depth)
    # Rows of one node find the same extents; the first of them speaks for it.
    first = row == np.maximum(left, low)
    row, depth, left, right = row[first], depth[first], left[first], right[first]
    last = np.minimum(right, high - 1)

    def until(at: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Bytes of the first so many turns of each row."""
        return sizes[starts[at] + np.maximum(turn, 0)] - sizes[starts[at]]

    everything = np.arange(n)
    total = until(everything, counts)
    before = lambda values: np.concatenate([[0], np.cumsum(values)])
    over = lambda sums, a, b: sums[b + 1] - sums[a]
    n_convs = last - row + 1
    leaf = np.append(shared[1:], -1) < counts
    # A node's bytes are stored once, for the row that is first to have it.
    added = before(total - until(everything, shared))
    saved = (over(before(total), row, last) - n_convs * until(row, depth - 1)
             - (added[last + 1] - added[row + 1]) - (total[row] - until(row, np.maximum(shared[row], depth - 1))))
    new = np.flatnonzero(counts > shared)  # rows that don't repeat the one before
    branches = np.sort(shared[new] * n + new)
    n_children = (np.searchsorted(branches, depth * n + last + 1) - np.searchsorted(branches, depth * n + row + 1)
                  + ((counts[row] > depth) & (shared[row] <= depth)))

    ending = counts[row] == depth
    following = np.append(new, n)[np.searchsorted(new, row + 1)]
    stop = np.where(ending, np.minimum(following, last + 1), row)
    ends = [",".join(map(str, conv[a:b].tolist())).encode() for a, b in zip(row.tolist(), stop.tolist())]

    above_left, above_right = minima.extents(row, depth - 1)
    lowest = RangeMinima(conv)
    parent = lowest.smallest(np.maximum(above_left, low), np.minimum(above_right, high - 1))
    at_start, at_end = (prefix_keys(turns[starts[i]: starts[i] + counts[i]]) for i in (low, high - 1))

    def keys(turn: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[bytes | None]:
        return [None if t < 0 or (x >= low and y < high) else (at_start if x < low else at_end)[t]
                for t, x, y in zip(turn.tolist(), a.tolist(), b.tolist())]

    key, parent_key = keys(depth, left, right), keys(depth - 1, above_left, above_right)
    known = np.array([k is None for k in parent_key], bool) & (depth > 0)
    return pa.table({
        "block": np.full(len(row), block), "key": key, "parent_key": parent_key,
        "conv_id": lowest.smallest(row, last), "depth": depth, "parent_conv_id": pa.array(parent, mask=~known),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": over(before(leaf), row, last), "saved_tokens": saved,
        "ends_sha256": [None if k else hashlib.sha256(e).hexdigest() for k, e in zip(key, ends)],
        "ends": [e if k else None for k, e in zip(key, ends)]}, NODES)


def hash_of_parts(parts: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the hash of the comma-joined ``ends`` of each key, in order of ``block``.

    Parts stream through the hash one by one, so a key may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, ends in zip(batch["key"].to_pylist(), batch["ends"]):
                if now == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = now, hashlib.sha256()
                state.update(ends.as_py())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    ordered = parts.select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    return ordered.mapInArrow(digest, "key binary, ends_sha256 string")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: a digest and the text's bytes for every turn of each conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", F.substring(named, 1, DIGEST).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long"), F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first; turns with the same number stand in an order that only
    their contents decide. A null role or text counts as empty, and turns without a ``conv_id`` are
    left out. ``conversations(conv_id)`` may name further conversations, which have no turns. Other
    columns are ignored. Without any conversation there is no node, not even the root.

    Returns, for each node, ``conv_id`` (its smallest member), ``depth`` (turns; the root has 0),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below it,
    itself included), ``saved_tokens`` (bytes of turns that repeat an earlier member's, in the whole
    subtree) and ``ends_sha256`` (of the comma-joined ids of the members that end here). ``conv_id``
    and ``depth`` together tell nodes apart.

    A task holds the digests, 16 bytes a turn, of ``block_rows`` conversations.
    """
    ship_package(turns.sparkSession)
    rows = stored(turn_paths(turns, conversations))
    placed = assign_ids(rows, ["path", "conv_id"], "place", start=0)
    place, block = F.col("place"), F.floor(F.col("place") / block_rows)
    # A block also sees the row before it and the row after it.
    seen_by = F.array(block, F.when((place % block_rows == 0) & (place > 0), block - 1),
                      F.when(place % block_rows == block_rows - 1, block + 1))
    blocks = placed.select(F.explode(F.array_compact(seen_by)).alias("block"), "place", "conv_id", "path", "sizes")

    def nodes_of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return block_nodes(key[0].as_py(), table, block_rows)

    nodes = stored(blocks.groupBy("block").applyInArrow(nodes_of, NODE_SCHEMA))
    within, beyond = nodes.where("key IS NULL"), nodes.where("key IS NOT NULL")
    joined = beyond.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                       F.first("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in FIGURES])
    nothing = hashlib.sha256().hexdigest()
    joined = stored(joined.join(hash_of_parts(beyond.where("length(ends) > 0")), "key", "left")
                    .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))))
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Children look their parent up by block too, so those of a common opening don't meet in one task.
    by_block = beyond.select("block", F.col("key").alias("parent_key")).join(names, "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return (within.where("parent_key IS NULL").select(columns)
            .unionByName(within.where("parent_key IS NOT NULL").drop("parent_conv_id")
                         .join(by_block, ["block", "parent_key"]).select(columns))
            .unionByName(joined.join(names, "parent_key", "left").select(columns)))
