"""Near-duplicates by SimHash: fingerprints that differ in a few bits, found with BK-trees.

Equal fingerprints are one entry from the start, so thousands of copies cost one row. Distinct
fingerprints are divided into shards so that any two within the radius share at least one shard:
the 64 bits are cut into blocks, and a shard holds the fingerprints that agree in all blocks but
``radius`` of them. The blocks left out have few bits, which bounds a shard whatever the corpus
holds. The fingerprints of a shard stand in a BK-tree, and a lookup follows only the edges whose
distance can lead to one within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import map_batches, read_table, texts_of
from ledgerloom.operators.components import connected_components
from ledgerloom.sources.tables import stored
from ledgerloom.session import ship_package

SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of one text: each bit is that of most of its word shingles.

    A-Z count as a-z, words end at ASCII white space, shingles are hashed with XXH64 and counted as
    often as they occur. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    last = max(0, len(tokens) - words)
    starts = [0, *(ends[:last] + 1).tolist()]
    stops = ends[len(ends) - 1 - last:].tolist()
    digest = xxhash.xxh64_intdigest
    total = len(starts)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for low in range(0, total, 1 << 16):
        part = hashes[low: low + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every whole text; null has no words."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t.as_py(), words) for t in batch["text"]]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = texts_of(docs).withColumn("text", F.col("text").cast("binary"))
    return map_batches(rows, compute, "doc_id long, fingerprint long")


def shard_masks(radius: int) -> list[int]:
    """For each way to leave out ``radius`` of the blocks, the bits that a shard has in common."""
    blocks = [0xFF << (8 * i) for i in range(8)]
    return [((1 << 64) - 1) ^ sum(out) for out in combinations(blocks, radius)]


class BKTree:
    """Fingerprints by distance: a child hangs on an edge labelled with its distance to the parent."""

    def __init__(self) -> None:
        self.prints: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, item: int) -> None:
        node = 0
        while self.prints:
            distance = (self.prints[node] ^ item).bit_count()
            following = self.children[node].setdefault(distance, len(self.prints))
            if following == len(self.prints):
                break
            node = following
        self.prints.append(item)
        self.children.append({})

    def within(self, item: int, radius: int) -> Iterator[int]:
        """Positions of all entries at most ``radius`` bits away."""
        waiting = [0] if self.prints else []
        while waiting:
            node = waiting.pop()
            distance = (self.prints[node] ^ item).bit_count()
            if distance <= radius:
                yield node
            children = self.children[node]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])


def shard_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the same entries as all pairs within the radius, at most one for each entry."""
    tree, root = BKTree(), list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, item in enumerate(prints):
        for near in tree.within(item, radius):
            root[top(near)] = top(i)
        tree.add(item)
    return [(prints[i], prints[top(i)]) for i in range(len(prints)) if top(i) != i]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits of each other."""
    ship_package(distinct.sparkSession)
    signed = [m - (1 << 64) if m >> 63 else m for m in shard_masks(radius)]
    masks = np.array(signed, np.int64)
    shards = distinct.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("shard", "mask")) \
        .select("fingerprint", "shard", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    # Rows of a shard come together; only the mask's number travels with them.
    shards = shards.repartition("shard", "shared").sortWithinPartitions("shard", "shared").drop("shared")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))

        def links_of(prints: np.ndarray, shard: np.ndarray, more: bool):
            """Links of all complete shards, and the rows of the last one if it may go on."""
            shared = prints & masks[shard]
            cuts = np.flatnonzero((shared[1:] != shared[:-1]) | (shard[1:] != shard[:-1])) + 1
            edges = np.concatenate([[0], cuts, [len(prints)]])
            keep = edges[-2] if more else len(prints)
            found = []
            for k in np.flatnonzero(np.diff(edges) > 1).tolist():
                if edges[k] < keep:
                    group = prints[edges[k]: edges[k + 1]].view(np.uint64).tolist()
                    found += shard_links(group, radius)
            return found, (prints[keep:], shard[keep:])

        def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                found, held = links_of(np.concatenate([held[0], batch["fingerprint"].to_numpy()]),
                                       np.concatenate([held[1], batch["shard"].to_numpy()]), more=True)
                if found:
                    yield rows(found)
        if len(held[0]):
            found, _ = links_of(*held, more=False)
            if found:
                yield rows(found)

    return shards.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents linked by fingerprints at most ``radius`` bits apart.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``; the component is the
    smallest ``doc_id`` that can be reached over links, the document itself included. Empty and null
    texts share fingerprint 0 and are linked like any others. An empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius)) \
        .select(F.col("node").alias("fingerprint"), "component")
    linked = distinct.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    component = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = linked.join(component, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
