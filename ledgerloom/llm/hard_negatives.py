"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every vector is stored with its angles to a few reference directions. The triangle inequality turns
the angles of an anchor and of a window of neighbouring rows into an interval for the cosine between
them, and the norms turn that into bounds of the score. Only windows whose bounds overlap the wanted
scores are scored, with exact integers; the bounds are widened by more than any rounding error, so no
row is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerloom.llm.batches import map_batches
from ledgerloom.llm.topk_search import quantised
from ledgerloom.session import ship_package
from ledgerloom.sources.tables import stored

REFERENCES = 16      # rows whose directions serve as references
SHARD_ROWS = 32768   # vectors in a shard on average
WINDOW_ROWS = 256    # vectors that are scored or passed over together
ANCHORS_AT_ONCE = 32
ANGLE_ERROR = 2e-7   # radians; the arc cosine of a rounded cosine near 1 is off by up to 5e-8
EXACT = 2.0 ** 53    # integers below are exact in floating point

ROW_SCHEMA = "vec_id long, label long, norm double, angles array<double>, vector array<long>"


def dense(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as a matrix; shorter lists are filled up with zeros."""
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < counts[:, None]] = values
    return out


class Rows:
    """Some vectors with their ids, labels, norms and angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, norms: np.ndarray, angles: np.ndarray, vectors: np.ndarray):
        self.parts = (ids, labels, norms, angles, vectors)
        self.ids, self.labels, self.norms, self.angles, self.vectors = self.parts

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch, width: int) -> Rows:
        return cls(*(batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "norm")),
                   dense(batch["angles"], len(batch["angles"][0]) if len(batch) else 0), dense(batch["vector"], width))

    def take(self, at: np.ndarray | slice) -> Rows:
        return Rows(*(part[at] for part in self.parts))

    def grouped(self) -> np.ndarray:
        """An order in which rows of one label and one direction stand together."""
        near = self.angles.argmin(axis=1)
        return np.lexsort((self.angles.min(axis=1), near, self.labels))


def exact_scores(a: Rows, b: Rows) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, without rounding."""
    if a.norms.max(initial=0) * b.norms.max(initial=0) < EXACT:
        return (a.vectors.astype(np.float64) @ b.vectors.T.astype(np.float64)).astype(np.int64)
    return a.vectors @ b.vectors.T


def best(scores: np.ndarray, able: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row among those able, ties by smaller id: row, column, rank from 0."""
    scores = np.where(able, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        able = able & (scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(able)
    order = np.lexsort((ids[column], ~scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k], rank[rank < k]


class Shard:
    """Vectors in windows of one label and similar direction, with the ranges of their angles and norms."""

    def __init__(self, rows: Rows):
        self.rows = rows = rows.take(rows.grouped())
        n = len(rows.ids)
        new = np.flatnonzero(np.diff(rows.labels)) + 1
        self.starts = np.unique(np.concatenate([np.arange(0, n, WINDOW_ROWS), new]))
        self.ends = np.append(self.starts[1:], n)
        self.labels = rows.labels[self.starts]
        self.least, self.most = (f.reduceat(rows.angles, self.starts) for f in (np.minimum, np.maximum))
        self.norms = [f.reduceat(rows.norms, self.starts) for f in (np.minimum, np.maximum)]

    def bounds(self, anchors: Rows) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each anchor can have with a row of each window."""
        angles = anchors.angles[:, None]
        nearest = np.maximum(angles - self.most, self.least - angles).max(axis=2)
        farthest = np.minimum(angles + self.most, 2 * np.pi - angles - self.least).min(axis=2)
        high = np.cos(np.clip(nearest - ANGLE_ERROR, 0, np.pi))
        low = np.cos(np.clip(farthest + ANGLE_ERROR, 0, np.pi))
        small, large = (anchors.norms[:, None] * norms for norms in self.norms)
        slack = 1e-12 * large + 1e-6
        return low * np.where(low < 0, large, small) - slack, high * np.where(high > 0, large, small) + slack

    def scored(self, anchors: Rows, wanted: np.ndarray) -> tuple[Rows, np.ndarray]:
        """The rows of all windows that some anchor wants, and their scores."""
        some = np.flatnonzero(wanted.any(axis=0))
        at = np.concatenate([np.arange(self.starts[w], self.ends[w]) for w in some.tolist()] or [np.zeros(0, np.int64)])
        rows = self.rows.take(at)
        return rows, exact_scores(anchors, rows)

    def positives(self, anchors: Rows, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best rows of each anchor's own label, other than itself: anchor, id, score."""
        low, high = self.bounds(anchors)
        same = anchors.labels[:, None] == self.labels
        # So many rows are sure to reach this score, the anchor itself among them.
        order = np.argsort(np.where(same, -low, np.inf), axis=1)
        sure = np.cumsum(np.take_along_axis(same * (self.ends - self.starts), order, axis=1), axis=1) > k
        reached = np.take_along_axis(low, np.take_along_axis(order, sure.argmax(axis=1)[:, None], axis=1), axis=1)
        reached = np.where(sure.any(axis=1)[:, None], reached, -np.inf)
        rows, scores = self.scored(anchors, same & (high >= reached))
        able = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
        row, column, _ = best(scores, able, rows.ids, k)
        return anchors.ids[row], rows.ids[column], scores[row, column]

    def negatives(self, anchors: Rows, positives: list[list[dict]], share: tuple[int, int], k: int) -> tuple[np.ndarray, ...]:
        """For each anchor and positive, the ``k`` best rows of other labels in the positive's range."""
        most = max(map(len, positives))
        # A missing positive gets an empty range.
        score = np.array([[p["score"] for p in own] + [-1] * (most - len(own)) for own in positives], np.int64)
        names = np.array([[p["vec_id"] for p in own] + [0] * (most - len(own)) for own in positives], np.int64)
        whole, rest = score // 100, score % 100  # apart, since a percentage of a large score may need more than 64 bits
        least, top = share[0] * whole - (-share[0] * rest // 100), share[1] * whole + share[1] * rest // 100
        none = score < 0
        least[none], top[none] = 1, 0
        low, high = self.bounds(anchors)
        other = anchors.labels[:, None] != self.labels
        overlap = ((high[:, :, None] >= least[:, None]) & (low[:, :, None] <= top[:, None]) & ~none[:, None]).any(axis=2)
        rows, scores = self.scored(anchors, other & overlap)
        other = anchors.labels[:, None] != rows.labels
        out = []
        for p in range(most):
            row, column, _ = best(scores, other & (scores >= least[:, p, None]) & (scores <= top[:, p, None]), rows.ids, k)
            out.append((anchors.ids[row], names[row, p], score[row, p], rows.ids[column], scores[row, column]))
        return tuple(np.concatenate(part) for part in zip(*out))


def with_angles(rows: DataFrame, width: int) -> DataFrame:
    """Add the norm of each vector and its angles to the reference directions.

    The references are the first axis and the directions of ``REFERENCES`` rows with the smallest
    hashes of their ids. Any directions give right results; those of rows serve clustered vectors.
    """
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").collect()
    directions = np.zeros((len(chosen) + 1, width))
    directions[0, 0] = 1
    for i, row in enumerate(chosen, 1):
        directions[i, : len(row.vector)] = row.vector
    lengths = np.linalg.norm(directions, axis=1)
    directions = directions[lengths > 0] / lengths[lengths > 0, None]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = dense(batch["vector"], width).astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ directions.T / np.maximum(norms, 1e-300)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        offsets = pa.array(np.arange(len(norms) + 1, dtype=np.int32) * len(directions))
        return pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(norms),
                                           pa.ListArray.from_arrays(offsets, pa.array(angles.reshape(-1))), batch["vector"]],
                                          ["vec_id", "label", "norm", "angles", "vector"])

    return map_batches(rows.select("vec_id", "label", "vector"), measure, ROW_SCHEMA)


def against_shards(rows: DataFrame, anchors: DataFrame, shards: int, width: int, find, schema: str) -> DataFrame:
    """Apply ``find(shard, anchors, positives)`` to every shard of ``rows`` and every few anchors.

    A shard's own rows come first and stay in memory; the anchors pass by in batches.
    """
    no_positives = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    own = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "*",
                      no_positives.alias("positives"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    asked = anchors.select(F.explode(numbers).alias("shard"), F.lit(True).alias("asks"), *own.columns[2:])
    together = own.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks")
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None
        for batch in batches:
            numbers, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if numbers[low] != number:
                    number, held, shard = numbers[low], [], None
                some = Rows.of_batch(part, width)
                if not asks[low]:
                    held.append(some)
                    continue
                if held:
                    shard, held = Shard(Rows(*map(np.concatenate, zip(*(h.parts for h in held))))), []
                if shard is None:
                    continue
                positives, order = part["positives"].to_pylist(), some.grouped()
                for first in range(0, len(order), ANCHORS_AT_ONCE):
                    at = order[first: first + ANCHORS_AT_ONCE]
                    found = find(shard, some.take(at), [positives[i] for i in at.tolist()])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)

    return together.mapInArrow(search, schema)


def ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, n_positives: int = 5, n_negatives: int = 10,
                   share: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Scores are inner products of the
    components times ``scale``, rounded down; higher scores come first, and equal ones by smaller
    ``vec_id``. An anchor's positives are its ``n_positives`` best other rows of the same label. The
    negatives of a positive are the ``n_negatives`` best rows of other labels that score from
    ``share[0]`` to ``share[1]`` percent of it, so a positive below zero has none.

    Rows with a null id, a null label, or a vector that is null, empty or not finite take no part; of
    rows with the same id, the smallest by label and vector stands for all. Shorter vectors count as
    zero in the missing dimensions. Other columns are ignored. Without anchors the result is empty.
    """
    ship_package(vectors.sparkSession)
    usable = (vectors.select("vec_id", F.col("label").cast("long").alias("label"), quantised("embedding", scale).alias("vector"),
                             is_anchor.alias("anchor"))
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    usable = stored(usable)
    count, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, width = -(-count // SHARD_ROWS) or 1, width or 1
    rows = stored(with_angles(usable, width))
    anchors = rows.join(usable.where("anchor").select("vec_id"), "vec_id", "left_semi")

    nothing = F.lit(None).cast("array<struct<vec_id:long,score:long>>").alias("positives")
    close = against_shards(rows, anchors.select("*", nothing), shards, width,
                           lambda shard, some, _: shard.positives(some, n_positives), "anchor_id long, vec_id long, score long")
    positives = ranked(close, ["anchor_id"], "score", "vec_id", n_positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = against_shards(rows, stored(anchors.join(positives, "vec_id")), shards, width,
                           lambda shard, some, own: shard.negatives(some, own, share, n_negatives),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
