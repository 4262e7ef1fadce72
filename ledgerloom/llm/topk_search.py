"""Exact search for the vectors with the largest inner product, from an impact-ordered index.

Vectors are divided into shards of bounded size. In a shard, a posting segment lists the vectors that
have the same quantised value in one dimension. A query takes all segments by descending impact, the
product of that value and its own, and adds them up for each vector. It goes on until no vector
outside a small set can still reach the best scores found; that set is then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerloom.llm.batches import read_table
from ledgerloom.sources.tables import stored
from ledgerloom.session import ship_package

SHARD_ROWS = 8192   # vectors in a shard on average
STEPS = (0.06, 0.7, 1)  # shares of a shard's postings after which a query looks whether it can stop
FEW = 1 / 8           # of a shard: so many vectors are scored exactly in less time than it takes to read on


class ImpactIndex:
    """Posting segments of the vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, self.dimensions = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable").T
        values = np.take_along_axis(vectors.T, order, axis=1).reshape(-1)
        self.postings, self.values = order.reshape(-1), values
        dimension = np.repeat(np.arange(self.dimensions), n)
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (dimension[1:] != dimension[:-1])
        self.starts = np.flatnonzero(new)
        self.counts = np.diff(np.append(self.starts, len(values)))
        self.value, self.dimension = values[self.starts], dimension[self.starts]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own, ties by smaller id."""
        impact = query[self.dimension] * self.value
        order = np.argsort(-impact, kind="stable")
        ends = np.cumsum(self.counts[order])
        n = len(self.ids)
        possible = np.flatnonzero(self.ids != query_id)
        for share in STEPS:
            if len(possible) <= max(4 * k, FEW * n):
                break
            seen = np.sort(order[: int(np.searchsorted(ends, len(self.postings) * share, "right"))])
            if not len(seen):
                continue
            # What is not seen yet adds at most the next impact for its dimension.
            following = float(impact[order[len(seen)]]) if len(seen) < len(order) else 0.0
            # The segments seen of a dimension are neighbours, so they are added together.
            new = np.flatnonzero(np.diff(self.dimension[seen], prepend=-1))
            last = seen[np.append(new[1:], len(seen)) - 1]
            limit = np.full(n, self.dimensions * following)
            for q, low, high in zip(query[self.dimension[seen[new]]].tolist(), self.starts[seen[new]].tolist(),
                                    (self.starts[last] + self.counts[last]).tolist()):
                limit += np.bincount(self.postings[low:high], q * self.values[low:high] - following, minlength=n)
            limit = limit[possible]
            leading = possible[np.argpartition(-limit, k)[: 4 * k]]
            worst = np.partition(self.vectors[leading] @ query, -k)[-k]
            possible = possible[limit >= worst]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def quantised(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or not all finite."""
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best matches of each query among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows are queries. Scores
    are inner products of the quantised components; equal scores rank by ``vec_id``. Vectors that
    are null, empty or not finite take no part, nor do those without a ``vec_id``, and a vector of
    fewer dimensions counts as zero in the others. With fewer than ``k`` other rows all are returned.
    """
    ship_package(vectors.sparkSession)
    usable = stored(vectors.select("vec_id", is_query.alias("query"), quantised("embedding", scale).alias("vector"))
                    .where("size(vector) > 0 AND vec_id IS NOT NULL"))
    count, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = -(-count // SHARD_ROWS) or 1
    # Each shard gets its own vectors first, and then every query.
    own = usable.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("query"),
                        "vec_id", "vector")
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    asked = usable.where("query").select(F.explode(numbers).alias("shard"), F.lit(True).alias("query"), "vec_id", "vector")
    rows = own.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            found = []
            for number, query, vec_id, vector in zip(*(batch[c].to_pylist() for c in ("shard", "query", "vec_id")),
                                                     batch["vector"]):
                if number != shard:
                    shard, held, index = number, [], None
                dense = np.zeros(width)
                dense[: len(vector)] = vector.values.to_numpy(zero_copy_only=False)
                if not query:
                    held.append((vec_id, dense))
                elif held or index:
                    if index is None:
                        index = ImpactIndex(np.array([h[0] for h in held]), np.array([h[1] for h in held]))
                        held = []
                    ids, scores = index.search(vec_id, dense, k)
                    found.append((np.full(len(ids), vec_id), ids, scores.astype(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    best = rows.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_search_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
