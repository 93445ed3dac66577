"""Nearest neighbours by largest inner product, as a block matrix join.

Vectors are stored in files of bounded size. A task reads one file of queries and multiplies it
with one file of candidates after the other, a tile at a time. Both sides are rounded to 8 bits first;
what rounding took away is measured per vector, so every product comes with a bound on its error.
Only pairs that may still be among a query's best are computed again from the original
numbers, in double precision, and pushed on the query's heap. So nothing is missed.

The 8-bit products run as float32 matrix products, which are exact below 2^24: long vectors are
multiplied ``STRETCH`` numbers at a time.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.llm.files import open_file, reachable
from cellgrid.session import new_workspace

QUERIES = 1 << 14     # queries of a task
CANDIDATES = 1 << 16  # candidates of a file
TILE = (1024, 4096)   # queries and candidates multiplied at once
STRETCH = 1024
PAIRS = 1 << 17       # pairs computed again at once


def usable(vector: Column) -> Column:
    """Whether a vector is there, without null, NaN or infinite numbers, and not all zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _files(df: DataFrame, rows: int, label: str) -> DataFrame:
    """Stores ``id`` and ``vector`` in files of at most ``rows`` vectors of one length: ``path``, ``length``."""
    path = reachable(new_workspace(df.sparkSession, label))
    df.withColumn("length", F.size("vector")).write.option("maxRecordsPerFile", rows).option("compression", "zstd").partitionBy("length").parquet(path)
    kept = df.sparkSession.read.schema("id long, length int").parquet(path)
    return kept.groupBy(F.input_file_name().alias("path"), "length").agg(F.count("*").alias("rows"))


def _read(path: str) -> tuple[np.ndarray, np.ndarray]:
    with open_file(path) as source:
        table = pq.ParquetFile(source).read(["id", "vector"])
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), vectors.astype(np.float64).reshape(table.num_rows, -1)


def rounded(vectors: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``vectors / scale`` rounded to 8 bits, the lengths of what that stands for, and of what rounding took away."""
    whole = np.rint(vectors / scale).astype(np.int8)
    near = whole * scale
    return whole, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [a[:, at:at + STRETCH].astype(np.float32) @ b[:, at:at + STRETCH].astype(np.float32).T for at in range(0, a.shape[1], STRETCH)]
    return parts[0] if len(parts) == 1 else sum(p.astype(np.float64) for p in parts)


class Heaps:
    """The ``k`` nearest candidates found so far for each of some queries with different ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.held: list[list[tuple[float, int]]] = [[] for _ in ids]  # (score, -id): the worst first
        self.least = np.full(len(ids), -np.inf)
        self.order = np.argsort(ids)
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.whole, self.near, self.lost = rounded(vectors, self.scale)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offers a tile of candidates to all queries."""
        scale = np.abs(vectors).max() / 127
        whole, near, lost = rounded(vectors, scale)
        place = np.minimum(np.searchsorted(self.ids, ids, sorter=self.order), len(self.ids) - 1)
        twin = self.order[place]  # the query that has a candidate's id, if one does
        for a in range(0, len(self.ids), TILE[0]):
            b = min(a + TILE[0], len(self.ids))
            products = _products(self.whole[a:b], whole)
            own = np.flatnonzero((self.ids[twin] == ids) & (twin >= a) & (twin < b))
            products[twin[own] - a, own] = -np.inf
            unit = self.scale[a:b, 0] * scale
            # A product is off by at most this many units.
            off = (self.near[a:b] * lost.max() + self.lost[a:b] * (near + lost).max()) / unit * (1 + 1e-9)
            least = self.least[a:b] / unit - off
            if len(ids) > self.k and np.isinf(least).any():
                # Until a heap is full, the k-th best product of the tile is a bound.
                best = np.partition(products, -self.k, axis=1)[:, -self.k]
                least = np.maximum(least, best - 2 * off)
            least = np.where(np.isfinite(off), np.floor(least), -np.inf).astype(products.dtype)
            row, column = np.nonzero((products >= least[:, None]) & (products > -np.inf))
            for at in range(0, len(row), PAIRS):
                self._offer(a + row[at:at + PAIRS], ids, vectors, column[at:at + PAIRS])

    def _offer(self, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray, column: np.ndarray) -> None:
        scores = np.einsum("ij,ij->i", self.vectors[row], vectors[column])
        good = scores >= self.least[row]
        row, scores, found = row[good], scores[good], ids[column[good]]
        order = np.lexsort((found, -scores, row))
        row, scores, found = row[order], scores[order], found[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        for q, score, one in zip(row[first].tolist(), scores[first].tolist(), found[first].tolist()):
            heap = self.held[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -one))
            else:
                heapq.heappushpop(heap, (score, -one))
            if len(heap) == self.k:
                self.least[q] = heap[0][0]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Queries are the rows of ``vectors`` for which ``is_query`` holds. ``score`` is the inner product in
    double precision; ties go to the smaller id. Vectors that are null, all zeros or hold null or non-finite numbers take no
    part, nor do rows without an id. Of several rows with a query's id, one is searched for and none is found;
    repeated rows of others each count. Vectors are compared with those of their own length.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")]
    wanted = rows.where(is_query).select(*columns).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = _files(wanted, QUERIES, "queries").select("path", "length").checkpoint()
    candidates = _files(rows.select(*columns), CANDIDATES, "candidates")
    blocks = queries.count()
    # Few queries: their tasks share the candidates. Many: each task reads all, and nothing is left to merge.
    slices = max(1, -(-2 * spark.sparkContext.defaultParallelism // max(1, blocks)))
    place = F.row_number().over(Window.partitionBy("length").orderBy(F.col("rows").desc(), "path")) % slices
    shares = candidates.withColumn("slice", place).groupBy("length", "slice").agg(F.collect_list("path").alias("against"))
    tasks = queries.join(shares, "length").select("path", "against").checkpoint()

    def search(batches):
        for batch in batches:
            for task in batch.to_pylist():
                heaps = Heaps(*_read(task["path"]), k)
                for path in task["against"]:
                    ids, found = _read(path)
                    order = np.argsort(np.abs(found).max(axis=1))  # vectors of like size share a scale
                    for at in range(0, len(ids), TILE[1]):
                        some = order[at:at + TILE[1]]
                        heaps.add(ids[some], found[some])
                for q in range(0, len(heaps.ids), 1024):
                    held = [(int(i), -one, score) for i, heap in zip(heaps.ids[q:q + 1024], heaps.held[q:q + 1024]) for score, one in heap]
                    ids, ones, scores = zip(*held) if held else ((), (), ())
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ones, pa.int64()), pa.array(scores, pa.float64())],
                                                     names=["query_id", "vec_id", "score"])

    n = max(1, tasks.count())
    dealt = tasks.withColumn("task", (F.row_number().over(Window.orderBy("path", "against")) - 1).cast("int"))
    found = dealt.repartitionById(n, F.col("task")).select("path", "against").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
