"""Ranked lexical search: every document scored for every query item by blocked matrix products.

Items are dealt into blocks whose vocabulary is bounded. For a block, each document shrinks to
the counts of the block's terms, and a tile of documents is a dense matrix of term impacts. Its
product with the items' weights gives all scores of the tile at once.

Scores are whole numbers and come out exact, although the products run in float64: an impact is
below 2^20, weights are multiplied 20 bits at a time, and a product sums over ``WIDTH`` terms at most,
so no partial sum reaches 2^53.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z are lower-cased. A
term's weight grows with its rarity, its impact in a document with its count there, damped by the document's length.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.llm.common import stored

WIDTH = 2048        # terms of a tile
HEIGHT = 512        # documents of a tile
LIMB = 20           # bits of a weight multiplied at a time
BLOCK_TERMS = 1 << 16  # terms of a block's items together, but for the last item's
BLOCK_ITEMS = 1 << 10
MERGE_PARTS = 64    # tasks that an item's best documents of all tiles are merged in first

# Separators to spaces, A-Z to a-z; bytes of characters beyond ASCII stay.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_FOLD).split()


def _item_blocks(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Per item with terms: ``item`` (a number of its own), ``item_id``, ``terms``, ``counts``, ``block``."""
    def count(batches):
        for batch in batches:
            found = [Counter(terms(t)) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c) for c in found], pa.list_(pa.binary())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], names=["item", "item_id", "terms", "counts"])

    kind = items.schema[item_id].dataType.simpleString()
    counted = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), F.col(text).alias("text"))
                     .mapInArrow(count, f"item long, item_id {kind}, terms array<binary>, counts array<long>"), "items").where(F.size("terms") > 0)
    # A row of two numbers per item passes this window.
    share = F.greatest(F.size("terms"), F.lit(BLOCK_TERMS // BLOCK_ITEMS))
    before = F.coalesce(F.sum(share).over(Window.orderBy("item").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = counted.select("item", F.floor(before / BLOCK_TERMS).alias("block"))
    return stored(counted.join(blocks, "item"), "blocks")


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document (``doc_id``, ``text``): its number of terms and its counts of those in ``vocabulary``."""
    def count(batches):
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = terms(text)
                known = np.array([i for i in map(vocabulary.get, found) if i is not None], np.int32)
                place, n = np.unique(known, return_counts=True)
                sizes.append(len(found))
                places.append(place)
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])
    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _holders(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms of a block."""
    def add(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])
    held = np.zeros(size, np.int64)
    for term, n in counted.select("terms").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return held


def limbs(weights: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as float64 arrays of ``LIMB`` bits each, lowest first."""
    parts = []
    while weights.any() or not parts:
        parts.append((weights & ((1 << LIMB) - 1)).astype(np.float64))
        weights = weights >> LIMB
    return parts


class Best:
    """The ``k`` best documents of each item so far: highest score first, ties by id, missing ids last."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # item, -score, whether the id is missing, id

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item. Documents that tie with the last one held count too."""
        doc, item = np.nonzero(scores >= self.floor)
        if not len(doc):
            return
        rows = np.concatenate([self.rows, [item, -scores[doc, item], missing[doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - starts
        self.rows = rows[:, rank < self.k]
        last = rows[:, rank == self.k - 1]
        self.floor[last[0]] = -last[1]


def _scored(counted: DataFrame, weights: list[tuple[np.ndarray, np.ndarray, np.ndarray]], items: int, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents per item. ``weights``: per tile of terms, the places (term, item) and weights."""
    def score(batches):
        tiles = []
        for term, item, weight in weights:
            dense = np.zeros((WIDTH, items), np.int64)
            dense[term, item] = weight
            tiles.append(limbs(dense) if len(weights) * items * WIDTH <= 1 << 23 else (term, item, weight))
        best = Best(items, k)
        for batch in batches:
            for at in range(0, len(batch), HEIGHT):
                ids, sizes, places, counts = batch.slice(at, HEIGHT).columns
                size = np.diff(places.offsets.to_numpy())
                row, place, tf = np.repeat(np.arange(len(size)), size), places.flatten().to_numpy(), counts.flatten().to_numpy()
                length = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.to_pylist()], np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 12 * length[row])
                scores = np.zeros((len(size), items), np.int64)
                for t, tile in enumerate(tiles):
                    if isinstance(tile, tuple):  # too many to keep: made anew for each tile of documents
                        dense = np.zeros((WIDTH, items), np.int64)
                        dense[tile[0], tile[1]] = tile[2]
                        tile = limbs(dense)
                    here = place // WIDTH == t
                    impacts = np.zeros((len(size), WIDTH))
                    impacts[row[here], place[here] % WIDTH] = impact[here]
                    for i, part in enumerate(tile):
                        scores += (impacts @ part).astype(np.int64) << (LIMB * i)
                best.add(scores, ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy())
        item, score, missing, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=missing.astype(bool)), pa.array(-score)], names=["place", "doc_id", "score"])
    return counted.where("n > 0").mapInArrow(score, "place long, doc_id long, score long")


def _first(df: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Only scores above 0 count; equal ones go by ascending id, missing ids last. Null and empty
    texts have no terms: such a document is found by no item, such an item finds nothing. Every row is a
    document (or item) of its own, repeated ones too.

    Documents are read once per block of items. What passes the driver is one block's terms.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = _item_blocks(items, item_id, item_text)
    found = []
    for (block,) in blocks.select("block").distinct().orderBy("block").collect():
        rows = blocks.where(F.col("block") == block).select("item", "terms", "counts").collect()
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(bytes(t) for row in rows for t in row.terms))}
        counted = stored(_counted(docs, vocabulary), "counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        held = _holders(counted, len(vocabulary)).tolist()
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held]
        entries = np.array([(vocabulary[bytes(t)], i, n * weight[vocabulary[bytes(t)]])
                            for i, row in enumerate(rows) for t, n in zip(row.terms, row.counts)], np.int64)
        tiles = [entries[entries[:, 0] // WIDTH == t] for t in range(-(-len(vocabulary) // WIDTH))]
        tiles = [(tile[:, 0] % WIDTH, tile[:, 1], tile[:, 2]) for tile in tiles]
        best = _scored(counted, tiles, len(rows), n_docs, n_terms, k)
        numbers = F.lit([row.item for row in rows])
        best = best.select(F.get(numbers, F.col("place").cast("int")).alias("item"), "doc_id", "score")
        found.append(stored(_first(best.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))), ["item", "_part"], k).drop("rank", "_part"), "best"))
    if not found:
        return blocks.select("item_id", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("score"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return _first(every, ["item"], k).join(blocks.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
