"""SimHash near-duplicates: whole-text fingerprints linked by Hamming distance.

Fingerprints within ``distance`` bits are found by the general pigeonhole principle. The
64 bits are split into parts, the fewer the more fingerprints there are, bits that tend to agree going into the same
part. Every part gets a threshold; if the thresholds add up to
``distance - parts + 1``, any two fingerprints within ``distance`` agree in at
least one part up to its threshold. The split of that sum that promises the
fewest candidates, counted from all fingerprints' values in each part, is found by dynamic
programming. Every fingerprint then goes to the buckets of its values and of
those within the threshold, and candidates are checked in full.

Only a spanning set of links leaves a bucket, so a large group of near copies
costs as many rows as it has members, not pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import stored
from cellgrid.llm.components import connected

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, width: int) -> int:
    """The fingerprint of a text's ``width``-word shingles, as a signed 64-bit integer.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= width:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        starts = [0, *ends[:len(tokens) - width].tolist()]
        shingles = [joined[a:b] for a, b in zip(starts, (ends[width - 1:] - 1).tolist())]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, width: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every whole text as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")
    return df.withColumn(name, of(F.col(text)))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def agreement(fingerprints: DataFrame) -> np.ndarray:
    """How much oftener than not each two bits agree (or differ): one number for each pair comes back from the cluster."""
    def together(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 16):
                signs = _bits(values[at:at + (1 << 16)]).astype(np.float32) * 2 - 1
                both += signs.T @ signs
                n += len(signs)
        if n:
            i, j = np.divmod(np.arange(BITS * BITS), BITS)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both.ravel())], names=["i", "j", "agree"])

    agree = np.zeros((BITS, BITS))
    for i, j, v in fingerprints.select("fingerprint").mapInArrow(together, "i long, j long, agree double").groupBy("i", "j").agg(F.sum("agree")).collect():
        agree[i, j] = abs(v)
    return agree


def correlated_parts(agree: np.ndarray, parts: int) -> list[list[int]]:
    """The bit numbers of each part; bits that agree (or differ) most often go together."""
    left, found = list(range(BITS)), []
    for p in range(parts):
        size = len(left) // (parts - p)
        part = [max(left, key=lambda b: agree[b, left].sum())]
        while len(part) < size:
            part.append(max((b for b in left if b not in part), key=lambda b: agree[b, part].sum()))
        found.append(sorted(part))
        left = [b for b in left if b not in part]
    return found


def _masks(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with at most ``radius`` bits set (none for a negative radius)."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)], np.int64)


def _values(fingerprints: np.ndarray, part: list[int]) -> np.ndarray:
    return sum(((fingerprints >> b) & 1) << i for i, b in enumerate(part))


def allocate(costs: list[dict[int, float]], total: int) -> list[int]:
    """The thresholds, one per part, that add up to ``total`` at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in options.items():
                key = used + threshold
                if key not in following or cost + more < following[key][0]:
                    following[key] = (cost + more, [*chosen, threshold])
        best = following
    return best[total][1]


def _work(candidates: float, n: float, width: int, radius: int) -> dict[int, float]:
    """The work a part causes for each threshold from -1 (not used) to ``radius``. ``candidates`` share its whole value."""
    options, masks = {-1: 0.0}, 0
    for r in range(radius + 1):
        masks += comb(width, r)
        options[r] = masks * (candidates + 200.0 * n)  # a visit costs about as much as 200 comparisons
    return options


def cheapest_split(fingerprints: DataFrame, distance: int, radius: int = 2) -> tuple[list[list[int]], list[int]]:
    """The parts and their thresholds that ask for the least work: candidates to check and buckets to visit.

    Fewer parts are wider: buckets stay small however many fingerprints there are, but each is looked up in more of them.
    For every number of parts, candidates are estimated from all fingerprints by how many
    pairs share a part's value. Two numbers per part return.
    """
    agree = agreement(fingerprints)
    splits = [correlated_parts(agree, n) for n in range(1, distance + 2) if distance - n + 1 <= n * radius]
    every = [part for split in splits for part in split]

    def count(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for p, part in enumerate(every):
                v, n = np.unique(_values(values, part), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), p)), pa.array(v), pa.array(n)], names=["part", "value", "n"])

    counted = (fingerprints.select("fingerprint").mapInArrow(count, "part long, value long, n long")
               .groupBy("part", "value").agg(F.sum("n").cast("double").alias("n"))
               .groupBy("part").agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).collect())
    costs = [_work(0.0, 0.0, len(part), radius) for part in every]
    for p, pairs, n in counted:
        costs[p] = _work(pairs, n, len(every[p]), radius)
    plans, at = [], 0
    for split in splits:
        own = costs[at:at + len(split)]
        chosen = allocate(own, distance - len(split) + 1)
        plans.append((sum(options[t] for options, t in zip(own, chosen)), len(split), split, chosen))
        at += len(split)
    return min(plans)[2:]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all values of a bucket that chains of links within ``distance`` connect."""
    left = values.astype("<i8").view("<u8")  # of a signed number, numpy would count the bits of its magnitude
    if len(left) <= 512 and np.count_nonzero(np.bitwise_count(left[:, None] ^ left) <= distance) == len(left):
        return []
    links = []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found = left[near]
                links += [(one, x) for x in found]
                reached += list(found)
                left = left[~near]
    return [tuple(pair) for pair in np.array(links, "<u8").view("<i8").reshape(-1, 2).tolist()]


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``distance`` bits, enough to connect every group."""
    split, radii = cheapest_split(fingerprints, distance)

    def probe(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for p, (part, radius) in enumerate(zip(split, radii)):
                masks = _masks(len(part), radius)
                if len(masks):
                    step = max(1, (1 << 19) // len(masks))
                    for at in range(0, len(values), step):
                        some = values[at:at + step]
                        keys = (_values(some, part)[:, None] ^ masks) + (p << 32)
                        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(some, len(masks)))], names=["bucket", "fingerprint"])

    def check(batches):
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(keys, values):
            cuts = np.flatnonzero(np.diff(keys)) + 1
            found = [x for bucket in np.split(values, cuts) if len(bucket) > 1 for x in spanning_links(bucket, distance)]
            for at in range(0, len(found), 100_000):
                a, b = np.array(found[at:at + 100_000], np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            values = np.concatenate([held, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            yield from linked(keys[:last], values[:last])
            held_keys, held = keys[last:], values[last:]
        if len(held):
            yield from linked(held_keys, held)

    probes = fingerprints.select("fingerprint").mapInArrow(probe, "bucket long, fingerprint long")
    return probes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(check, "a long, b long").distinct()


def near_duplicates(df: DataFrame, width: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``df``: ``doc_id``, ``text_key`` (a hash of the text), ``fingerprint``, ``component_id``, ``component``.

    ``component_id`` is the smallest id that chains of links reach, the row's own
    included; ids that are null count only where there is no other. ``component`` tells groups apart
    even if all their ids are null: it is a fingerprint of theirs.
    """
    rows = stored(with_fingerprints(df.select(doc_id, text), width, text)
                  .select(doc_id, F.xxhash64(text).alias("text_key"), "fingerprint"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(doc_id).alias("least")), "distinct")
    roots = connected(near_links(distinct, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id", F.col("root").alias("component"))
    return rows.join(named, "fingerprint").select(doc_id, "text_key", "fingerprint", "component_id", "component")
