"""Ranked search, nearest neighbours and the conversation trie against brute force over small, made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgrid.llm import neighbours, prefixes, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_ranks(docs, items, k):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n_docs, n_terms = len(found), sum(sum(c.values()) for _, c in found)
    held = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        wanted, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc, counts in found:
            m = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t, n in wanted.items() if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranks_match_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß", "naïve", "X", "x9"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 40))).replace("w1", "W1-")) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "--- !"), (5, "w1 w1"), (5, "w1 w1"), (None, "w1 w1"), (303, "w2 " * 50_000)]
    items = [(0, "w1 w2 w2 É x"), (1, None), (2, "unheard of"), (3, "w3 " * 60_000 + "w4"), (4, "W1"), (None, "w5-x9"), (4, "W1")]
    found = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("kept out")).repartition(5),
        spark.createDataFrame(items, "item_id long, text string"))
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected_ranks(docs, items, 20), key=key)


def test_items_in_several_blocks_and_tiles_rank_the_same(spark, monkeypatch):
    draw = random.Random(6)
    docs = [(i, " ".join(str(draw.randint(0, 400)) for _ in range(30))) for i in range(200)]
    items = [(i, " ".join(str(draw.randint(0, 400)) for _ in range(50))) for i in range(9)]
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 160)
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 10)
    found = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == expected_ranks(docs, items, 7)


def test_searches_over_nothing_find_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items).count() == ranking.rank_documents(docs, items.where("false")).count() == 0
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.lit(True)).count() == neighbours.nearest(vectors.where("false"), F.lit(True)).count() == 0
    turns = spark.createDataFrame([(1, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    assert prefixes.conversation_trie(turns.where("false")).count() == 0


def test_weights_come_apart_into_limbs():
    weights = np.array([[0, 5], [1 << 41, (1 << 45) - 3]])
    parts = ranking.limbs(weights)
    assert (sum(p.astype(np.int64) << (ranking.LIMB * i) for i, p in enumerate(parts)) == weights).all()
    assert max(p.max() for p in parts) < 1 << ranking.LIMB and (1 << 2 * ranking.LIMB) * ranking.WIDTH <= 1 << 53


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    vectors[500:1500] = vectors[500] + draw.normal(size=(1000, 24)).astype(np.float32) * 1e-6  # a crowd of near copies
    vectors[1500:1600] = vectors[1500]                                                         # and one of equal vectors
    vectors[1600:1700] *= 1e6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, []), (4040, [0.0] * 24), (4060, [float("nan")] * 24), (4080, [None] + [1.0] * 23), (None, [1.0] * 24), (7, rows[7][1]), (4001, [1.0, 2.0]), (4100, [3.0, 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("kept out")).repartition(4)
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.pmod("vec_id", F.lit(20)) == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    ids, exact = np.array([*range(3000), 7]), np.concatenate([vectors, vectors[7:8]]).astype(np.float64)
    assert set(found) == {*range(0, 3000, 20), 4100} and found.pop(4100) == [(1, 4001, 5.0)]
    for query, got in found.items():
        scores = np.einsum("j,ij->i", exact[query], exact)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert [rank for rank, *_ in got] == list(range(1, 11))
        assert np.allclose([s for *_, s in got], scores[best], rtol=1e-12)
        assert query in range(500, 1500) or [i for _, i, _ in got] == ids[best].tolist()


def expected_trie(conversations):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                below[turns[:d - 1]].add(turns[:d])
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()]


@pytest.mark.parametrize("shard_turns,members", [(1, 3), (40, 1 << 16), (100_000, 7)])
def test_trie_matches_brute_force(spark, monkeypatch, shard_turns, members):
    monkeypatch.setattr(prefixes, "MEMBERS", members)
    draw, conversations = random.Random(8), {}
    for conv in range(400):
        length = draw.choice([0, 1, 2, 2, 3, 5])
        conversations[conv] = tuple((draw.choice(["user", ""]), " ".join(["hi"] * draw.randint(0, 2))) for _ in range(length))
    conversations[400] = tuple(("user", f"t{i}") for i in range(3000))
    conversations[401] = conversations[400][:2000] + (("user", "other end"),)
    rows = [(conv, at or None, role or None, text or None) for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("kept out")).repartition(6)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    key = lambda r: tuple((x is None, x) for x in r)
    found = prefixes.conversation_trie(turns, every, shard_turns=shard_turns).collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected_trie(conversations), key=key)
