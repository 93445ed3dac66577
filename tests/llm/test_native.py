"""Sharding, quality rules, line dedup and fingerprints against plain Python over small texts."""

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from cellgrid.llm import rules, sharding, syncmers, templates
from cellgrid.llm.common import let, numbered, words

DOCS = "doc_id long, text string"


def shards_needed(sizes, capacity):
    shards, used = 1, 0
    for x in sizes:
        if used + x > capacity:
            shards, used = shards + 1, 0
        used += x
    return shards


@pytest.mark.parametrize("sizes,shards", [
    ([5], 4), ([1, 1, 1, 1], 2), ([9, 1, 1, 9, 1], 3), ([100, 1, 1, 1, 1, 1], 3), ([7] * 50, 8)])
def test_capacity_is_the_smallest_that_fits(spark, sizes, shards):
    row = spark.createDataFrame([(sizes,)], "x array<bigint>").select(
        let(F.col("x"), lambda x: sharding.smallest_capacity(x, shards)).alias("c"), "x")
    capacity, cuts = row.select("c", sharding.cut_points(F.col("x"), F.col("c"), shards)).first()
    assert shards_needed(sizes, capacity) <= shards
    assert capacity == max(sizes) or shards_needed(sizes, capacity - 1) > shards
    edges = [0, *cuts, len(sizes)]
    parts = [sum(sizes[a:b]) for a, b in zip(edges, edges[1:])]
    assert len(parts) <= shards and max(parts) <= capacity and min(parts) > 0


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    rows = [(i, i % 7 if i % 3 else 0, 10 + i % 5) for i in range(300)]  # one key holds over a third
    df = spark.createDataFrame(rows, "doc_id long, k long, size long").withColumn("key", F.xxhash64("k"))
    placed = numbered(sharding.shard_by_size(df, "size", "key", 4), ["shard"], ["key", "doc_id"], "slot").collect()
    assert len(placed) == 300 and len({(r.k, r.shard) for r in placed}) == 7
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_size(df.where("false"), "size", "key", 4).count() == 0


def expected_measures(text):
    text = text or ""
    tokens = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text).split(" ") if w]
    windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(tokens), sum(map(len, tokens)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    draw = random.Random(3)
    texts = [None, "", "  ", "a", "a b c", "a b c a b c", "x x x x x", "é b\t# *\n\n#\n#\r", "a b c d a b c\na b c d a b c\n \n"]
    texts += [" ".join(draw.choice("abcd") for _ in range(n)) for n in (10, 60, 300)]
    texts += ["\n".join(draw.choice(["a b", "c", ""]) for _ in range(30)), "w" * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("_words", F.lit(1)).withColumn("n_lines", F.lit("x"))
    got = {r.doc_id: tuple(r[m] for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in rules.rule_ledger(df).collect()}
    assert got == {i: expected_measures(t) for i, t in enumerate(texts)}


def test_policies_and_ablations_read_the_ledger(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    texts = [clean, "short one", clean.upper(), " ".join(["again"] * 80), " ".join(w + "***" for w in clean.split())]
    ledger = rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert [r.doc_id for r in ledger.where(~rules.fails(rules.POLICIES["v2"])).collect()] == [0]
    assert {r.doc_id for r in ledger.where(rules.fails(rules.BASE)).collect()} == {1, 3}
    counts = {r.rule: (r.failed, r.failed_alone) for r in rules.ablations(ledger, rules.POLICIES["v2"]).collect()}
    assert counts["few_words"] == (1, 1) and counts["capitals"] == (1, 1) and counts["symbols"] == (1, 1)


def test_recurring_lines_stay_in_the_first_document_only(spark):
    shared = "Copyright 2020 by the example press and all of its partners"
    other = "Copyright 1999 by the example press and all of its partners"
    named = "Dear reader please note that our friendly office in Paris is closed on every Monday in the month of May"
    rows = [(3, f"one own line with words here\n{shared}\nshort"), (1, f"{other}\nshort"), (2, f"{named}\nanother line that only I have"),
            (4, named.replace("Paris", "Rome")), (5, None), (6, ""), (None, "a line of a row without an id"), (7, shared), (7, shared)]
    df = spark.createDataFrame([(*r, "x") for r in rows], f"{DOCS}, _doc string")
    out = templates.drop_recurring_lines(df)
    assert out.columns == df.columns
    got = sorted(((r.doc_id or 0, r.text) for r in out.collect()), key=repr)
    assert got == sorted([(3, "one own line with words here\nshort"), (1, f"{other}\nshort"), (2, rows[2][1]), (4, ""), (5, None),
                          (6, ""), (0, "a line of a row without an id"), (7, ""), (7, "")], key=repr)
    assert templates.drop_recurring_lines(df.where("false")).count() == 0


def kept_texts(spark, texts):
    out = templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_lines_are_compared_word_by_word(spark):
    line = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(50)]
    edited = ["other" if i in (7, 22, 41) else w for i, w in enumerate(line)]
    unlike = ["other" if i % 4 == 3 else w for i, w in enumerate(line)]
    texts = [" ".join(x) for x in (line, edited, unlike)]
    assert kept_texts(spark, texts + texts[:1]) == [texts[0], "", texts[2], ""]


def test_short_lines_recur_from_three_documents_on(spark):
    texts = ["All rights reserved.\n\nRead more", "one\n\nAll rights reserved.", "Read more\nRead more\n\nPage 3", "All rights reserved.\nPage 4", "Page 5"]
    assert kept_texts(spark, texts) == [texts[0], "one\n", texts[2], "", ""]


def test_a_leaf_holds_several_templates(spark):
    first = "Sign up for our weekly letter with news about gardens and parks"
    second = "Sign up for the free course that {} teaches on every Monday"
    third = "Sign up for a trial of {} and cancel whenever you want"
    texts = [first, first, first, *map(second.format, ("Anna", "Ben", "Carla")), *map(third.format, ("Gold", "Silver")), "Sign up for nothing else than what this one line does say"]
    assert len({len(x.split()) for x in texts}) == 1
    assert kept_texts(spark, texts) == [first, "", "", texts[3], "", "", texts[6], "", texts[8]]


def plain_drops(texts):
    """Which lines of one-line documents go, by the same tree built from dictionaries. Lines have five words or more."""
    signed = lambda h: h - (h >> 63 << 64)
    alike = lambda a, b: sum(x == y for x, y in zip(a, b)) >= 0.8 * len(b)
    docs, keeper = {}, {}
    for doc, text in enumerate(texts):
        docs.setdefault(tuple(text.split()), []).append(doc)
    order = lambda t: (-len(docs[t]), -signed(xxhash.xxh64_intdigest(" ".join(t).encode(), 42)))

    def keep_first(group):
        found = [d for t in group for d in docs[t]]
        for t in group:
            keeper[t] = min(keeper.get(t, len(texts)), min(found))

    def groups(lines):
        templates = {}
        for t in sorted(lines, key=order):
            templates.setdefault(next((x for x in templates if alike(t, x)), t), []).append(t)
        return list(templates.values())

    leaves = {}
    for t in docs:
        leaves.setdefault((len(t), t[:3]), []).append(t)
    for (n, _), lines in leaves.items():
        first, branches = groups(lines)[0], {}
        keep_first(first)
        parts = n - math.ceil(n * 0.8) + 1
        for t in set(lines) - set(first):
            keep_first([t])
            for i in range(parts):
                branches.setdefault((i, t[i * n // parts:(i + 1) * n // parts]), []).append(t)
        for branch in branches.values():
            for group in groups(branch):
                keep_first(group)
    return ["" if d > keeper[tuple(text.split())] else text for d, text in enumerate(texts)]


def test_dropped_lines_match_a_plain_tree(spark):
    draw = random.Random(11)
    texts = [" ".join(["start", "of", draw.choice("ab"), *draw.choices("pqr", k=draw.choice([4, 7, 8]))]) for _ in range(500)]
    assert kept_texts(spark, texts) == plain_drops(texts)


def test_a_very_common_leaf_is_spread(spark):
    draw = random.Random(13)
    texts = ["We are happy " + " ".join(f"{draw.randrange(10**6):06d}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(9)) for _ in range(100_000)]
    texts += [" ".join([*t.split()[:-2], "new", "end"]) for t in texts[:50]]
    got = kept_texts(spark, texts)
    assert got[:100_000] == texts[:100_000] and set(got[100_000:]) == {""}


def test_white_space_does_not_tell_lines_apart(spark):
    tabs, line = "name\tstreet\ttown\tcountry\tphone", "We are open all day"
    assert kept_texts(spark, [tabs, tabs.replace("phone", "fax"), line, f"{line}\r", line.replace(" all", "  all")]) == [tabs, "", line, "", ""]


def test_anchors_do_not_depend_on_their_surroundings(spark):
    draw = random.Random(5)
    passage = [f"w{draw.randrange(10_000)}" for _ in range(60)]
    around = [f"v{draw.randrange(10_000)}" for _ in range(40)]
    texts = [" ".join(passage), " ".join(around + passage + around)]
    alone, inside = [[(a.at, a.hash) for a in r[0]] for r in
                     spark.createDataFrame(list(enumerate(texts)), DOCS).select(syncmers.anchors(F.col("text"))).collect()]
    assert len(alone) > 10 and {(at + 40, h) for at, h in alone} <= set(inside)


def test_likeness_of_fingerprints(spark):
    draw = random.Random(6)
    text = [f"w{draw.randrange(10_000)}" for _ in range(400)]
    half = text[:200] + [f"v{i}" for i in range(200)]
    pairs = [(text, text), (text, half), (text, [f"u{i}" for i in range(400)]), ([], []), ([], text), (["a"], ["a"]), (["a"], ["b"])]
    df = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    near = [r[0] for r in df.orderBy("i").select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[2] == near[4] == near[6] == 0 and 0.15 < near[1] < 0.55


def plain_anchors(text):
    """Places and signed hashes of closed syncmers, and of single words in short texts, one word at a time."""
    def hashed(tokens):
        seed = 42
        for token in tokens:
            seed = xxhash.xxh64_intdigest(token.encode(), seed)
        return seed - (seed >> 63 << 64)
    tokens, k, s = text.split(" ") if text else [], syncmers.K, syncmers.S
    found = []
    for at in range(len(tokens) - k + 1):
        inner = [hashed(tokens[at + i:at + i + s]) for i in range(k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append((at, hashed(tokens[at:at + k])))
    return found + [(at + syncmers.WORD, hashed([t])) for at, t in enumerate(tokens) if len(tokens) < syncmers.SHORT]


def plain_likeness(a, b):
    if not a or not b:
        return float(a == b)
    if (a[-1][0] >= syncmers.WORD) != (b[-1][0] >= syncmers.WORD):
        a, b = ([x for x in side if x[0] < syncmers.WORD] for side in (a, b))
    first = [{h >> 32: at for at, h in reversed(side)} for side in (a, b)]
    shifts = Counter(first[1][h] - first[0][h] for h in first[0].keys() & first[1].keys())
    return sum(n for shift, n in shifts.items() if n > 1 or shift == 0) / max(1, len(first[0].keys() | first[1].keys()))


def test_fingerprints_and_likeness_match_plain_python(spark):
    draw = random.Random(12)
    texts = ["", "a", "a b c d", *(" ".join(draw.choices([f"w{i}" for i in range(200)], k=n)) for n in (5, 12, 31, 32, 33, 80, 400))]
    pairs = [(a, b) for a in texts for b in (a, " ".join(a.split(" ")[:len(a.split(" ")) // 2] + ["new"] * 9), draw.choice(texts))]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, text string, other string").orderBy("i")
    got = syncmers.compare_texts(df, "text", {"other": "b"}).select("fingerprint", "b_fingerprint", "near_b", syncmers.anchors(F.col("text")).alias("anchors")).collect()
    for (a, b), r in zip(pairs, got):
        assert [tuple(x) for x in r.anchors] == plain_anchors(a)
        assert r.near_b == pytest.approx(1.0 if a == b else plain_likeness(plain_anchors(a), plain_anchors(b)))
        assert isinstance(r.fingerprint, str) and (r.fingerprint == r.b_fingerprint) == (a == b)


def test_likeness_does_not_break_where_texts_become_short(spark):
    def mean(before, after):
        texts = [[f"w{n}x{i}" for i in range(before)] for n in range(80)]
        near = likeness_of(spark, [(" ".join(t), " ".join(t[:before // 2] + [f"u{i}" for i in range(after - before // 2)])) for t in texts])
        return sum(near) / len(near)
    assert abs(mean(33, 31) - mean(33, 33)) < 0.05


def likeness_of(spark, pairs):
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string").orderBy("i")
    return [r[0] for r in df.select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))).collect()]


def test_a_short_passage_lines_up_in_long_texts(spark):
    passage = [f"p{i}" for i in range(60)]
    long = lambda name, at: " ".join([f"{name}{i}" for i in range(at)] + passage + [f"{name}{i}" for i in range(at, 5000)])
    shuffled = " ".join(f"p{i * 7 % 60}" for i in range(60))
    near, unlike = likeness_of(spark, [(long("a", 1000), long("b", 3000)), (" ".join(passage), shuffled)])
    assert 0.003 < near < 0.012 and unlike == 0


def test_short_texts_stay_alike_when_half_is_replaced(spark):
    texts = [[f"w{n}x{i}" for i in range(n)] for n in range(4, 40)] + [[f"v{j}x{i}" for i in range(5)] for j in range(40)]
    half = [(" ".join(t), " ".join(t[:len(t) // 2] + [f"u{i}" for i in range(len(t) - len(t) // 2)])) for t in texts]
    other = [(a, b) for (a, _), (b, _) in zip(half, half[1:])]
    assert min(likeness_of(spark, half)) > 0.05 and max(likeness_of(spark, other)) == 0


def test_words_split_at_ascii_white_space_only(spark):
    got = spark.createDataFrame([(1, " a b\x1fc\t\x0bd\r\n"), (2, None)], DOCS).orderBy("doc_id").select(words(F.col("text"))).collect()
    assert [r[0] for r in got] == [["a b\x1fc", "d"], []]
