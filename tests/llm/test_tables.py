"""Mixing, near duplicates, packing, token files, archives and toxicity over small tables the tests build."""

import gzip
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellgrid.llm import mixture, packing, simhash, tokenfile, toxicity, warc
from cellgrid.llm.common import stored
from cellgrid.llm.components import connected
from cellgrid.llm.tokens import WordEncoder
from cellgrid.session import new_workspace

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t ", "a", "İstanbul ΑΣ. don't I'LL \x1c '\"'s .́a", "日本語 ½ ª µx² y", "<|endoftext|>a <|startoftext|>", "é" * 5000, "x y " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_targets_stop_at_the_cap_and_share_out_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 100), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.weighted_targets(sizes, mixture.cyclic_weights()).collect()}
    # In code-point order with null last the weights are a 1, b 2, c 3, d 1, null 2; b, d and null are capped.
    assert got["b"] == 30 and got["d"] == 0 and got[None] == 300
    assert got["a"] == pytest.approx(1280 / 4) and got["c"] == pytest.approx(1280 * 3 / 4)


def test_taken_words_meet_the_targets(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice([0, 3, 3, 40, 700, 5000])) for i in range(900)] + [(5, "b", 40)] * 3
    docs = stored(spark.createDataFrame(rows, "doc_id long, source string, size long"), "docs")
    targets = mixture.weighted_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), mixture.cyclic_weights())
    first = mixture.document_copies(docs, targets).collect()
    assert len(first) == len(rows) and all(0 <= r.copies <= 3 for r in first)
    taken = defaultdict(int)
    for r in first:
        taken[r.source] += r.copies * r.size
    for r in targets.collect():
        assert taken[r.source] == pytest.approx(r.target, abs=40)
    assert sorted(map(repr, mixture.document_copies(docs, targets).collect())) == sorted(map(repr, first))
    assert mixture.document_copies(docs.where("false"), targets).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {200: 150}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(2)
    texts = list(ODD)
    for _ in range(25):
        body = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 60, 400]))]
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(body)
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(draw.choice([body, copy])))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[-1]), (3, texts[-1]), (None, "nothing like it")]
    prints = np.array([simhash.simhash(t, 4) for _, t in rows])
    assert (prints < 0).any() and (prints > 0).any()
    near = np.array([[((int(a) ^ int(b)) & (1 << 64) - 1).bit_count() <= 4 for b in prints] for a in prints])
    root = list(range(len(rows)))
    for _ in rows:  # label propagation over all pairs
        root = [min(root[j] for j in np.flatnonzero(near[i])) for i in range(len(rows))]
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root[i]] = min(x for x in (least.get(root[i], 1e9), 1e9 if doc is None else doc))
    want = sorted((repr(doc), int(prints[i]), least[root[i]]) for i, (doc, _) in enumerate(rows))
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), 4, 4).collect()
    assert sorted((repr(r.doc_id), r.fingerprint, 1e9 if r.component_id is None else r.component_id) for r in got) == want
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS), 4, 4).count() == 0


def test_large_group_leaves_a_bucket_as_a_tree():
    values = np.array([0] + [1 << i for i in range(60)] + [3 << 40, (1 << 62) + (1 << 61) + 255 * 2**20])
    links = simhash.spanning_links(values, 4)
    assert len(links) == 61 and all((a ^ b).bit_count() <= 4 for a, b in links)


def test_links_hold_across_the_sign_bit():
    values = np.array([5, 5 - (1 << 63), 1 << 40, -1], np.int64)
    assert simhash.spanning_links(values, 4) == [(5, 5 - (1 << 63)), (5, 1 << 40)]


def test_threshold_allocation_is_the_cheapest():
    costs = [{-1: 0, 0: 5, 1: 50}, {-1: 0, 0: 1, 1: 2}, {-1: 0, 0: 9, 1: 90}]
    assert simhash.allocate(costs, 1) == [0, 1, 0] and simhash.allocate(costs, 0) == [0, 1, -1]


def encoded(tokenizer, texts, end):
    from tokenizers import Tokenizer
    return [e.ids + [end] for e in Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_encoder_equals_the_library(tokenizer):
    with open(tokenizer, encoding="utf-8") as f:
        ids, sizes = WordEncoder(f.read()).encode(pa.array([t or "" for t in ODD], pa.large_string()))
    want = encoded(tokenizer, ODD, 1)
    assert sizes.tolist() == [len(w) - 1 for w in want] and ids.tolist() == [i for w in want for i in w[:-1]]


def test_packed_pieces_cover_every_document(spark, tokenizer):
    rows = [(i % 8, t) for i, t in enumerate(ODD * 3)] + [(None, "z")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(1), tokenizer, length=256).collect()
    filled = defaultdict(list)
    for p in pieces:
        filled[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or a power of two
    want = sum(len(i) for i in encoded(tokenizer, [t for _, t in rows], 1))
    assert sum(p.length for p in pieces) == want
    long = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_tokens == 6001)
    assert len({s for s, _ in long}) * 3 >= len(long)
    assert packing.pack_documents(spark.createDataFrame([], DOCS), tokenizer).count() == 0


def test_costs_of_full_sequences_are_close():
    sizes = np.array([random.Random(4).randrange(1, 900) for _ in range(400)])
    cost = defaultdict(float)
    fill = defaultdict(int)
    for _, _, n, sequence, _ in packing.assign(sizes, 2048, 2048.0):
        cost[sequence] += n + n * n / 2048
        fill[sequence] += n
    full = [cost[s] for s in cost if fill[s] == 2048]
    assert max(full) < 1.35 * min(full)


def test_token_files_round_trip(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "first"), (4, "again"), (4, "again"), (99, "end " * 5000)]
    folder = new_workspace(spark, "test")
    manifest = tokenfile.write_token_files(spark.createDataFrame(rows, DOCS), folder, tokenizer, length=8)
    got = tokenfile.read_documents(manifest).orderBy("start").collect()
    want = sorted((repr(i), np.array(ids, "<u4").tobytes()) for (i, _), ids in zip(rows, encoded(tokenizer, [t for _, t in rows], 2)))
    assert sorted((repr(r.doc_id), bytes(r.ids)) for r in got) == want
    assert [r.start for r in got] == [sum(len(x.ids) // 4 for x in got[:k]) for k in range(len(got))]
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)
    reader = pa.ipc.open_file(pa.memory_map(manifest.orderBy("part").first().path))
    batch = reader.get_batch(0)
    assert batch.schema.field("ids").type == pa.list_(pa.uint16(), 8)
    assert batch.column("mask").flatten().to_numpy(zero_copy_only=False).sum() <= 8 * batch.num_rows
    empty = tokenfile.write_token_files(spark.createDataFrame([], DOCS), new_workspace(spark, "test"), tokenizer)
    assert tokenfile.read_documents(empty).count() == 0


def test_archives_store_repeated_payloads_once(spark):
    page, other = "<p>" + "same " * 40, "x" * 99
    rows = [(5, "http://a/ b\r\nc", page), (2, "http://b", page), (9, None, page), (9, None, page), (None, "http://n", page),
            (3, "http://c", other), (4, "http://d", other), (6, "http://e", None), (7, "http://f", "é\r\n\r\nWARC/1.1")]
    records = warc.captures(spark.createDataFrame(rows, "page_id long, url string, html string"))
    manifest = warc.write_archives(records, warc.resolve_revisits(records), new_workspace(spark, "test"))
    got = warc.read_archives(manifest).collect()
    assert sorted((repr(r.page_id), r.record_type, r.refers_to or 0) for r in got) == sorted(
        [("5", "revisit", 2), ("2", "response", 0), ("9", "revisit", 2), ("9", "revisit", 2), ("None", "revisit", 2)]
        + [(str(i), "response", 0) for i in (3, 4, 6, 7)])
    assert {r.page_id: bytes(r.payload) for r in got if r.record_type == "response"} == {
        i: (h or "").encode() for i, _, h in rows if i in (2, 3, 4, 6, 7)}
    assert len({r.payload_digest for r in got if r.payload_bytes == len(page)}) == 1
    with gzip.open(manifest.first().path) as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_repeated_smallest_page_has_one_response(spark):
    records = warc.captures(spark.createDataFrame([(1, "u", "y" * 200)] * 3, "page_id long, url string, html string"))
    assert warc.resolve_revisits(records).count() == 2


def made_up_comments(n, seed):
    """Invented word salad; half of it holds an invented insult."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        text = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnr')}o" for _ in range(draw.choice([5, 40, 200]))]
        if i % 2:
            text[draw.randrange(len(text))] = draw.choice(["zonkhead", "Zonkhead!", "flimwit,"])
        rows.append((" ".join(text), i % 2))
    return rows


def test_toxicity_holds_on_unseen_texts(spark):
    learnt, unseen = made_up_comments(500, 1), made_up_comments(200, 2)
    net = toxicity.train([t for t, _ in learnt], [y for _, y in learnt])
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(unseen)] + [(None, 0, 900), ("", 0, 901)], "text string, y int, i int")
    got = toxicity.with_toxicity(df, net).collect()
    assert np.mean([(r.score >= 0.5) == (r.y == 1) for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_memory_before_training_does_not_grow_with_the_texts():
    draw, peaks = np.random.default_rng(3), []
    for n in (100, 400):
        texts = [" ".join(f"word{i}{i * 7919}" for i in draw.integers(0, 3000, 1000)) for _ in range(n)]
        words, labels = toxicity.Words(pa.array(texts, pa.large_string())), np.arange(n) % 2
        tracemalloc.start()
        toxicity._surprise(words, labels.astype(np.float32))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_a_document_scores_as_its_worst_window():
    net = toxicity.new_network()
    texts = ["a b c " * 100, "d e f " * 100]
    apart = toxicity.text_scores(net, pa.array(texts, pa.large_string()))
    words = toxicity.Words(pa.array(texts, pa.large_string()))
    starts, sizes, text = words.windows()
    assert set(np.concatenate([np.arange(s, s + n) for s, n in zip(starts, sizes)])) == set(range(600))
    logits = toxicity.window_scores(net, words, starts, sizes)
    assert apart[1] == pytest.approx(1 / (1 + np.exp(-logits[text == 1].max())), abs=1e-6)


def test_work_grows_far_slower_than_the_square():
    """By the estimate for evenly spread fingerprints, the work for each of them if there are ``n``."""
    def work(n):
        plans = []
        for parts in range(2, 6):
            width = simhash.BITS // parts
            options = simhash._work(n * n / 2 ** width, n, width, 2)
            plans.append(sum(options[t] for t in simhash.allocate([options] * parts, 5 - parts)) / n)
        return min(plans)
    found = [work(10**k) for k in range(5, 11)]
    assert all(b < 5 * a for a, b in zip(found, found[1:])) and found[-1] < 200 * found[0]


def test_the_cheapest_split_covers_all_bits_and_the_distance(spark):
    draw = np.random.default_rng(1)
    df = spark.createDataFrame([(int(x),) for x in draw.integers(-2**63, 2**63, 500)], "fingerprint long")
    for distance in (1, 2, 4, 6):
        parts, radii = simhash.cheapest_split(df, distance)
        assert sorted(b for part in parts for b in part) == list(range(64)) and sum(radii) == distance - len(parts) + 1
    assert sum(simhash.cheapest_split(df.where("false"), 4)[1]) <= 3


def test_scores_match_a_plain_loop():
    """Each window read word by word in both directions, with numbers instead of arrays of windows."""
    net, text = toxicity.new_network(), " ".join(f"w{i % 37} it's" for i in range(90))
    words = toxicity.Words(pa.array([text], pa.large_string()))
    inputs, sigmoid = words.inputs(net), lambda x: 1 / (1 + np.exp(-x))
    tokens, logits = inputs[words.numbers].astype(float), []
    for start in range(0, 180 - toxicity.WINDOW + toxicity.STRIDE, toxicity.STRIDE):
        window, states = tokens[start:start + toxicity.WINDOW], []
        for way, order in (("f", range(len(window))), ("b", reversed(range(len(window))))):
            h, found = np.zeros(toxicity.UNITS), {}
            for t in order:
                x, u = window[t] @ net[f"x{way}"] + net[f"c{way}"], h @ net[f"h{way}"]
                z, r = np.split(sigmoid(x[:2 * toxicity.UNITS] + u[:2 * toxicity.UNITS]), 2)
                new = np.tanh(x[2 * toxicity.UNITS:] + r * u[2 * toxicity.UNITS:])
                h = z * h + (1 - z) * new
                found[t] = h
            states.append([found[t] for t in range(len(window))])
        both = np.concatenate(states, axis=1)
        weight = np.exp(np.tanh(both @ net["attend"]) @ net["query"])
        logits.append(weight @ both / weight.sum() @ net["out"] + net["bias"][0])
    assert toxicity.text_scores(net, pa.array([text], pa.large_string()))[0] == pytest.approx(sigmoid(max(logits)), abs=1e-5)


def test_few_labels_suffice_for_telling_words():
    learnt, unseen = made_up_comments(150, 1), made_up_comments(200, 2)
    net = toxicity.train([t for t, _ in learnt], [y for _, y in learnt])
    scores = toxicity.text_scores(net, pa.array([t for t, _ in unseen], pa.large_string()))
    assert np.mean([(s >= 0.5) == (y == 1) for s, (_, y) in zip(scores, unseen)]) > 0.9


def test_gradients_match_differences():
    net = toxicity.new_network()
    words = toxicity.Words(pa.array(["a bb ccc d.", "", "z y  x w v u", "q"], pa.large_string()))
    starts, sizes, _ = words.windows()
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        logit = toxicity.window_scores(net, words, starts, sizes).astype(float)
        return float(np.mean(np.logaddexp(0, logit) - labels * logit))
    grads = toxicity._gradients(net, words, starts, sizes, labels, np.ones(3))
    for name in ("out", "query", "attend", "hf", "hb", "xf", "xb", "cf", "cb"):
        at = tuple(n // 2 for n in net[name].shape)
        value = net[name][at]
        ends = []
        for move in (0.01, -0.01):
            net[name][at] = value + move
            ends.append(loss())
        net[name][at] = value
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(float(grads[name][at]), abs=2e-4)
