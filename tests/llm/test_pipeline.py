"""Every stage of the corpus pipeline on a small, made-up corpus with odd rows."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, failures string, _source int, n_words string"


def prose(seed, n=120):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice("aeiou") + "".join(draw.choices("bcdfgklmnprst", k=4)) for _ in range(12)) for _ in range(n // 12))


def corpus():
    shared = prose("shared", 60)
    rows = [(i, prose(i), "web" if i % 3 else "news") for i in range(30)]
    rows += [(100 + i, prose(500 + i) + "\n" + shared, "books") for i in range(3)]              # a passage that recurs
    rows += [(200, shared, "books"), (201, "a few words", "web"), (202, "", "web"), (203, None, None), (204, prose(7).upper(), "web")]
    rows += [(None, prose(900), None), (None, prose(900) + " end", None), (30, prose(3), "web"), (5, prose(5), "web"), (5, prose(5), "web")]
    return [(i, t, "en", s, len(t or ""), "keep", "f", 9, "many") for i, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4)


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert {(r._row, r.failures, r._source, r.n_words) for r in rows} <= {("keep", "f", 9, "many")}
    return rows


def test_good_documents_stay_and_others_go(spark, docs):
    ids = [r.doc_id for r in kept(pipeline.keep_good_documents(spark, docs, ""))]
    assert {201, 202, 203, 204}.isdisjoint(ids) and {*range(31), 100, 101, 102, 200} <= set(ids) and ids.count(5) == 3


def test_recurring_passages_stay_once_and_emptied_documents_go(spark, docs):
    rows = {r.doc_id: r for r in kept(pipeline.drop_repeated_lines(spark, docs.where("doc_id >= 100 or doc_id < 3"), ""))}
    shared = prose("shared", 60)
    assert shared in rows[100].text and all(shared.split("\n")[0] not in rows[i].text for i in (101, 102))
    assert 200 not in rows and rows[0].text == prose(0) and all(r.n_chars == len(r.text) for r in rows.values())


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    good = docs.where("length(text) > 200 and (doc_id < 100 or doc_id is null)")
    ids = [r.doc_id for r in kept(pipeline.keep_one_of_near_copies(spark, good, ""))]
    assert sorted(i for i in ids if i is not None) == list(range(30)) and ids.count(None) == 1


def test_sources_come_near_their_targets(spark, docs):
    rows = kept(pipeline.mix_to_weights(spark, docs.where("doc_id < 30"), ""))
    size = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in ("news", "web")}
    assert abs(2 * size["news"] - size["web"]) <= 240  # weights 1 and 2


def test_stages_take_empty_tables_and_run_writes_all(spark, docs, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and sum(p.length for p in pieces) == sum(len(p.ids) // 4 for p in pieces)
