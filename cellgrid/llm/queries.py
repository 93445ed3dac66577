"""The operators applied to a folder of tables (``documents``, ``pages``, ``labels``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.llm import mixture, neighbours, packing, ranking, rules, sharding, simhash, templates, tokenfile, toxicity, warc
from cellgrid.llm.common import numbered, read_table, stored, words
from cellgrid.session import new_workspace


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together, numbered within each shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "sizes")
    placed = stored(sharding.shard_by_size(sizes, "size", "text_key", shards=40), "shards")
    return numbered(placed, ["shard"], ["text_key", "doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the measurements, the failed rules, and whether the current policy keeps it."""
    ledger = rules.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.fails(rules.BASE).alias("base_failed"), (~rules.fails(rules.POLICIES["v2"])).alias("kept"), "failures")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens: a row per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids written as Arrow files in order of id, then read back: a row per document."""
    manifest = tokenfile.write_token_files(
        read_table(spark, data_dir, "documents"), new_workspace(spark, "tokens"), _tokenizer())
    return tokenfile.read_documents(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words a mix by source weights 1, 2, 3 (repeating) takes of each."""
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("text_key")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(mixture.weighted_targets(sources, mixture.cyclic_weights()), "targets")
    mixed = mixture.document_copies(docs, targets).withColumnRenamed("source", "_source")
    return mixed.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their SimHash fingerprint and the smallest id they are linked to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives with repeated payloads stored once, then read back."""
    records = warc.captures(read_table(spark, data_dir, "pages"))
    manifest = warc.write_archives(records, warc.resolve_revisits(records), new_workspace(spark, "warc"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored for toxicity by a network fitted to two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where its passages come from."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0)
