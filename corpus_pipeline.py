"""From raw documents to packed training sequences, in stages that each read what the last one kept.

``STAGES`` lists them in order. Every function takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which ``run`` writes to the shared folder before the next stage reads it, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.llm import mixture, packing, rules, simhash, templates
from cellgrid.llm.common import read_table, stored, unused, words


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule of the current policy. Null and empty texts have too few words."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")  # so that no measure takes a column's place
    return rules.rule_ledger(whole).where(~rules.fails(rules.POLICIES["v2"])).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; ``n_chars`` follows the text.

    A document that has too few words left goes, as the quality rules would have it.
    """
    cleaned = templates.drop_recurring_lines(docs).where(F.size(words(F.col("text"))) >= rules.MIN_WORDS)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; a single one stays.

    Documents without an id come last in their group. Repeated rows are copies.
    """
    found = simhash.near_duplicates(docs, width=4, distance=4)
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    chosen = found.groupBy("component").agg(F.min(rank).alias("best"))
    row = unused(docs, "_row")
    keyed = docs.withColumn(row, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key")))
    return (keyed.join(chosen.select(F.struct("best.id", "best.key").alias(row)), row, "left_semi")
            .dropDuplicates([row]).select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources' words stand in their target proportions.

    Documents without a source are a source of their own; those without words are left out. Repeated rows count as
    so many documents.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    sized = stored(docs.select("source", F.size(words(F.col("text"))).cast("long").alias("size"), row.alias("_row")), "sizes")
    targets = stored(mixture.weighted_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), mixture.cyclic_weights()), "targets")
    copies = (mixture.document_copies(sized, targets).groupBy("_row", F.struct("source").alias("_source"))
              .agg(F.sum("copies").alias("copies")).where("copies > 0"))
    keys = [unused(docs, name) for name in ("_row", "_source")]
    times = unused(docs, "_copies")
    rows = docs.withColumns({keys[0]: row, keys[1]: F.struct("source")}).dropDuplicates(keys)
    return (rows.join(copies.toDF(*keys, times), keys)
            .withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), times))).select(*docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids. Every row is a document; an empty one is its end id alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
