"""Line dedup with a template tree: lines that recur across documents up to their variable fields.

A line's words walk a tree of fixed depth: first the word count, then the
leading words. Fields that hold digits (dates, ids, addresses, amounts) count
as one wildcard. The most frequent line of a leaf is the template of its first
log group. A line belongs to the group if at least ``SIMILARITY`` of its
words equal the template's at the same place; where they differ, the template
has a variable field.

Lines outside the first group go one level deeper. Two lines that agree in enough places are equal
in one stretch of words at least, if each is cut into one stretch more than places may differ. So
a leaf branches by stretches, a line standing in the branch of each of its own, and every branch has groups
of its own: its most frequent line is the template of the first, the most frequent one outside it that of the next.
However common a leaf is, its lines thus spread over many small branches, and no group is lost.

A group found in two or more documents is recurring. Lines of few words also repeat by chance, so theirs
must be equal and found in more documents; in so few words a single different one is already too many. The document with the
smallest id keeps its lines, all others lose theirs, so nothing the corpus
says is lost with its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import SPACES, let, stored, unused, words

DEPTH = 3  # leading words that lead to a leaf
SIMILARITY = 0.8
SIEVE_BITS = 1 << 26  # 8 MB at every input size


def _masked(line: Column) -> Column:
    """The words of a line with single spaces between them and ``<*>`` for each that holds a digit."""
    return let(F.array_join(words(line), " "), lambda x: F.when(
        x.rlike("[0-9]"), F.regexp_replace(x, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>")).otherwise(x))


def _alike(line: Column, template: Column) -> Column:
    """Whether two lines, given as arrays of equally many words, agree in enough places."""
    return F.size(F.filter(F.zip_with(line, template, lambda x, y: x == y), lambda same: same)) >= SIMILARITY * F.size(template)


def _grouped(lines: Column) -> Column:
    """The lines of a branch, structs that start with ``n``, each with the ``exact`` of its template as ``group``."""
    def place(done, x):
        template = F.get(F.filter(done["templates"], lambda t: _alike(x["words"], t["words"])), F.lit(0))
        return let(template["exact"], lambda found: F.struct(
            F.when(found.isNull(), F.concat(done["templates"], F.array(x))).otherwise(done["templates"]).alias("templates"),
            F.concat(done["groups"], F.array(F.coalesce(found, x["exact"]))).alias("groups")))

    def of(ordered):
        start = F.struct(F.slice(ordered, 1, 0).alias("templates"), F.array().cast("array<bigint>").alias("groups"))
        groups = F.aggregate(ordered, start, place, lambda done: done["groups"])
        return F.zip_with(ordered, groups, lambda x, group: F.struct(
            x["exact"].alias("exact"), x["first"].alias("first"), x["last"].alias("last"), group.alias("group")))
    split = lambda x: F.struct(x["exact"].alias("exact"), x["first"].alias("first"), x["last"].alias("last"), F.split(x["line"], " ").alias("words"))
    return let(F.transform(F.sort_array(lines, asc=False), split), of)


def _stretches(line: Column) -> Column:
    """A hash of each stretch of a line, given as words: one stretch more than words may differ."""
    def of(tokens: Column) -> Column:
        size = F.size(tokens)
        n = size - F.ceil(size * F.lit(SIMILARITY)).cast("int") + 1
        edge = lambda i: F.floor(i * size / n).cast("int")
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(i, F.slice(tokens, edge(i) + 1, edge(i + 1) - edge(i))))
    return let(line, of)


def _branched(rest: DataFrame) -> DataFrame:
    """Groups of the distinct lines ``rest`` (``leaf``, ``exact``, ``first``, ``last``, ``n``, ``line``) that more than one document has."""
    at = rest.select("leaf", "exact", "first", "last", F.explode(_stretches(F.split("line", " "))).alias("branch"))
    # Most stretches occur once. Only lines that share one are compared, so few texts are shuffled.
    shared = at.groupBy("leaf", "branch").agg(F.min("exact").alias("a"), F.max("exact").alias("b"), F.min("first").alias("c"), F.max("last").alias("d"))
    shared = shared.where("a < b and c < d").select("leaf", "branch")
    members = stored(at.select("leaf", "branch", "exact").join(shared, ["leaf", "branch"], "left_semi"), "branches")
    branches = members.join(rest, ["leaf", "exact"]).groupBy("leaf", "branch").agg(
        F.collect_list(F.struct("n", "exact", "first", "last", "line")).alias("lines"))
    found = branches.select("leaf", "branch", F.explode(_grouped(F.col("lines"))).alias("_l"))
    return found.select("leaf", "_l.exact", "_l.first", "_l.last", F.xxhash64("branch", "_l.group").alias("group"))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line with words: document, place, leaf and masked text, which is null for short lines."""
    line = docs.select("_doc", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
    filled = line.where(F.btrim("_line", F.lit(SPACES)) != "")
    parsed = let(F.struct(_masked(F.col("_line")).alias("line")), lambda x: let(F.split(x["line"], " "), lambda w: F.struct(
        F.xxhash64(F.size(w), F.slice(w, 1, DEPTH)).alias("leaf"), F.xxhash64(x["line"]).alias("exact"), F.when(F.size(w) >= min_words, x["line"]).alias("line"))))
    return filled.select("_doc", "_at", parsed.alias("_p")).select("_doc", "_at", "_p.*")


def _sieved(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lines`` without most of those whose leaf is not in ``leaves``, so that few texts are shuffled for nothing."""
    bit = F.pmod("leaf", F.lit(SIEVE_BITS)) + 1
    placed = leaves.select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_bit")).repartition("_bucket")
    bits = placed.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (lines.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*lines.columns))


def recurring_lines(docs: DataFrame, min_words: int, short_docs: int) -> DataFrame:
    """``_doc`` and ``_drop`` (places of lines to drop) of each document with such lines.

    ``docs`` has the documents' ``_text`` and a sortable ``_doc`` that tells them apart.
    """
    everything = stored(_lines(docs, min_words), "lines")
    # Most leaves hold lines of one document only and end here. Stored, the others can be joined
    # with a very common leaf split over tasks.
    of = F.xxhash64("_doc")
    shared = everything.groupBy("leaf").agg(F.min(of).alias("a"), F.max(of).alias("b")).where("a < b")
    shared = stored(shared.select("leaf"), "leaves")
    lines = stored(_sieved(everything, shared).join(shared, "leaf", "left_semi"), "lines")
    # Equal lines are counted first, so a line that a third of all documents hold is one row here.
    exact = lines.where("line is not null").groupBy("leaf", "exact").agg(
        F.count("*").alias("n"), F.min("_doc").alias("first"), F.max("_doc").alias("last"), F.min("line").alias("line"))
    leaf = (exact.groupBy("leaf").agg(
        F.max(F.struct("n", "exact", "line")).alias("top"), F.min("first").alias("a"), F.max("last").alias("b"))
        .where("a < b").select("leaf", "top"))
    # The first template takes most lines of a common leaf. As the templates are stored, a common leaf's lines are joined by several tasks.
    leaf = stored(leaf, "templates")
    alike = _alike(F.split("line", " "), F.split("top.line", " "))
    compared = stored(exact.join(leaf, "leaf").select(
        "leaf", "exact", "first", "last", F.when(alike, F.col("top.exact")).alias("group"), "n", "line"), "compared")
    rest = _branched(compared.where("group is null").drop("group"))
    # A line alone in its group may still recur as it is.
    alone = compared.where("group is null and first < last").select("leaf", "exact", "first", "last", F.col("exact").alias("group"))
    grouped = stored(compared.where("group is not null").drop("n", "line").unionByName(rest).unionByName(alone), "groups")
    recurring = (grouped.groupBy("leaf", "group").agg(F.min("first").alias("keeper"), F.max("last").alias("last"))
                 .where("keeper < last").drop("last"))
    short = (lines.where("line is null").groupBy("leaf", "exact").agg(F.count_distinct("_doc").alias("docs"), F.min("_doc").alias("keeper"))
             .where(F.col("docs") >= short_docs).drop("docs"))
    long = grouped.join(recurring, ["leaf", "group"]).groupBy("leaf", "exact").agg(F.min("keeper").alias("keeper"))
    drops = long.union(short)
    return (lines.join(drops, ["leaf", "exact"]).where("_doc > keeper")
            .groupBy("_doc").agg(F.collect_list("_at").alias("_drop")))


def drop_recurring_lines(df: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 5, short_docs: int = 3) -> DataFrame:
    """``df`` with recurring lines cut from ``text``; every row and other column stays.

    Lines of ``min_words`` words recur from two documents on, up to their variable fields. Shorter ones
    must be equal but for fields with digits, and stand in ``short_docs`` documents.
    A document may end up empty if all its lines recur. Null texts stay null.
    Repeated rows (equal id and text) count as one document and keep equal
    results; rows with a null id come before all others.
    """
    key, drop = unused(df, "_doc"), unused(df, "_drop")
    # A null id sorts first inside the struct, and join keys of structs match nulls.
    docs = df.withColumn(key, F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")))
    drops = recurring_lines(docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")), min_words, short_docs).toDF(key, drop)
    kept = F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains(drop, i))
    cleaned = F.when(F.col(drop).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return docs.join(drops, key, "left").withColumn(text, cleaned).select(*df.columns)
