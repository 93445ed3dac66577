"""Document fingerprints from closed syncmers over words.

A run of ``K`` words is an anchor if, of the ``S``-word runs inside it, the one
with the smallest hash stands first or last. Whether a run is an anchor depends
on its own words alone, so a passage carries the same anchors wherever it
stands, and anchors shared by two texts line their passages up by position.
The fingerprint holds every anchor with its place. Two texts are alike by the share of
anchors that both have and that line up: at the same place, or as far apart as others.

Short texts have few such runs, or none, so their single words are anchors too. Words are
compared with words only: beside a longer text a short one counts by its runs alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import let, words

K, S = 5, 2
SHORT = 32  # texts of fewer words have each word as an anchor too
WORD = 1 << 30  # places of single words count from here


def _hashed(tokens: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(width)])


def anchors(text: Column) -> Column:
    """The anchors of a text in order: ``array<struct<at int, hash bigint>>``, ``at`` counting words.

    In texts of fewer than ``SHORT`` words each word is an anchor too; these follow the runs, with
    places from ``WORD`` on. A null or empty text has none.
    """
    def of(tokens):
        inner = F.transform(F.sequence(F.lit(0), F.size(tokens) - S), lambda i: _hashed(tokens, i, S))
        last = K - S

        def closed(h):
            edge = lambda i: F.least(F.get(h, i), F.get(h, i + last)) <= F.least(*[F.get(h, i + j) for j in range(1, last)])
            return F.filter(F.sequence(F.lit(0), F.size(tokens) - K), edge)

        long = F.transform(let(inner, closed), lambda i: F.struct(i.alias("at"), _hashed(tokens, i, K).alias("hash")))
        short = F.transform(tokens, lambda w, i: F.struct((i + WORD).alias("at"), F.xxhash64(w).alias("hash")))
        return F.when(F.size(tokens) >= SHORT, long).when(F.size(tokens) >= K, F.concat(long, short)).otherwise(short)
    return let(words(text), of)


def fingerprint(text: Column) -> Column:
    """All anchors as ``array<bigint>``: half of the hash in the upper 32 bits, the place in the lower.

    Texts with the same words in the same order have equal fingerprints.
    """
    return F.transform(anchors(text), lambda a: a["hash"].bitwiseAND(F.lit(-1 << 32)).bitwiseOR(a["at"].cast("long")))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors of two fingerprinted texts that line up (0 to 1); two empty ones are alike."""
    single = lambda v: v.bitwiseAND(F.lit(WORD)) != 0
    has_words = lambda x: F.coalesce(single(F.get(x, F.size(x) - 1)), F.lit(False))
    runs = lambda x, other: F.when(has_words(x) & ~has_words(other), F.filter(x, lambda v: ~single(v))).otherwise(x)

    def side(x, which, sign):
        return F.transform(x, lambda v: F.struct(F.shiftright(v, 32).alias("hash"), F.lit(which).alias("side"),
                                                 (sign * v.bitwiseAND(F.lit((1 << 32) - 1))).alias("at")))

    def share(both):
        # Sorted, the first place of a hash in one text stands beside its first place in the other.
        after = lambda i: F.get(both, i + 1)
        distinct = F.size(F.filter(both, lambda x, i: ~x["hash"].eqNullSafe(after(i)["hash"])))
        shifts = F.transform(both, lambda x, i: F.when(
            (x["hash"] == after(i)["hash"]) & (x["side"] < after(i)["side"]), x["at"] + after(i)["at"]))
        lined = let(F.sort_array(F.filter(shifts, lambda x: x.isNotNull())), lambda all_: F.size(F.filter(
            all_, lambda x, i: (x == 0) | x.eqNullSafe(F.get(all_, i - 1)) | x.eqNullSafe(F.get(all_, i + 1)))))
        return lined / F.greatest(distinct, F.lit(1))
    shared = let(F.sort_array(F.concat(side(runs(a, b), 0, -1), side(runs(b, a), 1, 1))), share)
    return F.when(a == b, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(shared)


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Adds ``fingerprint`` of column ``text`` and, for each other text column, ``<name>_fingerprint`` and ``near_<name>``.

    ``others`` maps columns to names. Fingerprints come as text, equal for texts with the same words in the same order; null
    and empty texts have an empty one. ``near_<name>`` is the ``likeness`` to ``text``. Columns of these names are replaced.
    """
    names = {"fingerprint": text, **{f"{name}_fingerprint": column for column, name in others.items()}}
    found = df.withColumns({name: fingerprint(F.col(column)) for name, column in names.items()})
    near = {f"near_{name}": likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint")) for name in others.values()}
    return found.withColumns(near).withColumns({name: F.array_join(F.col(name).cast("array<string>"), " ") for name in names})
