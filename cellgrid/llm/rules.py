"""Quality rules: every rule evaluated once into a ledger of failure bits.

``rule_ledger`` adds the measurements and one integer whose bit *i* says that
rule *i* failed. Policies are sets of rules kept by version: applying one is a
bitwise AND, so changing a policy, or asking what a rule alone removes,
needs the ledger and not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import SPACES, let, unused, words

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_bangs")

# Rule i owns bit i for good: new rules go to the end, and no rule changes its meaning.
RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "exclamation": "5 * n_bangs > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_windows")
POLICIES = {"v1": BASE, "v2": tuple(RULES)}


def _removed(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    ``tokens`` must be a plain column or a lambda variable. Windows are hashed
    and sorted, so equal ones become neighbours.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))

    def covered(h):
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        found = let(ordered, lambda s: F.filter(
            s, lambda x, j: x["h"].eqNullSafe(F.get(s, j + 1)["h"]) | x["h"].eqNullSafe(F.get(s, j - 1)["h"])))
        places = F.sort_array(F.transform(found, lambda x: x["at"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, zero, lambda a, at: F.struct(
            (at + width).alias("end"), (a["n"] + at + width - F.greatest(a["end"], at)).alias("n")), lambda a: a["n"])

    repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) > width, repeats).otherwise(0)


def rule_ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements (longs) and ``failures``, the bits of the failed rules.

    A null text counts as empty: no words, which fails ``few_words``. Columns
    of these names that ``df`` already has are replaced. Rows are judged one
    by one, so repeated rows get equal results.
    """
    names, in_words, in_lines = [*MEASURES, "failures"], unused(df, "_words"), unused(df, "_lines")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.char_length(F.translate(x, SPACES, "")) > 0)
    measured = let(words(F.col(text)), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    per_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = {
        "n_words": F.col(in_words)["n_words"], "n_repeat_words": F.col(in_words)["n_repeat_words"],
        "n_lines": F.col(in_lines)["n_lines"], "n_dup_lines": F.col(in_lines)["n_dup_lines"],
        "word_chars": F.char_length(F.translate(body, SPACES, "")),
        "n_symbols": _removed(body, SYMBOLS),
        "n_capitals": F.char_length(F.regexp_replace(body, r"\P{Lu}+", "")),
        "n_bangs": _removed(body, "!"),
    }
    kept = [c for c in df.columns if c not in names]
    measures = (df.select(*kept, measured.alias(in_words), per_line.alias(in_lines))
                .select(*kept, *[found[m].cast("long").alias(m) for m in MEASURES]))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measures.withColumn("failures", failures.cast("long"))


def policy_mask(rules: tuple[str, ...] | list[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def fails(rules: tuple[str, ...] | list[str]) -> Column:
    """Whether a ledger row fails any of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) != 0


def ablations(ledger: DataFrame, rules: tuple[str, ...] | list[str]) -> DataFrame:
    """Per rule of a policy: rows it fails, and rows that only it fails.

    Rows are first counted by their bits, so at most ``2 ** rules`` counts are
    looked at per rule.
    """
    mask = policy_mask(rules)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("rows"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).cast("long").alias("bit")) for r in rules]))
    rule = patterns.select("bits", "rows", each.alias("r")).select("bits", "rows", "r.rule", "r.bit")
    return rule.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("rows")).otherwise(0)).alias("failed_alone"))
