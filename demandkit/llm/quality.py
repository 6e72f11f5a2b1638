"""Text quality rules with a ledger of failures.

Each rule is evaluated once per text. The ledger stores the measurements and
one bit per failed rule, so policies (named sets of enforced rules) and
ablations (what a policy would keep without one of its rules) are bitwise
operations on the ledger and never read the texts again.

Only built-in expressions are used. Whole texts are measured inside their own
row, so a long text costs time in proportion to its length and no text is
shuffled.

Defined cases: a null or empty text has no words and fails ``few_words``.
Repeated rows are measured alike. Columns of the input named like a ledger
column are replaced, others pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_repeat_words"]

#: Failure conditions in the order of their bits. The order is part of stored
#: ledgers: append rules, never reorder them.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_words > 0 and n_symbols > n_words",
    "shouting": "n_words > 0 and n_marks > n_words",
    "long_words": "word_chars > 30 * n_words",
}

#: The rules that each policy version enforces.
POLICIES = {
    "v1": ["few_words", "repeated_passages"],
    "v2": ["few_words", "repeated_passages", "many_symbols", "shouting", "long_words"],
}


def _covered_words(grams: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""

    def repeated_positions(ranked: Column) -> Column:
        last = F.size(ranked) - 1
        return F.array_sort(
            F.transform(
                F.filter(
                    F.transform(
                        ranked,
                        lambda x, i: F.when(
                            ((i > 0) & (ranked[F.greatest(i - 1, F.lit(0))]["gram"] == x["gram"]))
                            | ((i < last) & (ranked[F.least(i + 1, last)]["gram"] == x["gram"])),
                            x["at"],
                        ),
                    ),
                    lambda at: at.isNotNull(),
                ),
                lambda at: at,
            )
        )

    def covered(at: Column) -> Column:
        last = F.size(at) - 1
        gaps = F.transform(at, lambda x, i: F.when(i < last, F.least(at[F.least(i + 1, last)] - x, F.lit(WINDOW))).otherwise(WINDOW))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    ranked = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    return let(ranked, lambda r: let(repeated_positions(r), covered))


def _repeat_words(words: Column) -> Column:
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))
    some = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(_covered_words(g)))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements of every text as long columns.

    ``n_words`` and ``word_chars`` count words and their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_marks`` exclamation marks,
    ``n_dup_lines`` lines equal to an earlier line that has a word, and
    ``n_repeat_words`` the words inside five-word windows found twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_words = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measured = df.drop("by_words").withColumns(
        {
            "by_words": by_words,
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_marks": F.regexp_count(text, F.lit("!")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    return measured.withColumns({c: F.col(f"by_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("by_words")


def rule_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def quality_ledger(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    return measure(df, text_col).withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failed: Column | str = "failed_rules") -> Column:
    """True where no rule of the policy version failed."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts failing it, and texts it alone removes.

    Texts are first counted per distinct bit pattern (at most two to the
    number of rules), so the texts of a large ledger are never regrouped.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_removed_alone"),
    )
