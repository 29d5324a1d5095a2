"""Quality filtering backed by a ledger table of per-document metrics and a bitmask of failed rules.

Metrics are computed once, and policies are masks over the failure bits, so changing a policy or running a
rule ablation reads only the ledger. Uses only built-in Spark SQL functions and never shuffles text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.texts import WORD_PATTERN
from playtrail.sources.scratch import materialize


class QualityRule(NamedTuple):
    """A named SQL predicate over the metrics that is true when a document fails the rule."""

    name: str
    fails_if: str


# A rule's bit position is its index here. Append new rules at the end to stay compatible with stored ledgers.
RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("symbol_heavy", "100 * n_symbols > 25 * n_words"),
    QualityRule(
        "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule("mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule("few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule("shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule("some_repetition", "100 * n_repeat_words > 20 * n_words"),
    QualityRule("some_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule("some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned filter that drops documents failing any ``fatal`` rule or more than ``tolerated`` ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column, rules: Sequence[QualityRule] = RULES) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        fatal_bits, warning_bits = (
            failures.bitwiseAND(build_rule_mask(names, rules))
            for names in (self.fatal, self.warnings)
        )
        return (fatal_bits == 0) & (F.bit_count(warning_bits) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "odd_word_length",
        "mostly_repeated_lines",
        "few_letters",
        "shouting",
    ),
    warnings=("some_repetition", "some_symbols", "some_repeated_lines"),
    tolerated=2,
)
STRICT_POLICY = QualityPolicy(3, (*STANDARD_POLICY.fatal, *STANDARD_POLICY.warnings))


def build_rule_mask(
    rule_names: Sequence[str], rules: Sequence[QualityRule] = RULES
) -> int:
    """Return the bitmask of the named rules."""
    bit_by_name = {rule.name: 1 << index for index, rule in enumerate(rules)}
    return sum(bit_by_name[name] for name in set(rule_names))


def build_ledger(docs_df: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Materialize and return a table of each row's ``doc_id``, metrics and ``failures`` bitmask.

    See ``measure`` for the metric columns and edge cases.
    """
    return materialize(measure(docs_df).withColumn("failures", _failure_mask(rules)))


def filter_documents(
    docs_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass a policy, preserving all input columns regardless of their names.

    Each row is carried as a struct alongside its metrics to avoid a join. Null and empty texts fail ``too_short``.
    """
    metrics_df = measure(docs_df.select(F.struct("*").alias("row"), "text"), key="row")
    ledger_df = _with_columns_evaluated_once(metrics_df, failures=_failure_mask(rules))
    return apply_policy(ledger_df, policy, rules).filter("kept").select("row.*")


def measure(docs_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the ``key`` column and the following quality metrics for every row.

    ``n_words`` and their total length ``word_chars``; ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` and
    ``n_capitals``; ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).

    All metrics are 0 for null or empty text. Rows are processed independently of their ids, so duplicate
    rows get identical results. Other columns are ignored, empty input yields no rows, and long texts are
    never truncated.
    """
    texts_df = docs_df.select(
        key, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    non_lowercase_chars = F.regexp_replace("text", r"\p{Ll}+", "")
    tokenized_df = _with_columns_evaluated_once(
        texts_df, words=words, lines=lines, rest=non_lowercase_chars
    )
    trigrams_sql = "arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)), sequence(0, size(words)))"
    typed_trigrams_sql = f"cast({trigrams_sql} AS array<struct<first: string, second: string, third: string, place: int>>)"
    tokenized_df = _with_columns_evaluated_once(
        tokenized_df,
        triples=F.expr(
            f"sort_array(slice({typed_trigrams_sql}, 1, greatest(size(words) - 2, 0)))"
        ),
    )
    # Duplicate trigrams are adjacent after sorting.
    repeated_positions_sql = """
        array_compact(zip_with(triples, slice(triples, 2, size(triples)), (this, next) ->
            if(this.third = next.third AND this.second = next.second AND this.first = next.first,
               array(this.place, this.place + 1, this.place + 2, next.place, next.place + 1, next.place + 2),
               NULL)))
    """
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "length(regexp_replace(rest, '[^#*$%&|<>]+', ''))",
        "n_letters": r"length(text) - length(regexp_replace(rest, r'[\p{L}\p{M}]+', ''))",
        "n_capitals": r"length(regexp_replace(rest, r'\P{Lu}+', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten({repeated_positions_sql})))",
    }
    return tokenized_df.select(
        key,
        *(F.expr(expr).cast("long").alias(name) for name, expr in metric_exprs.items()),
    )


def apply_policy(
    ledger_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``policy_version`` column and the ``kept`` flag to a ledger."""
    return ledger_df.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(F.col("failures"), rules),
        }
    )


def compute_ablations(
    ledger_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy. An empty ledger yields no rows.

    ``n_failing`` counts the rows that fail the rule, and ``always_with`` is the bitmask of other rules they all fail.
    Without the rule, the policy would keep ``n_rescued`` more rows, totalling ``rescued_words`` words.
    """
    rule_names = F.lit([rule.name for rule in rules])
    exploded_df = _count_failure_patterns(ledger_df).select(
        "*", F.posexplode(rule_names).alias("place", "rule")
    )
    failures = F.col("failures")
    other_failures = F.expr("failures & ~shiftleft(1L, place)")
    fails_rule = failures != other_failures
    kept_only_if_ablated = policy.keeps(other_failures, rules) & ~policy.keeps(
        failures, rules
    )
    return exploded_df.groupBy("rule").agg(
        F.sum(F.when(fails_rule, F.col("rows")).otherwise(0)).alias("n_failing"),
        F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        F.sum(F.when(kept_only_if_ablated, F.col("rows")).otherwise(0)).alias(
            "n_rescued"
        ),
        F.sum(F.when(kept_only_if_ablated, F.col("words")).otherwise(0)).alias(
            "rescued_words"
        ),
    )


def compare_policies(
    ledger_df: DataFrame,
    old_policy: QualityPolicy,
    new_policy: QualityPolicy,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Summarize the impact of a policy change. An empty ledger yields no rows.

    Returns one row per observed combination of ``was_kept`` and ``is_kept``, with ``n_rows``, ``n_words`` and
    ``failed_rules``, the names of the rules that any row in the group fails.
    """
    was_kept, is_kept = (
        policy.keeps(F.col("failures"), rules) for policy in (old_policy, new_policy)
    )
    by_outcome = _count_failure_patterns(ledger_df).groupBy(
        was_kept.alias("was_kept"), is_kept.alias("is_kept")
    )
    totals_df = by_outcome.agg(
        F.sum("rows").alias("n_rows"),
        F.sum("words").alias("n_words"),
        F.bit_or("failures").alias("failures"),
    )
    failed_rules = F.filter(
        F.lit([rule.name for rule in rules]),
        lambda _, index: F.getbit("failures", index) == 1,
    )
    return totals_df.withColumn("failed_rules", failed_rules).drop("failures")


def _count_failure_patterns(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("failures").agg(
        F.count("*").alias("rows"), F.sum("n_words").alias("words")
    )


def _failure_mask(rules: Sequence[QualityRule]) -> Column:
    if not 0 < len(rules) < 64:
        raise ValueError("a ledger holds 1 to 63 rules")
    return F.expr(
        " | ".join(
            f"if({rule.fails_if}, {1 << index}L, 0L)"
            for index, rule in enumerate(rules)
        )
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator expression so the optimizer cannot inline and recompute them at each use."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
