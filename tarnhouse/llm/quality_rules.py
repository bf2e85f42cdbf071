"""Heuristic quality filters, applied as a cost-ordered short-circuit cascade. No Python runs on the executors.

A document is rejected if any rule rejects it, so rule order affects only the cost, never the result. Independent rules
are best ordered by descending rejection rate per unit cost; both rate and cost are measured on a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true
from tarnhouse.llm.text_measures import TEXT_METRICS
from tarnhouse.llm.texts import WORD, let, text_or_empty

SAMPLE_ROWS = 1000

# Looks up one of the `TEXT_METRICS` by name for the current document.
MetricLookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[MetricLookup], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


TOO_SHORT = Rule("too_short", lambda metric: metric("n_words") < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda metric: 2 * metric("n_repeat_words") > metric("n_words")
)

WEB_TEXT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines", lambda metric: 2 * metric("n_dup_lines") > metric("n_lines")
    ),
    Rule(
        "odd_word_length",
        lambda metric: ~F.try_divide(metric("word_chars"), metric("n_words")).between(
            2, 12
        ),
    ),
    Rule("many_symbols", lambda metric: metric("n_symbols") > 0.1 * metric("n_words")),
    Rule("shouting", lambda metric: metric("n_capital_runs") > 0.5 * metric("n_words")),
    Rule(
        "few_letters",
        lambda metric: metric("n_letterless_words") > 0.2 * metric("n_words"),
    ),
)


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = WEB_TEXT_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics named in `report` and a `kept` flag that is true if no rule rejects the document.

    Null text has no words, and a rule that evaluates to null does not reject. Rows are evaluated independently, so ids
    and duplicates do not affect the result.
    """
    added_cols = [*report, "kept"]
    row = F.struct(docs.drop(*added_cols)["*"]).alias("row")
    return docs.select(
        row, _evaluate_rules(docs, rules, report).alias("verdict")
    ).select("row.*", "verdict.*")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = WEB_TEXT_RULES
) -> DataFrame:
    """Return the rows that `judge_quality` marks as `kept`, unchanged."""
    return docs.filter(_evaluate_rules(docs, rules, ())["kept"])


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile every rule on about `sample_rows` documents and return the profiles in cascade order.

    The JVM clock is read between rules on each row, so timings exclude query planning and I/O. Metrics in `report` are
    computed for every document anyway, so they do not count towards a rule's cost.
    """

    def time_rules(metric: MetricLookup) -> Column:
        def read_clock() -> Column:
            return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
                "bigint"
            )

        steps = [
            step
            for rule in rules
            for step in (is_true(rule.rejects(metric)).cast("bigint"), read_clock())
        ]
        return F.array(read_clock(), *steps)

    sample = docs.select("text").sample(
        sample_rows / max(docs.count(), sample_rows), seed=0
    )
    steps = F.col("steps")
    result_indices = range(1, 2 * len(rules), 2)
    rates = F.array(*(F.avg(steps[i]) for i in result_indices))
    durations = F.array(*(F.avg(steps[i + 1] - steps[i - 1]) for i in result_indices))
    stats = (
        sample.select(_with_metrics(report, time_rules).alias("steps"))
        .select(rates, durations)
        .first()
    )
    profiles = [
        RuleProfile(rule, rate or 0.0, duration or 0.0)
        for rule, rate, duration in zip(rules, *stats)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejections_per_cost, profile.nanoseconds),
    )


def build_rule_cascade(rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """Build a struct of the `report` metrics and `kept`. Rules run in order and stop at the first rejection."""

    def build_result(metric: MetricLookup) -> Column:
        is_rejected = reduce(
            or_, [is_true(rule.rejects(metric)) for rule in rules], F.lit(False)
        )
        return F.struct(
            *(metric(name).alias(name) for name in report), (~is_rejected).alias("kept")
        )

    return _with_metrics(report, build_result)


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str]
) -> Column:
    return build_rule_cascade(
        [profile.rule for profile in profile_rules(docs, rules, report)], report
    )


def _with_metrics(
    report: Sequence[str], build_expr: Callable[[MetricLookup], Column]
) -> Column:
    """Call `build_expr` with a metric lookup. Words and `report` metrics are computed once, other metrics lazily."""
    text = text_or_empty()

    def with_words(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return TEXT_METRICS[name](text, words).cast("bigint")

        def with_precomputed(precomputed: Column) -> Column:
            return build_expr(
                lambda name: (
                    precomputed[report.index(name)]
                    if name in report
                    else compute_metric(name)
                )
            )

        return let(F.array(*map(compute_metric, report)), with_precomputed)

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), with_words)
