"""Filter texts by a cascade of rules that stops at the first one to reject.

The rules are timed on a sample, and ordered by what they reject for their cost. The order decides only how much
work a rejection takes and which rule is named for it; which texts are kept never depends on it.
Everything runs as built-in expressions.
"""

import time
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    try_divide,
    when,
)

from harvestlens.llm.frames import scratch
from harvestlens.llm.text_measures import measure, with_measures

# A rule that cannot be told from the bare scan counts for this many seconds.
_MIN_COST = 0.002


@dataclass(frozen=True, eq=False)
class QualityRule:
    """Rejects the rows for which `rejects` is true; null does not reject."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule in its place. `selectivity` is the share that it rejects of the sample rows that reach it."""

    rule: QualityRule
    seconds: float
    selectivity: float


def build_standard_rules(measured: Collection[str] = ()) -> list[QualityRule]:
    """Rules for prose, after Rae et al. (2021). Each computes its measures, except those `measured` as columns."""

    def value(name: str) -> Column:
        return col(name) if name in measured else measure(name)

    def above(part: str, percent: int, whole: str) -> Column:
        return 100 * value(part) > percent * value(whole)

    return [
        QualityRule("too_short", value("n_words") < 10),
        QualityRule("repeated_words", above("n_repeat_words", 20, "n_words")),
        QualityRule("repeated_lines", above("n_dup_lines", 30, "n_lines")),
        QualityRule("symbols", above("n_symbols", 10, "n_words")),
        QualityRule(
            "word_length",
            ~try_divide(value("word_chars"), value("n_words")).between(2, 15),
        ),
        QualityRule("few_letters", above("n_letterless_words", 30, "n_words")),
        QualityRule("capitals", above("n_capitals", 50, "word_chars")),
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    measured: Collection[str] = (),
    sample_rows: int = 500,
) -> list[CascadeStep]:
    """Estimate each rule's cost and selectivity on about `sample_rows` random rows, and order the rules.

    The `measured` counts will be columns of every row anyway, so no rule is charged for them.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("each rule needs a name of its own")
    share = min(1.0, sample_rows / max(docs.count(), 1))
    with scratch(docs.sparkSession) as store:
        sample = store(
            with_measures(docs.sample(share, seed=0), *measured).repartition(1)
        )
        verdicts = sample.select(
            array_compact(array(*map(_name_if_rejected, rules))).alias("names")
        )
        rejections = Counter(frozenset(row.names) for row in verdicts.collect())
        scan = min(_time_condition(sample, octet_length("text") > 0) for _ in range(2))
        costs = {
            rule.name: max(_time_condition(sample, rule.rejects) - scan, _MIN_COST)
            for rule in rules
        }
    return order_rules(rules, costs, rejections)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Mapping[str, float],
    rejections: Counter[frozenset[str]],
) -> list[CascadeStep]:
    """Greedily take the rule that rejects most of the rows still left, for its cost. Ties go to the cheaper one.

    `rejections` counts the sample's rows by the names of the rules that reject them. So a rule that only repeats
    the verdicts of an earlier one earns nothing for them.
    """
    waiting, steps = list(rules), []
    while waiting:
        caught = {
            rule: sum(
                count for names, count in rejections.items() if rule.name in names
            )
            for rule in waiting
        }
        best = max(
            waiting,
            key=lambda rule: (caught[rule] / costs[rule.name], -costs[rule.name]),
        )
        steps.append(
            CascadeStep(
                best, costs[best.name], caught[best] / max(rejections.total(), 1)
            )
        )
        waiting.remove(best)
        rejections = Counter(
            {
                names: count
                for names, count in rejections.items()
                if best.name not in names
            }
        )
    return steps


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add `rejected_by`, the first rule that rejects a row, and `kept`. The rules after that one are not evaluated."""
    first = coalesce(
        *(_name_if_rejected(step.rule) for step in steps), lit(None).cast("string")
    )
    return docs.withColumn("rejected_by", first).withColumn(
        "kept", isnull("rejected_by")
    )


def with_quality_verdict(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    measured: Collection[str] = (),
    sample_rows: int = 500,
) -> DataFrame:
    """Plan a cascade on a sample, and judge every row by it. The `measured` counts are added for all rows.

    The standard rules reject a null or empty text as too short. Repeated rows get the same verdict.
    """
    steps = plan_cascade(
        docs,
        build_standard_rules(measured) if rules is None else rules,
        measured,
        sample_rows,
    )
    return apply_cascade(with_measures(docs, *measured), steps)


def _name_if_rejected(rule: QualityRule) -> Column:
    return when(rule.rejects, rule.name)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start = time.perf_counter()
    sample.select(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start
