"""Quality rules as a short-circuit cascade, in built-in functions only.

A document is rejected by the first rule that it breaks, and later rules are not evaluated for it.
The order cannot change a verdict, only the time taken. For independent rules the cheapest order is
by falling rejection rate per cost, and both are measured on a sample before the corpus is read.
Every measure is computed within its row, so the corpus is never shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    checkpoint_and_cleanup,
    text_or_empty,
    window_starts,
    with_struct_fields,
)

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """Rejects the documents whose ``measures`` make its condition true."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's share of rejected documents and its time, both on the sample."""

    rule: Rule
    rejection_rate: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection_rate / self.seconds


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule(
        "odd_word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 12),
    ),
    Rule("few_letters", lambda m: 100 * m["n_other_chars"] > 50 * m["word_chars"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
)

# Differences in time below this are scheduling noise, so no rule counts as cheaper.
_MIN_COST_SECONDS = 0.005


def measures(text: Column, words: Column) -> dict[str, Column]:
    """The counts that rules can use. Only those that a rule reaches are ever computed."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_other_chars": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(words, width=3),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window that occurs twice. Sorting puts equal windows side by side."""

    def window_at(start: Column) -> Column:
        phrase = F.concat_ws(" ", *(words[start + step] for step in range(width)))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def positions(index: Column) -> Column:
            starts = (ordered[index]["start"], ordered[index + 1]["start"])
            return F.array(*(start + step for start in starts for step in range(width)))

        twins = F.filter(
            window_starts(ordered, 2),
            lambda index: ordered[index]["phrase"] == ordered[index + 1]["phrase"],
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twins, positions))))

    return bind_once(
        F.sort_array(F.transform(window_starts(words, width), window_at)), covered
    )


def _bind_measures(result: Callable[[Measures], Column]) -> Column:
    """An expression over a row's measures, with its text split into words once."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return bind_once(words, lambda split: result(measures(text, split)))


def _first_failed_rule(rules: Sequence[Rule], known: Measures) -> Column:
    """The first rule that rejects, or null. COALESCE evaluates nothing behind its first value."""
    verdicts = (F.when(rule.rejects(known), F.lit(rule.name)) for rule in rules)
    return F.coalesce(*verdicts, F.lit(None).cast("string"))


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> list[RuleEstimate]:
    """Run each rule alone on about ``sample_size`` texts; the most rejection per cost comes first.

    A rule's cost is its time beyond that of reading the sample and splitting it into words, which
    all rules share. Ties, as on an empty table, go to the cheaper rule and then by name.
    """
    share = min(1.0, sample_size / max(docs.count(), 1))
    sample = checkpoint_and_cleanup(
        docs.select("text").sample(fraction=share, seed=0).repartition(1)
    )

    def trial(tried: Sequence[Rule]) -> tuple[float, float]:
        rejected = _bind_measures(
            lambda known: _first_failed_rule(tried, known)
        ).isNotNull()
        rate = sample.agg(F.avg(rejected.cast("double")))
        started = time.perf_counter()
        return rate.first()[0] or 0.0, time.perf_counter() - started

    overhead = min(trial([])[1] for _ in range(2))
    estimates = []
    for rule in rules:
        rate, seconds = trial([rule])
        estimates.append(
            RuleEstimate(rule, rate, max(seconds - overhead, _MIN_COST_SECONDS))
        )
    return sorted(
        estimates, key=lambda e: (-e.rejection_per_cost, e.seconds, e.rule.name)
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """``check_quality`` with the rules in the order given."""

    def verdict(known: Measures) -> Column:
        def with_values(values: Column) -> Column:
            reported = {name: values[index] for index, name in enumerate(report)}
            broken = _first_failed_rule(rules, {**known, **reported})
            fields = (value.alias(name) for name, value in reported.items())
            return F.struct(*fields, broken.alias("rejected_by"))

        return bind_once(F.array(*(known[name] for name in report)), with_values)

    judged = with_struct_fields(docs, _bind_measures(verdict))
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Every row with ``kept``, ``rejected_by`` and the measures named in ``report``.

    Reported measures are computed for all rows and reused by the rules. ``rejected_by`` is the
    first broken rule in the measured order, so where several are broken it may differ between
    runs; ``kept`` never does. A null or empty text has no words and is too short. Texts of any
    length are judged whole, repeated rows each on their own, and other columns pass through
    unless they are named like a result. An empty table gives an empty result.
    """
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules, sample_size)]
    return apply_cascade(docs, ordered, report)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> DataFrame:
    """The rows that ``check_quality`` keeps, with exactly their own columns."""
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules, sample_size)]
    return docs.filter(
        _bind_measures(lambda known: _first_failed_rule(ordered, known)).isNull()
    )
