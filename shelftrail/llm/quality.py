"""Filter out low-quality documents with a cascade of rules, most cost-effective first.

A document is rejected if any rule rejects it, and evaluation short-circuits at the first rejection,
so rule order affects only cost. For independent rules, cost is minimized by ordering on rejection
rate per unit of evaluation time, descending. Both are estimated from a sample.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelftrail.functions.columns import ColumnOrName
from shelftrail.llm.columns import WORD_PATTERN, bind, null_to_empty, word_count, words

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_WORDS = 3
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over the output of `compute_text_metrics`. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]

    def needs(self) -> list[str]:
        """Return the names of the metrics the predicate reads."""
        accessed_metrics = defaultdict(lambda: lit(0))
        self.rejects(accessed_metrics)
        return list(accessed_metrics)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's standalone rejection rate and evaluation time per document."""

    rule: QualityRule
    selectivity: float
    nanoseconds: float


RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule(
        "mostly_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]
    ),
    QualityRule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
)


def compute_text_metrics(text: ColumnOrName) -> dict[str, Column]:
    """Return count metrics over the full text. All are 0 for null or empty text.

    - `n_words`, `word_chars`: words, and their total length in code points.
    - `n_symbols`, `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by any trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": word_count(text),
        "word_chars": length(regexp_replace(text, r"\s+", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": bind(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": bind(
            bind(words(text), _repeated_ngram_starts), _count_covered_words
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` documents, returning the most cost-effective first.

    Each evaluation is timed on the executor, so the cost excludes scheduling and scan overhead.
    Tied rules keep their input order; on an empty table, all rules tie.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    metrics = compute_text_metrics("text")
    trials = array(*[_time_rule(rule.rejects(metrics)) for rule in rules])
    results = (
        sample.select(posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(avg("trial.rejected"), percentile_approx("trial.nanoseconds", 0.5))
    )
    stats = {
        index: (rate, max(1, median_ns)) for index, rate, median_ns in results.collect()
    }
    estimates = [
        RuleEstimate(rule, *stats.get(index, (0, 1)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.selectivity / estimate.nanoseconds
    )


def first_failed_rule(
    rules: Sequence[QualityRule], metrics: Mapping[str, Column]
) -> Column:
    """Return the name of the first rule that rejects, or null. Later rules are not evaluated.

    Each metric is computed lazily when a rule first needs it, then reused by later rules.
    """

    def build_cascade(
        pending: Sequence[QualityRule], computed: dict[str, Column]
    ) -> Column:
        if not pending:
            return lit(None).cast("string")
        rule, *rest = pending
        if missing := next(
            (name for name in rule.needs() if name not in computed), None
        ):
            return bind(
                metrics[missing],
                lambda value: build_cascade(pending, computed | {missing: value}),
            )
        return when(rule.rejects(computed), rule.name).otherwise(
            build_cascade(rest, computed)
        )

    return build_cascade(rules, {})


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a `kept` flag, true if no rule rejects the row, and the metrics listed in `report`.

    Reported metrics are computed once for every row; the rest only when a rule needs them. The
    result does not depend on the sample. Null or empty text fails `too_few_words`, and duplicate
    rows get the same result. Documents are not shuffled.
    """
    ordered_rules = [
        estimate.rule for estimate in profile_rules(docs, rules, sample_rows)
    ]
    metrics = compute_text_metrics("text")
    metrics_df = docs.withColumns({name: metrics[name] for name in report})
    precomputed = {name: col(name) for name in report}
    return metrics_df.withColumn(
        "kept", first_failed_rule(ordered_rules, metrics | precomputed).isNull()
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, unchanged."""
    ordered_rules = [
        estimate.rule for estimate in profile_rules(docs, rules, sample_rows)
    ]
    return docs.filter(
        first_failed_rule(ordered_rules, compute_text_metrics("text")).isNull()
    )


def _time_rule(predicate: Column) -> Column:
    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    rejected = when(predicate, 1).otherwise(0).alias("rejected")
    return bind(
        nano_time(),
        lambda start: struct(rejected, (nano_time() - start).alias("nanoseconds")),
    )


def _repeated_ngram_starts(found: Column) -> Column:
    """Return sorted start indices of repeated n-grams, found by sorting and comparing neighbors."""

    def build_ngram(_: Column, start: Column) -> Column:
        tokens = [found[start + offset] for offset in range(NGRAM_WORDS)]
        return struct(concat_ws(" ", *tokens).alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram.text == prev_ngram.text) | (ngram.text == next_ngram.text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    starts = F.slice(found, 1, greatest(size(found) - NGRAM_WORDS + 1, lit(0)))
    return bind(sort_array(transform(starts, build_ngram)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(NGRAM_WORDS))

    return aggregate(
        transform(starts, count_non_overlapping),
        lit(0),
        lambda total, count: total + count,
    )
