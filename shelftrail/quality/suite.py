"""Run a configured suite of data quality checks and report the failure count for each."""

import inspect
import logging
import tomllib
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from shelftrail.execution import run_in_parallel
from shelftrail.functions.columns import create_literal_df, text_sql
from shelftrail.operators.overlaps import overlapping_intervals
from shelftrail.operators.selection import filter_rows
from shelftrail.quality import groups, ordering, prices, rows, tables
from shelftrail.sources.database import Database

log = logging.getLogger(__name__)

# PySpark has no dedicated exception for task failures, such as reading a corrupt file.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Check:
    """A rule from `RULES` and its `options`, applied to the rows of `table` that match `where`.

    `derive` adds columns ({name: SQL}) before the check runs, so any rule can validate an
    expression. Two-table rules also take `compare_to` and `compare_where`. `warn_if` and
    `error_if` are SQL conditions on the failure count with the left operand omitted, e.g. '> 10'.
    """

    name: str
    table: str
    rule: str
    options: Mapping[str, Any] = field(default_factory=dict)
    derive: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    compare_to: str | None = None
    compare_where: str | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self) -> None:
        if self.rule not in RULES:
            raise ValueError(
                f"{self.name}: {self.rule!r} is none of {', '.join(RULES)}"
            )
        signature = inspect.signature(RULES[self.rule].find)
        df_params = [
            p for p in signature.parameters.values() if p.annotation is DataFrame
        ]
        if (len(df_params) == 2) != bool(self.compare_to):
            verb = "takes no" if self.compare_to else "needs"
            raise ValueError(f"{self.name}: {self.rule} {verb} compare_to")
        runtime_options = (
            {"run_time": None} if "run_time" in signature.parameters else {}
        )
        try:
            signature.bind(*df_params, **{**runtime_options, **self.options})
        except TypeError as error:
            raise ValueError(
                f"{self.name}: wrong options for {self.rule}: {error}"
            ) from None


@dataclass(frozen=True)
class Rule:
    """A check function (`find`), violation filter (`violating`) and count aggregate (`failures`).

    Row-level rules also provide a `row_condition` predicate so they can share a table scan.
    """

    find: Callable[..., DataFrame]
    row_condition: Callable[..., Column] | None = None
    violating: str | None = None
    failures: str = "count(*)"


RULES = {
    "not_null": Rule(rows.check_not_null, rows.is_missing),
    "accepted_range": Rule(rows.check_accepted_range, rows.is_out_of_range),
    "expression": Rule(rows.check_expression, rows.is_false),
    "not_empty_string": Rule(rows.check_not_empty_string, rows.is_empty),
    "columns_equal": Rule(rows.check_columns_equal, rows.is_different),
    "misread_prices": Rule(prices.check_misread_prices, prices.is_misread),
    "accepted_values": Rule(groups.check_accepted_values),
    "not_accepted_values": Rule(groups.check_not_accepted_values),
    "unique": Rule(groups.check_unique),
    "unique_combination": Rule(groups.check_unique_combination),
    "single_current": Rule(groups.check_single_current),
    "at_least_one": Rule(groups.check_at_least_one),
    "not_constant": Rule(groups.check_not_constant),
    "not_null_proportion": Rule(groups.check_not_null_proportion),
    "recency": Rule(groups.check_recency),
    # Count the pairs `check_no_overlaps` would return, as there can be too many to materialize.
    "no_overlaps": Rule(overlapping_intervals, failures="sum(n_rows * partners)"),
    "sequential_values": Rule(ordering.check_sequential_values),
    "exclusive_ranges": Rule(ordering.check_exclusive_ranges),
    "relationships": Rule(tables.check_relationships),
    "cardinality_equality": Rule(tables.check_cardinality_equality),
    "equal_rowcount": Rule(
        tables.check_equal_rowcount,
        violating="diff_count > 0",
        failures="sum(diff_count)",
    ),
    "fewer_rows_than": Rule(
        tables.check_fewer_rows_than,
        violating="row_count_delta > 0",
        failures="sum(row_count_delta)",
    ),
    "equality": Rule(
        tables.check_equality,
        failures="count(*) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))",
    ),
}


def load_checks(toml_text: str) -> list[Check]:
    """Parse checks from TOML with one `[checks.<name>]` table per check and shared `[defaults]`."""
    config = tomllib.loads(toml_text)
    defaults = config.get("defaults", {})
    return [
        Check(name, **(defaults | settings))
        for name, settings in config["checks"].items()
    ]


def get_required_tables(checks: Sequence[Check]) -> set[str]:
    """Return the names of the tables that the checks read."""
    return {
        name for check in checks for name in (check.table, check.compare_to) if name
    }


def run_checks(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    run_time: datetime | None = None,
    store: Database | None = None,
) -> DataFrame:
    """Return one row per check with `check_name`, `failures`, `should_warn` and `should_error`.

    Checks run in parallel, and row-level checks on the same table share a scan. A check that cannot
    run is logged and reported as an error with null failures; the others still run. If `store` is
    given, each check's violating rows are written to its `violations.<check>` table. Recency checks
    are evaluated relative to `run_time`.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    if duplicate_names := [
        name for name, n in Counter(check.name for check in checks).items() if n > 1
    ]:
        raise ValueError(f"several checks are named {duplicate_names}")

    row_checks_by_table: dict[str, list[Check]] = defaultdict(list)
    jobs = []
    for check in checks:
        if RULES[check.rule].row_condition and not check.derive and store is None:
            row_checks_by_table[check.table].append(check)
        else:
            jobs.append(partial(_run_single_check, models, check, run_time, store))
    jobs += [
        partial(_run_batched_checks, models, batch)
        for batch in row_checks_by_table.values()
    ]
    failure_counts = {
        name: n for result in run_in_parallel(spark, jobs) for name, n in result.items()
    }
    if failed_checks := {name: n for name, n in failure_counts.items() if n}:
        log.warning(
            "%d of %d checks have failures: %s",
            len(failed_checks),
            len(checks),
            failed_checks,
        )
    report_rows = [(check.name, failure_counts[check.name]) for check in checks]
    return create_literal_df(
        spark, "check_name STRING, failures BIGINT", report_rows
    ).selectExpr(
        "*",
        f"{_threshold_condition_sql({check.name: check.warn_if for check in checks})} AS should_warn",
        f"{_threshold_condition_sql({check.name: check.error_if for check in checks})} AS should_error",
    )


def _run_batched_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[str, int | None]:
    def build_failure_predicate(check: Check) -> Column:
        return expr(check.where or "true") & RULES[check.rule].row_condition(
            **check.options
        )

    try:
        count_exprs = [
            count_if(build_failure_predicate(check)).alias(check.name)
            for check in checks
        ]
        return models[checks[0].table].agg(*count_exprs).first().asDict()
    except SPARK_ERRORS:
        return {
            c.name: _run_single_check(models, c, None, None)[c.name] for c in checks
        }


def _run_single_check(
    models: Mapping[str, DataFrame],
    check: Check,
    run_time: datetime | None,
    store: Database | None,
) -> dict[str, int | None]:
    try:
        return {check.name: _count_failures(models, check, run_time, store)}
    except SPARK_ERRORS:
        log.exception("check %s could not run", check.name)
        return {check.name: None}


def _count_failures(
    models: Mapping[str, DataFrame],
    check: Check,
    run_time: datetime | None,
    store: Database | None,
) -> int:
    rule = RULES[check.rule]
    options = dict(check.options)
    derived_cols = {name: expr(sql) for name, sql in check.derive.items()}
    input_dfs = [
        filter_rows(models[check.table].withColumns(derived_cols), check.where)
    ]
    if check.compare_to:
        input_dfs.append(filter_rows(models[check.compare_to], check.compare_where))
    if check.rule == "recency" and run_time is not None:
        options.setdefault("run_time", run_time)

    violations_df = filter_rows(rule.find(*input_dfs, **options), rule.violating)
    if store is not None:
        violations_df = store.replace(f"violations.{check.name}", violations_df)
    return violations_df.selectExpr(rule.failures).first()[0] or 0


def _threshold_condition_sql(thresholds: Mapping[str, str]) -> str:
    """Build a SQL predicate that is true if a check meets its failure threshold or cannot run."""
    cases = [
        f"WHEN {text_sql(name)} THEN failures {threshold}"
        for name, threshold in thresholds.items()
    ]
    return f"coalesce(CASE check_name {' '.join(cases)} END, true)"
