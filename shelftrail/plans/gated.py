"""Quality-gated daily build: history is updated only if the load and staging checks succeed."""

import logging
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from shelftrail.functions.columns import create_literal_df
from shelftrail.plans.warehouse import (
    BUILD_STEPS,
    DIMENSION_CHECKS,
    RAW,
    STAGING_CHECKS,
    Warehouse,
)
from shelftrail.sources.loads import LoadAborted, load_abort_on_error

log = logging.getLogger(__name__)

STEP_SCHEMA = "run_time TIMESTAMP_NTZ, outcome STRING, step STRING, status STRING, failures BIGINT"


@dataclass(frozen=True)
class StepResult:
    """The `status` ('passed', 'failed' or 'skipped') and failure count of a build step or check."""

    name: str
    status: str
    failures: int | None = 0


@dataclass(frozen=True)
class BuildResult:
    """A build's `outcome` ('load_aborted', 'checks_failed' or 'built') and step results."""

    outcome: str
    steps: list[StepResult]

    @property
    def failed_steps(self) -> list[str]:
        """The names of the failed steps. Dimension checks can fail even in a completed build."""
        return [step.name for step in self.steps if step.status == "failed"]


SKIPPED_BUILD_STEPS = [
    StepResult("history", "skipped"),
    StepResult("dimensions", "skipped"),
]


def gated_build(warehouse: Warehouse, folder: str, run_time: datetime) -> BuildResult:
    """Append the new files in `folder`, and update history and dimensions if validation passes.

    Any malformed record aborts the load. A failed staging check keeps the appended rows but stops
    the build, so that bad rows never enter the history, the only table that cannot be recomputed.
    Each step's status is appended to the table 'core.build_steps'.
    """
    warehouse.create()
    result = _run_steps(warehouse, folder, run_time)
    step_rows = [(run_time, result.outcome, *astuple(step)) for step in result.steps]
    warehouse.database.append(
        BUILD_STEPS, create_literal_df(warehouse.spark, STEP_SCHEMA, step_rows)
    )
    warehouse.register(run_time)
    return result


def _run_steps(warehouse: Warehouse, folder: str, run_time: datetime) -> BuildResult:
    try:
        load_abort_on_error(warehouse.database, RAW, [folder])
    except LoadAborted as error:
        log.error("the load of %s was aborted: %s", folder, error)
        return BuildResult(
            "load_aborted",
            [StepResult("load", "failed", error.malformed), *SKIPPED_BUILD_STEPS],
        )

    steps = [
        StepResult("load", "passed"),
        *_report_to_steps(warehouse.check(run_time, STAGING_CHECKS)),
    ]
    failure_result = BuildResult("checks_failed", [*steps, *SKIPPED_BUILD_STEPS])
    if failure_result.failed_steps:
        log.error(
            "the build of %s was stopped by %s",
            folder,
            ", ".join(failure_result.failed_steps),
        )
        return failure_result

    warehouse.update_history(run_time)
    warehouse.rebuild_dimensions(run_time)
    steps += [StepResult("history", "passed"), StepResult("dimensions", "passed")]
    return BuildResult(
        "built",
        [*steps, *_report_to_steps(warehouse.check(run_time, DIMENSION_CHECKS))],
    )


def _report_to_steps(report_df: DataFrame) -> list[StepResult]:
    return [
        StepResult(
            check.check_name,
            "failed" if check.should_error else "passed",
            check.failures,
        )
        for check in report_df.collect()
    ]
