"""Reports on a warehouse's scrapes and history, each stored as the table 'reports.<name>'."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shelftrail.execution import run_in_parallel
from shelftrail.model import FEED_TEXT_COLUMNS, IDENTIFIERS, OFFER_COLUMNS, PRODUCT
from shelftrail.operators import changes, dimensions, linking, profiling
from shelftrail.operators.history import merge_outcomes
from shelftrail.plans.warehouse import HISTORY, RAW, STAGED, Warehouse

DELIVERY_COL = "delivered_on"


@dataclass(frozen=True)
class ReportSpec:
    """A report's input tables (`reads`) and the operator that computes it from them (`build`).

    If `parses_times` is set, the operator also receives the warehouse's `time_formats`.
    """

    reads: Sequence[str]
    build: Callable[..., DataFrame]
    parses_times: bool = False


REPORTS = {
    "price_changes": ReportSpec(
        [STAGED], partial(changes.price_changes, entity=PRODUCT)
    ),
    "attribute_changes": ReportSpec(
        [STAGED], partial(changes.attribute_changes, entity=PRODUCT)
    ),
    "delivery_changes": ReportSpec(
        [STAGED],
        partial(
            changes.delivery_changes,
            entity=PRODUCT,
            delivery=DELIVERY_COL,
            compare=OFFER_COLUMNS,
        ),
    ),
    "collapsed_versions": ReportSpec(
        [STAGED], partial(dimensions.collapse_unchanged_versions, entity=PRODUCT)
    ),
    "linked_keys": ReportSpec(
        [STAGED], partial(linking.link_keys, key=PRODUCT.key, identifiers=IDENTIFIERS)
    ),
    "key_sources": ReportSpec([STAGED], profiling.key_sources),
    "feed_quality": ReportSpec([RAW], profiling.feed_quality_counts, parses_times=True),
    "column_profile": ReportSpec(
        [RAW],
        partial(
            profiling.column_profile, columns=FEED_TEXT_COLUMNS, group_by=[DELIVERY_COL]
        ),
    ),
    "merge_outcomes": ReportSpec(
        [HISTORY, STAGED], partial(merge_outcomes, entity=PRODUCT)
    ),
}


def write_reports(
    warehouse: Warehouse, names: Sequence[str], run_time: datetime
) -> None:
    """Create or replace the named `REPORTS` in parallel. A failure does not stop the others."""

    def write_report(name: str, report: ReportSpec) -> None:
        input_dfs = [warehouse.read(table, run_time) for table in report.reads]
        options = (
            {"time_formats": warehouse.time_formats} if report.parses_times else {}
        )
        warehouse.database.replace(
            f"reports.{name}", report.build(*input_dfs, **options)
        )

    try:
        run_in_parallel(
            warehouse.spark,
            [partial(write_report, name, REPORTS[name]) for name in names],
        )
    finally:
        warehouse.register(run_time)
