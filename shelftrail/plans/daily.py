"""Daily refresh: load delivered files, then update history, dimensions, check results and copies.

Quality checks run last and are non-blocking. See `gated` for the strict counterpart.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from shelftrail.execution import run_in_parallel
from shelftrail.plans.maintenance import maintenance_run
from shelftrail.plans.warehouse import QUALITY_REPORT, RAW, Warehouse
from shelftrail.sources.feed import any_file_matches
from shelftrail.sources.loads import PRODUCT_FILE_PATTERN, load_keys, load_skip_errors

log = logging.getLogger(__name__)


def daily_refresh(
    warehouse: Warehouse,
    folder: str,
    run_time: datetime,
    pattern: str = PRODUCT_FILE_PATTERN,
    checks: bool = True,
    copies: bool = True,
    close_absent: bool = False,
) -> bool:
    """Overwrite the raw table with the matching files in `folder` and rebuild downstream tables.

    Returns False and leaves the tables unchanged if no file matches. The development, year-end and
    backup copies of a live warehouse are made regardless, even when a step fails. If the files
    are a full feed, `close_absent` closes the versions of products missing from them.
    """
    warehouse.create()
    try:
        if not any_file_matches(warehouse.spark, folder, pattern):
            log.warning(
                "no file in %s matches %s; load and models are skipped", folder, pattern
            )
            return False
        load_skip_errors(warehouse.database, RAW, folder, pattern)
        _build_tables(warehouse, run_time, checks, close_absent)
        return True
    finally:
        _finalize_refresh(warehouse, run_time, copies)


def listed_files_refresh(
    warehouse: Warehouse,
    base_path: str,
    file_keys: Sequence[str],
    run_time: datetime,
    checks: bool = True,
    copies: bool = True,
) -> None:
    """Append the listed files to the raw table and rebuild from everything loaded so far.

    A malformed record raises `LoadAborted`, and nothing is built. Retries skip loaded files.
    """
    warehouse.create()
    try:
        load_keys(warehouse.database, RAW, base_path, file_keys)
        _build_tables(warehouse, run_time, checks, close_absent=False)
    finally:
        _finalize_refresh(warehouse, run_time, copies)


def _build_tables(
    warehouse: Warehouse, run_time: datetime, checks: bool, close_absent: bool
) -> None:
    warehouse.update_history(run_time, close_absent)
    warehouse.rebuild_dimensions(run_time)
    if checks:
        warehouse.database.replace(QUALITY_REPORT, warehouse.check(run_time))


def _finalize_refresh(warehouse: Warehouse, run_time: datetime, copies: bool) -> None:
    steps = [partial(warehouse.register, run_time)]
    if copies and warehouse.is_live:
        run_date = run_time.date()
        steps.append(
            partial(maintenance_run, warehouse.database, warehouse.copies, run_date)
        )
    run_in_parallel(warehouse.spark, steps)
