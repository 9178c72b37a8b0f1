"""Daily maintenance: development and year-end copies, a scratch copy test and rolling backups."""

import logging
from datetime import date

from shelftrail.execution import run_in_parallel
from shelftrail.sources.copies import (
    BACKUP_RETENTION_DAYS,
    DatabaseCopyManager,
    prototype,
)
from shelftrail.sources.database import Database

log = logging.getLogger(__name__)


def maintenance_run(
    database: Database,
    copies: DatabaseCopyManager,
    run_date: date,
    keep_days: int = BACKUP_RETENTION_DAYS,
) -> None:
    """Back up the database, replace the 'dev' and 'eoy_<year>' copies, and test a scratch copy.

    The last run of a year determines its year-end copy. Old backups expire once the new one is
    complete. `database` is not modified.
    """

    def create_copies() -> None:
        copies.backup_tables(
            database, run_date, keep_days, also=["dev", f"eoy_{run_date.year}"]
        )

    def verify_scratch_copy() -> None:
        with prototype(database, {name: {} for name in database.tables()}) as views:
            log.info("a scratch copy of %d tables could be made", len(views))

    run_in_parallel(database.spark, [create_copies, verify_scratch_copy])
