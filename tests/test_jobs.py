"""Test the scheduled jobs and their CLI using synthetic feeds."""

from datetime import date, datetime

import pytest

from shelftrail.cli import main
from shelftrail.plans.daily import daily_refresh, listed_files_refresh
from shelftrail.plans.gated import gated_build
from shelftrail.plans.maintenance import maintenance_run
from shelftrail.plans.reports import REPORTS
from shelftrail.plans.warehouse import (
    BUILD_STEPS,
    HISTORY,
    QUALITY_REPORT,
    RAW,
    SNAPSHOT_DIMENSION,
    WINDOW_DIMENSION,
    Warehouse,
)
from shelftrail.sources.database import Database
from shelftrail.sources.loads import LoadAborted
from tests.feeds import write_feed_file, make_raw_row, make_raw_df, make_scrape_record
from tests.support import row_multiset

JAN = {day: datetime(2024, 1, day) for day in range(1, 6)}
AFTER_PRICE_CHANGE = row_multiset(
    [("a", 1, JAN[1], JAN[2]), ("a", 2, JAN[2], None), ("b", 1, JAN[1], None)]
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def delivery(tmp_path):
    def write_delivery(day, *records, name="scrape_products.csv.gz"):
        return write_feed_file(
            tmp_path / "landing" / str(JAN[day].date()) / name, *records
        )

    return write_delivery


@pytest.fixture
def two_days(delivery):
    first_folder = delivery(
        1, make_scrape_record("a", "2024-01-01"), make_scrape_record("b", "2024-01-01")
    )
    return first_folder, delivery(2, make_scrape_record("a", "2024-01-02", price="$2"))


@pytest.fixture
def run(tmp_path):
    def run_cli(command, *args, day=3):
        return main(
            [command, str(tmp_path / "warehouse"), *args, f"--run-time={JAN[day]}"]
        )

    return run_cli


def collect_tables(database):
    return {name: row_multiset(database.read(name)) for name in database.tables()}


def collect_price_history(df):
    return row_multiset(df.select("product_nk", "price", "valid_from", "valid_to"))


def test_price_change_propagates_to_history_views_and_copies(
    spark, warehouse, two_days
):
    assert daily_refresh(warehouse, two_days[0], JAN[2], checks=False, copies=False)
    assert daily_refresh(warehouse, two_days[1], JAN[3])

    assert (
        collect_price_history(spark.table(f"products_{SNAPSHOT_DIMENSION}"))
        == AFTER_PRICE_CHANGE
    )
    assert collect_price_history(
        spark.table(f"products_{WINDOW_DIMENSION}")
    ) == row_multiset([("a", 2, JAN[2], None)])
    assert spark.table("products_staging.stg_products").first().price == 2
    assert row_multiset(
        warehouse.database.read(QUALITY_REPORT).select("failures")
    ) == row_multiset([(0,)] * 11)

    tables_before_rerun = collect_tables(warehouse.database)
    assert warehouse.copies.names() == ["backup_20240103", "dev", "eoy_2024"]
    assert collect_tables(warehouse.copies["dev"]) == tables_before_rerun
    daily_refresh(warehouse, two_days[1], JAN[3])
    assert collect_tables(warehouse.database) == tables_before_rerun


@pytest.mark.parametrize("unpublished", [RAW, HISTORY, SNAPSHOT_DIMENSION])
def test_rerun_recovers_from_interruption_at_any_step(
    spark, warehouse, two_days, tmp_path, monkeypatch, unpublished
):
    daily_refresh(warehouse, two_days[0], JAN[2], checks=False, copies=False)
    rows_before = row_multiset(warehouse.database.read(unpublished))

    def publish_or_raise(tables):
        if unpublished in tables:
            raise InterruptedError
        Database.publish(warehouse.database, tables)

    monkeypatch.setattr(warehouse.database, "publish", publish_or_raise)
    with pytest.raises(InterruptedError):
        daily_refresh(warehouse, two_days[1], JAN[3], checks=False)
    assert row_multiset(warehouse.database.read(unpublished)) == rows_before
    assert "backup_20240103" in warehouse.copies.names()

    restarted_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    daily_refresh(restarted_warehouse, two_days[1], JAN[3], checks=False, copies=False)
    for name in (HISTORY, SNAPSHOT_DIMENSION):
        assert (
            collect_price_history(restarted_warehouse.database.read(name))
            == AFTER_PRICE_CHANGE
        )


def test_refresh_without_matching_files_only_creates_copies(
    warehouse, delivery, two_days, tmp_path
):
    daily_refresh(warehouse, two_days[0], JAN[2], checks=False, copies=False)
    tables_before = warehouse.database.tables()
    for folder in (
        delivery(3, "x", name="manifest.txt"),
        str(tmp_path / "not_delivered"),
    ):
        assert not daily_refresh(warehouse, folder, JAN[4])
    assert warehouse.database.tables() == tables_before
    assert "backup_20240104" in warehouse.copies.names()


def test_listed_files_refresh_appends_and_aborts_on_malformed_file(
    warehouse, delivery, two_days, tmp_path
):
    def refresh(day):
        relative_path = f"{JAN[day].date()}/scrape_products.csv.gz"
        base_path = str(tmp_path / "landing")
        listed_files_refresh(
            warehouse,
            base_path,
            [relative_path],
            JAN[day + 1],
            checks=False,
            copies=False,
        )

    for day in (1, 2, 2):
        refresh(day)
    assert warehouse.database.read(RAW).count() == 3
    assert collect_price_history(warehouse.database.read(HISTORY)) == AFTER_PRICE_CHANGE

    tables_before = warehouse.database.tables()
    delivery(3, make_scrape_record("c", "2024-01-03"), "1,too,few")
    with pytest.raises(LoadAborted):
        refresh(3)
    assert warehouse.database.tables() == tables_before


def test_gated_build_excludes_invalid_rows_from_history(warehouse, delivery, two_days):
    folders = [
        two_days[0],
        delivery(3, make_scrape_record("c", "2024-01-03"), "1,too,few"),
        two_days[1],
        delivery(
            4,
            make_scrape_record("d", "2024-01-04"),
            make_scrape_record("", "2024-01-04"),
        ),
    ]
    builds = [
        gated_build(warehouse, folder, JAN[2 + n]) for n, folder in enumerate(folders)
    ]
    assert [(build.outcome, build.failed_steps) for build in builds] == [
        ("built", []),
        ("load_aborted", ["load"]),
        ("built", []),
        ("checks_failed", ["stg_product_nk_not_null"]),
    ]
    assert warehouse.database.read(RAW).count() == 5
    assert (
        collect_price_history(warehouse.database.read(SNAPSHOT_DIMENSION))
        == AFTER_PRICE_CHANGE
    )

    step_log_df = (
        warehouse.database.read(BUILD_STEPS)
        .filter("step = 'history'")
        .orderBy("run_time")
    )
    assert [row.status for row in step_log_df.collect()] == [
        "passed",
        "skipped",
        "passed",
        "skipped",
    ]


def test_year_end_copy_reflects_last_run_of_year(spark, warehouse):
    for row_count, day in enumerate(
        [date(2023, 12, 24), date(2023, 12, 31), date(2024, 1, 1)], start=1
    ):
        warehouse.database.replace("core.t", spark.range(row_count))
        tables_before = warehouse.database.tables()
        maintenance_run(warehouse.database, warehouse.copies, day)
        assert warehouse.database.tables() == tables_before
    assert {
        n: warehouse.copies[n].read("core.t").count() for n in warehouse.copies.names()
    } == {
        "backup_20231231": 2,
        "backup_20240101": 3,
        "dev": 3,
        "eoy_2023": 2,
        "eoy_2024": 3,
    }


def test_cli_reports_failures_and_restores_from_backup(
    run, warehouse, delivery, two_days, tmp_path, capsys
):
    assert run("refresh", two_days[0], "--no-checks", "--no-copies", day=2) == 0
    assert run("load-report", two_days[0]) == 0
    assert run("build", two_days[1]) == run("maintain") == 0
    assert run("build", delivery(3, make_scrape_record("", "2024-01-03")), day=4) == 1
    malformed_folder = delivery(4, "1,too,few")
    assert (run("validate", two_days[0]), run("validate", malformed_folder)) == (0, 1)
    assert (
        run("refresh-listed", malformed_folder, "scrape_products.csv.gz", "--no-copies")
        == 1
    )

    config = tmp_path / "checks.toml"
    config.write_text(
        '[checks.keyed]\ntable = "staging.stg_products"\nrule = "not_null"\n'
        'options = { column = "product_nk" }'
    )
    assert run("check", f"--config={config}", "--store-violations") == 1
    assert warehouse.database.read("violations.keyed").count() == 1
    assert run("restore", "2023-01-01") == 1
    assert run("restore", "2024-01-03") == run("check", f"--config={config}") == 0

    assert run("repair") == run("freeze", "2024") == 0
    assert (
        collect_price_history(warehouse.database.read(f"{HISTORY}_repaired"))
        == AFTER_PRICE_CHANGE
    )
    assert warehouse.database.read("core.products_eoy_2024").count() == 2

    capsys.readouterr()
    assert run("preview", RAW) == run("unused-folders") == 0
    stdout = capsys.readouterr().out
    assert "total_rows" in stdout and "/live/violations.keyed/" in stdout


def test_timezone_aware_run_time_is_rejected_before_loading(two_days, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "refresh",
                str(tmp_path / "warehouse"),
                two_days[0],
                "--run-time=2024-01-02T00:00Z",
            ]
        )
    assert not (tmp_path / "warehouse").exists()


def test_check_and_restore_sync_catalog_views(spark, run, delivery):
    assert (
        run(
            "refresh",
            delivery(1, make_scrape_record("", "2024-01-01")),
            "--no-checks",
            "--name=audit",
        )
        == 0
    )
    spark.sql("CREATE VIEW audit_core.of_an_analyst AS SELECT 1 AS one")

    assert run("check", "--store-violations", "--name=audit") == 1
    assert spark.table(f"audit_{QUALITY_REPORT}").filter("should_error").count() == 2
    assert spark.table("audit_violations.stg_product_nk_not_null").count() == 1

    assert run("restore", "2024-01-03", "--name=audit") == 0
    assert not spark.catalog.tableExists(f"audit_{QUALITY_REPORT}")
    assert not spark.catalog.tableExists("audit_violations.stg_product_nk_not_null")
    assert spark.table(f"audit_{RAW}").count() == 1
    assert spark.catalog.tableExists("audit_core.of_an_analyst")


def test_dev_run_does_not_modify_live_tables_or_backups(
    spark, run, warehouse, two_days, capsys
):
    assert run("refresh", two_days[0], "--dev") == 1
    assert run("refresh", two_days[0], "--no-checks", day=2) == 0
    tables_before = warehouse.database.tables(), warehouse.copies["eoy_2024"].tables()

    assert run("refresh", two_days[1], "--dev", "--no-checks", "--close-absent") == 0
    assert collect_price_history(
        spark.table(f"dev_products_{HISTORY}")
    ) == row_multiset(
        [("a", 1, JAN[1], JAN[2]), ("a", 2, JAN[2], None), ("b", 1, JAN[1], JAN[3])]
    )
    assert (
        warehouse.database.tables(),
        warehouse.copies["eoy_2024"].tables(),
    ) == tables_before

    capsys.readouterr()
    assert run("copies") == 0
    assert capsys.readouterr().out.split() == ["backup_20240102", "dev", "eoy_2024"]
    assert run("prototype", HISTORY, "rating", "DECIMAL(3,2)", "--copy=eoy_2024") == 0
    assert "rating" in capsys.readouterr().out


def test_reports_and_backfill_run_on_ingested_deliveries(
    spark, run, warehouse, two_days, tmp_path
):
    assert run("ingest", str(tmp_path / "landing")) == run("backfill") == 0
    assert (
        collect_price_history(warehouse.database.read(f"{HISTORY}_backfilled"))
        == AFTER_PRICE_CHANGE
    )

    warehouse.update_history(JAN[3])
    assert run("report", *REPORTS) == 0
    assert not any(
        spark.table(f"products_reports.{name}").isEmpty() for name in REPORTS
    )
    price_changes_df = spark.table("products_reports.price_changes")
    assert row_multiset(price_changes_df) == row_multiset(
        [("a", JAN[2], 1, "USD", 2, "USD", 2.0)]
    )


def test_report_is_published_when_another_report_fails(spark, run, two_days, tmp_path):
    assert run("ingest", str(tmp_path / "landing"), "--name=partly") == 0
    assert run("report", "merge_outcomes", "feed_quality", "--name=partly") == 1
    assert spark.table("partly_reports.feed_quality").count() == 2


def test_follow_streams_folder_into_each_target(spark, run, tmp_path):
    rows = [
        make_raw_row(
            0, JAN[day].date(), sku=key, price=str(day), scraped_at=str(JAN[day])
        )
        for key, day in [("a", 1), ("b", 1), ("a", 2)]
    ]
    folder = str(tmp_path / "arrivals")
    make_raw_df(spark, rows).write.parquet(folder)
    assert [
        run("follow", folder, target) for target in ("history", "current", "quality")
    ] == [0, 0, 0]

    assert (
        collect_price_history(spark.table(f"products_{HISTORY}")) == AFTER_PRICE_CHANGE
    )
    current_df = spark.table("products_core.current_products").select(
        "sku", "price", "first_seen_at"
    )
    assert row_multiset(current_df) == row_multiset(
        [("a", 2, JAN[1]), ("b", 1, JAN[1])]
    )
    assert row_multiset(
        spark.table("products_core.feed_quality").select("row_count")
    ) == row_multiset([(2,), (1,)])


def test_merge_and_rebuild_apply_custom_time_formats_after_ingest(
    spark, run, delivery, tmp_path
):
    delivery(
        1,
        make_scrape_record("a", "1704067200"),
        make_scrape_record("b", "01/02/2024"),
        make_scrape_record("c", "junk"),
    )
    options = ["--time-format=epoch", "--time-format=MM/dd/yyyy", "--name=stepwise"]
    assert run("ingest", str(tmp_path / "landing"), "--name=stepwise") == 0
    view = "stepwise_staging.stg_products"
    assert row_multiset(spark.table(view).select("updated_at")) == {(JAN[3],): 3}

    assert run("merge", *options) == 0
    assert not spark.catalog.tableExists(f"stepwise_{WINDOW_DIMENSION}")
    assert run("rebuild", *options) == 0
    expected = [("a", 1, JAN[1], None), ("b", 1, JAN[2], None), ("c", 1, JAN[3], None)]
    for name in (HISTORY, WINDOW_DIMENSION, SNAPSHOT_DIMENSION):
        assert collect_price_history(spark.table(f"stepwise_{name}")) == row_multiset(
            expected
        )
    assert row_multiset(spark.table(view).select("updated_at")) == row_multiset(
        (row[2],) for row in expected
    )


def test_validation_report_lists_all_files_without_truncation(
    spark, run, delivery, tmp_path, capsys
):
    names = [f"{'a_long_name_' * 5}{i:04}.csv" for i in range(1_001)]
    for name in names:
        folder = delivery(1, "1,too,few", name=name)
    assert run("validate", folder) == 1
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[1:] == [
        f"2024-01-01,{name},wrong_field_count,1" for name in names
    ]
    assert run("validate", f"{folder}/{names[0]}", f"--output={tmp_path}/report") == 1
    assert spark.read.parquet(f"{tmp_path}/report").first().file_name == names[0]
