"""Test cleaning, snapshots and dimensions using fixed cases and a row-by-row reference merge."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from shelftrail.model import Entity
from shelftrail.operators import dimensions, history
from shelftrail.operators.cleaning import stage_deliveries, stage_products
from shelftrail.quality.groups import check_single_current
from shelftrail.quality.ordering import check_no_overlaps
from shelftrail.sources.database import unused_folders
from shelftrail.sources.snapshots import update_history
from tests.feeds import make_raw_row, make_raw_df
from tests.support import row_multiset, table

ITEM = Entity("k", ("price",), prefer=("n",))
SCRAPE_SCHEMA = "n INT, k STRING, updated_at TIMESTAMP_NTZ, price INT"
RUN_TIME = datetime(2024, 2, 1)
T1, T2, T3 = (datetime(2024, 1, day) for day in (1, 2, 3))


def collect_versions(df):
    return row_multiset(df.select(*ITEM.version_columns))


def make_history_df(spark, rows):
    schema = "k STRING, price INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    return table(spark, schema, rows).selectExpr(
        "*",
        "valid_from AS updated_at",
        "valid_from AS version_updated_at",
        "'stored' AS scd_id",
    )


def merge_row_by_row(versions, scrapes):
    versions = list(versions)
    for key in {k for _, k, _, _ in scrapes} - {None}:
        latest_ts = max(t for _, k, t, _ in scrapes if k == key)
        price = min((n, p) for n, k, t, p in scrapes if (k, t) == (key, latest_ts))[1]
        if all(
            start < latest_ts
            for k, _, start, end in versions
            if k == key and end is None
        ):
            versions = [
                (*row[:3], row[3] or latest_ts) if row[0] == key else row
                for row in versions
            ]
            versions.append((key, price, latest_ts, None))
    return versions


def test_cleaning_fills_defaults_without_trimming(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(
                1,
                product_id="",
                sku=" s",
                gtin13="007",
                price="$5",
                currency="eur",
                title="",
            ),
            make_raw_row(
                2,
                uniq_id="u",
                currency="",
                availability="InStock",
                scraped_at="2024-01-02",
            ),
        ],
    )
    columns = "product_nk gtin13 title price currency availability updated_at loaded_at".split()
    assert row_multiset(
        stage_products(raw_df, RUN_TIME).select(*columns)
    ) == row_multiset(
        [
            (" s", "007", "", Decimal(5), "EUR", None, RUN_TIME, RUN_TIME),
            ("u", None, None, None, "USD", "instock", T2, RUN_TIME),
        ]
    )


def test_stage_deliveries_defaults_updated_at_to_next_midnight(spark):
    raw_df = make_raw_df(
        spark, [make_raw_row(0, date(2024, 1, 1)), make_raw_row(0, date(2024, 1, 2))]
    )
    assert row_multiset(stage_deliveries(raw_df).select("updated_at")) == row_multiset(
        [(T2,), (T3,)]
    )


def test_window_and_contiguous_dimensions(spark):
    rows = [
        (1, "A", T1, 10),
        (2, "A", T2, 12),
        (3, "A", T2, 9),
        (4, "A", T3, 12),
        (5, None, T1, 7),
    ]
    scrapes_df = table(spark, SCRAPE_SCHEMA, rows)
    window_df = dimensions.scd2_window(scrapes_df, ITEM, RUN_TIME)
    contiguous_df = dimensions.scd2_contiguous(scrapes_df, ITEM, RUN_TIME)

    null_key_row = (None, 7, T1, None)
    assert collect_versions(window_df) == row_multiset(
        [("A", 10, T1, T2), ("A", 12, T1, T3), ("A", 12, T2, None), null_key_row]
    )
    assert collect_versions(contiguous_df) == row_multiset(
        [("A", 10, T1, T2), ("A", 12, T2, T3), ("A", 12, T3, None), null_key_row]
    )
    assert check_no_overlaps(window_df, "k").count() == 4
    assert check_no_overlaps(contiguous_df, "k").isEmpty()
    for dimension_df in (window_df, contiguous_df):
        assert check_single_current(dimension_df, "k").isEmpty()
        assert dimension_df.select("version_sk").distinct().count() == 4


def test_reverting_to_earlier_values_starts_new_version(spark):
    prices = [None, None, 5, None]
    rows = [
        (0, "A", datetime(2024, 1, day), price)
        for day, price in enumerate(prices, start=1)
    ]
    t4 = datetime(2024, 1, 4)
    assert row_multiset(
        dimensions.collapse_unchanged_versions(table(spark, SCRAPE_SCHEMA, rows), ITEM)
    ) == row_multiset(
        [("A", None, T1, T3, 2), ("A", 5, T3, t4, 1), ("A", None, t4, None, 1)]
    )


@pytest.mark.parametrize("close_absent_at", [None, RUN_TIME])
def test_merge_accepts_only_newer_rows_and_is_idempotent(spark, close_absent_at):
    keys = ("newer", "same", "late", "absent", None)
    history_df = make_history_df(spark, [(key, 1, T2, None) for key in keys])
    rows = [
        ("newer", T3),
        ("same", T2),
        ("late", T1),
        ("new", T2),
        ("new", T3),
        (None, T3),
    ]
    scrapes_df = table(spark, SCRAPE_SCHEMA, [(0, key, ts, 2) for key, ts in rows])

    merged_df = history.snapshot_merge(
        history_df, scrapes_df, ITEM, close_absent_at=close_absent_at
    )
    assert collect_versions(merged_df) == row_multiset(
        [
            ("newer", 1, T2, T3),
            ("newer", 2, T3, None),
            ("same", 1, T2, None),
            ("late", 1, T2, None),
            ("absent", 1, T2, close_absent_at),
            ("new", 2, T3, None),
            (None, 1, T2, None),
        ]
    )
    remerged_df = history.snapshot_merge(
        merged_df, scrapes_df, ITEM, close_absent_at=close_absent_at
    )
    assert row_multiset(remerged_df) == row_multiset(merged_df)


@pytest.mark.usefixtures("either_way")
def test_incremental_and_bulk_merges_match_reference(spark, database):
    rng = random.Random(4)
    keys = ["hot"] * 20 + [None, *"abcdefghijklmnop"]

    def random_ts(max_day):
        return datetime(2024, 1, rng.randint(1, max_day))

    def random_scrape():
        return (
            rng.randint(0, 1),
            rng.choice([*keys, "q"]),
            random_ts(20),
            rng.randint(1, 9),
        )

    invalid_rows = [
        (rng.choice(keys), 0, random_ts(9), rng.choice([None, random_ts(9)]))
        for _ in range(300)
    ]
    batches = [[random_scrape() for _ in range(40)] for _ in range(4)]

    expected = invalid_rows
    database.replace("history", make_history_df(spark, invalid_rows))
    for batch in batches:
        expected = merge_row_by_row(expected, batch)
        update_history(database, "history", table(spark, SCRAPE_SCHEMA, batch), ITEM)
    assert collect_versions(database.read("history")) == row_multiset(expected)

    rows_with_day = [(*row, day) for day, batch in enumerate(batches) for row in batch]
    scrapes_df = table(spark, f"{SCRAPE_SCHEMA}, day INT", rows_with_day)
    bulk_df = history.snapshot_merge(
        make_history_df(spark, invalid_rows), scrapes_df, ITEM, delivery="day"
    )
    assert collect_versions(bulk_df) == row_multiset(expected)


def test_closed_versions_are_written_once(spark, database):
    def merge_and_get_paths(ts):
        update_history(
            database, "history", table(spark, SCRAPE_SCHEMA, [(0, "A", ts, 1)]), ITEM
        )
        paths_df = database.read("history").select("valid_from", "_metadata.file_path")
        return dict(paths_df.collect())

    merge_and_get_paths(T1)
    assert merge_and_get_paths(T2)[T1] == merge_and_get_paths(T3)[T1]


def test_unused_folders_lists_stale_open_partitions_but_not_closed_siblings(
    spark, database
):
    database.replace(
        "history", make_history_df(spark, [("A", 1, T1, None), ("B", 1, T1, None)])
    )
    published_folders = set()
    for ts in (T2, T3):
        published_folders |= set(database.table("history").folders)
        update_history(
            database, "history", table(spark, SCRAPE_SCHEMA, [(0, "A", ts, 1)]), ITEM
        )

    unused_paths = tuple(unused_folders([database]))
    reported_folders = {
        folder
        for folder in published_folders
        if database.path(folder).startswith(unused_paths)
    }
    current_folders = database.table("history").folders
    assert reported_folders == published_folders - set(current_folders)
    assert not any(
        database.path(folder).startswith(unused_paths) for folder in current_folders
    )


def test_update_history_reads_each_scrape_once(spark, database):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    scrapes_df = table(spark, SCRAPE_SCHEMA, [(0, key, T2, 2) for key in "ABC"])
    database.replace("history", make_history_df(spark, [("A", 1, T1, None)]))
    update_history(
        database, "history", scrapes_df.mapInArrow(count_rows, SCRAPE_SCHEMA), ITEM
    )
    assert rows_read.value == 3


def test_update_history_evolves_schema_for_new_attribute(spark, database):
    for ts in (T1, T2):
        update_history(
            database, "history", table(spark, SCRAPE_SCHEMA, [(0, "A", ts, 1)]), ITEM
        )
    with_rating_df = table(spark, f"{SCRAPE_SCHEMA}, rating INT", [(0, "A", T3, 1, 5)])
    update_history(
        database, "history", with_rating_df, Entity("k", ("price", "rating"))
    )
    assert row_multiset(
        database.read("history").select("valid_from", "valid_to", "rating")
    ) == row_multiset([(T1, T2, None), (T2, T3, None), (T3, None, 5)])


def test_repair_preserves_valid_history_and_fixes_invalid_history(spark):
    valid_rows = [("A", 1, T1, T3), ("A", 3, T3, None)]
    invalid_rows = [
        ("A", None, T1, None),
        ("A", 1, T1, T2),
        ("A", 3, T3, T1),
        (None, 1, T1, None),
    ]
    for rows in (valid_rows, invalid_rows):
        assert row_multiset(
            history.repair_history(make_history_df(spark, rows), ITEM)
        ) == row_multiset(valid_rows)


def test_state_as_of_includes_valid_from_and_excludes_valid_to(spark):
    history_df = make_history_df(
        spark, [("A", 1, T1, T2), ("A", 2, T2, T3), ("B", 3, T3, None)]
    )
    assert collect_versions(history.state_as_of(history_df, T2)) == row_multiset(
        [("A", 2, T2, T3)]
    )
