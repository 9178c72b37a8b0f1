"""Reading and loading CSV files. Malformed records and files are made up for the tests."""

import csv
import os
import random
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from shelftrail.sources import feed, loads
from shelftrail.sources import records as grammar
from shelftrail.streaming.jobs import ingest_new_files
from tests.feeds import HEADER, csv_line, write_feed_file, make_scrape_record
from tests.support import row_multiset, explain_plan, settings

DAY = date(2024, 1, 27)
NEXT_DAY = date(2024, 1, 28)
VALID_RECORD = make_scrape_record("p", "2024-01-27")
MALFORMED_RECORDS = {
    "1,too,few": "wrong_field_count",
    f"{VALID_RECORD},": "wrong_field_count",
    "  ": "wrong_field_count",
    HEADER: "bad_row_index",
    make_scrape_record("p", "", index="1.0"): "bad_row_index",
    make_scrape_record("p", "", index=" 1"): "bad_row_index",
    make_scrape_record("p", "", index=2**63): "bad_row_index",
}


def loaded_files(database):
    return row_multiset(database.read("raw").select(*feed.FILE_ID_COLUMNS))


@pytest.fixture
def cut_files(spark, monkeypatch):
    """Lower the size limits so all but the smallest files are split into many blocks and chunks."""
    monkeypatch.setattr(grammar, "LINES_PER_CHUNK", 2)
    split_conf = {
        feed.SIZE_LIMIT_SETTING: "40",
        "spark.sql.files.maxPartitionBytes": "3000",
    }
    with settings(spark, split_conf):
        yield


@pytest.mark.parametrize("is_cut", [False, True])
@pytest.mark.parametrize(
    ("name", "quoting", "newline"),
    [
        ("plain.csv", csv.QUOTE_MINIMAL, "\n"),
        ("quoted [1] 100%+{a,b}.csv.gz", csv.QUOTE_ALL, "\n"),
        ("windows.csv", csv.QUOTE_MINIMAL, "\r\n"),
    ],
)
def test_fields_with_special_characters_round_trip(
    request, spark, tmp_path, name, quoting, newline, is_cut
):
    if is_cut:
        request.getfixturevalue("cut_files")
        request.getfixturevalue("split_hot_keys")
    rng = random.Random(1)
    tokens = [*'",\r\n\\ \t\0#é\U0001f4a1', "'", '""', "NULL", "null"]
    records = [
        [rng.choice(["", "NULL", "-7", "+7", str(2**63 - 1)])]
        + ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(13)]
        for _ in range(500)
    ]
    path = tmp_path / str(DAY) / name
    write_feed_file(
        path,
        *[csv_line(record, quoting) for record in records],
        header="x",
        newline=newline,
    )

    fields = [
        [None if field in ("", "NULL") else field for field in record]
        for record in records
    ]
    expected = [(index and int(index), *texts, DAY, name) for index, *texts in fields]
    scanned = feed.scan_csv(spark, [str(path)])
    assert ("Window" in explain_plan(scanned)) == is_cut
    assert row_multiset(feed.get_valid_records(scanned)) == row_multiset(expected)


@pytest.mark.parametrize(
    ("odd_record", "newline"),
    [
        (make_scrape_record("two\r\nlines", ""), "\n"),
        (make_scrape_record("two\r\nlines", ""), "\r\n"),
        (VALID_RECORD.replace("p", '3/4" pipe'), "\n"),
        (f"{VALID_RECORD}\r", "\n"),
        ('1,"never closed', "\n"),
    ],
)
def test_splitting_large_file_preserves_records(
    request, spark, tmp_path, odd_record, newline
):
    records = [
        VALID_RECORD,
        "",
        *MALFORMED_RECORDS,
        odd_record,
        make_scrape_record("a\n\nb", "c\nd"),
        VALID_RECORD,
    ]
    write_feed_file(
        tmp_path / "large.csv", *records, header='"a\nheader",x', newline=newline
    )
    write_feed_file(tmp_path / "small.csv", VALID_RECORD, header="x")
    unsplit_rows = row_multiset(feed.scan_csv(spark, [str(tmp_path)]))
    request.getfixturevalue("cut_files")
    assert row_multiset(feed.scan_csv(spark, [str(tmp_path)])) == unsplit_rows


def test_splitting_files_with_random_quotes_preserves_records(request, spark, tmp_path):
    rng = random.Random(2)
    for file_index in range(25):
        text = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\n", "\r", "a", "$"], k=8 * file_index**2
            )
        )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    unsplit_rows = row_multiset(
        feed.scan_csv(spark, [str(tmp_path)], "a STRING, b STRING")
    )
    request.getfixturevalue("cut_files")
    assert (
        row_multiset(feed.scan_csv(spark, [str(tmp_path)], "a STRING, b STRING"))
        == unsplit_rows
    )


@pytest.mark.parametrize("is_cut", [False, True])
@pytest.mark.parametrize(
    "load", [partial(loads.load_skip_errors, pattern=".*"), ingest_new_files]
)
def test_unusual_headers_file_names_and_malformed_rows_cause_no_data_loss(
    request, database, tmp_path, load, is_cut
):
    if is_cut:
        request.getfixturevalue("cut_files")
    headers = {
        "cr.csv": '"a\rb",c',
        "crlf.csv": '"a\r\nb",c',
        "empty.csv": "",
        "marked.csv": '\N{BYTE ORDER MARK}"a\n\n\n\nb",c',
        "_scrape_products.csv": HEADER,
        ".it's.csv.gz": HEADER,
        "_metadata": HEADER,
        "_a=1.csv": HEADER,
    }
    folder = tmp_path / "in" / str(DAY)
    wide_record = "," * 150_000
    for name, header in headers.items():
        write_feed_file(
            folder / name,
            make_scrape_record("1", "x"),
            wide_record,
            make_scrape_record("2", "y\r"),
            header=header,
        )
    crlf_path = tmp_path / "in" / "_late" / str(DAY) / "windows.csv"
    write_feed_file(
        crlf_path,
        make_scrape_record("1", "x"),
        wide_record,
        "",
        make_scrape_record("2", "y\r"),
        newline="\r\n",
    )
    load(database, "raw", str(tmp_path / "in"))

    names = [*headers, crlf_path.name]
    assert row_multiset(
        database.read("raw").select(*feed.FILE_ID_COLUMNS, "product_id", "scraped_at")
    ) == row_multiset(
        (DAY, name, *fields) for name in names for fields in [("1", "x"), ("2", "y\r")]
    )
    rejected = [(DAY, name, "wrong_field_count", wide_record) for name in names]
    assert row_multiset(database.read("raw_rejected")) == row_multiset(rejected)


@pytest.mark.parametrize("is_cut", [False, True])
def test_cr_is_record_delimiter_only_in_files_without_lf(
    request, spark, tmp_path, is_cut
):
    if is_cut:
        request.getfixturevalue("cut_files")
    write_feed_file(
        tmp_path / "classic.csv",
        make_scrape_record("1", ""),
        make_scrape_record("2", ""),
        newline="\r",
    )
    write_feed_file(tmp_path / "usual.csv", VALID_RECORD.replace("p", "a\rb"))
    scanned = feed.scan_csv(spark, [str(tmp_path)])
    assert row_multiset(scanned.select("product_id")) == row_multiset(
        [("1",), ("2",), ("a\rb",)]
    )


def test_malformed_hidden_file_aborts_strict_load_unless_skipped(
    spark, database, tmp_path
):
    write_feed_file(tmp_path / str(DAY) / "a.csv", VALID_RECORD)
    folder = write_feed_file(
        tmp_path / str(DAY) / "_scrape_products.csv", VALID_RECORD, "1,too,few"
    )
    with pytest.raises(loads.LoadAborted, match="_scrape_products.csv"):
        loads.load_abort_on_error(database, "raw", [folder])
    with settings(spark, {feed.SKIP_HIDDEN_SETTING: "true"}):
        assert loads.load_abort_on_error(database, "raw", [folder]) == 1
        with pytest.raises(loads.LoadAborted):
            loads.load_keys(database, "raw", folder, ["_scrape_products.csv"])


def test_files_are_identified_by_full_path_and_content(database, tmp_path):
    keys = [
        f"eu/{DAY}/p.csv",
        f"us/{DAY}/p.csv",
        "inbox/_p.csv.gz",
        "inbox/q 1+%20.csv",
    ]
    for key in keys:
        write_feed_file(tmp_path / key, VALID_RECORD)

    def load(*selected_keys):
        return loads.load_keys(database, "raw", str(tmp_path), selected_keys)

    assert (load(keys[0]), load(*keys)) == (1, 3)
    for key in keys:
        os.utime(tmp_path / key, (1, 1))
    assert load(*keys) == load(*keys) == 0
    write_feed_file(
        tmp_path / keys[0], make_scrape_record("p", "2024-01-27", price="2")
    )
    assert (load(*keys), load(*keys)) == (1, 0)


def test_lenient_load_resets_load_history(database, tmp_path):
    first, second = (
        write_feed_file(tmp_path / d / "scrape_products.csv", VALID_RECORD)
        for d in "ab"
    )
    loads.load_abort_on_error(database, "raw", [first])
    loads.load_skip_errors(database, "raw", second)
    assert [
        loads.load_abort_on_error(database, "raw", [f]) for f in (second, first)
    ] == [0, 1]


@pytest.mark.usefixtures("cut_files")
def test_oversized_record_is_rejected_without_reassembly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grammar, "MAX_RECORD_BYTES", 100)
    scanned = feed.scan_csv(
        spark,
        [
            write_feed_file(
                tmp_path / "a.csv", make_scrape_record("line\n" * 30, ""), VALID_RECORD
            )
        ],
    )
    assert row_multiset(
        feed.get_valid_records(scanned).select("product_id")
    ) == row_multiset([("p",)])
    fragments = [row.record for row in scanned.filter("error = 'too_long'").collect()]
    assert "".join(fragments).count("line") == 30 and max(map(len, fragments)) < 100


@pytest.mark.usefixtures("cut_files")
def test_scan_accepts_custom_schema_and_partitions_large_file(spark, tmp_path):
    folder = write_feed_file(
        tmp_path / "rates.csv", *["2024-01-01,1.5"] * 500, "soon,2", header="day,rate"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = feed.scan_csv(spark, [folder], "day DATE, rate DOUBLE")
        assert records.selectExpr("spark_partition_id()").distinct().count() > 4
    assert row_multiset(
        records.groupBy("day", "rate", "error", "record").count()
    ) == row_multiset(
        [(date(2024, 1, 1), 1.5, None, None, 500), (None, 2.0, "bad_day", "soon,2", 1)]
    )


def test_rejected_records_are_counted_per_file_and_reason(spark, tmp_path):
    write_feed_file(
        tmp_path / str(DAY) / "a.csv", VALID_RECORD, "", "1,few", "1,few", HEADER
    )
    write_feed_file(tmp_path / str(DAY) / "sound.csv", VALID_RECORD)
    write_feed_file(
        tmp_path / str(NEXT_DAY) / "a.csv", "," * 13 + '"never closed', VALID_RECORD
    )
    assert row_multiset(
        feed.count_rejected_records(feed.scan_csv(spark, [str(tmp_path)]))
    ) == row_multiset(
        [
            (DAY, "a.csv", "wrong_field_count", 2),
            (DAY, "a.csv", "bad_row_index", 1),
            (NEXT_DAY, "a.csv", "unclosed_quote", 1),
        ]
    )


def test_very_wide_record_does_not_affect_other_records(spark, tmp_path):
    records = feed.scan_csv(
        spark, [write_feed_file(tmp_path / "a.csv", "," * 500_000, VALID_RECORD)]
    )
    assert row_multiset(records.select("error")) == row_multiset(
        [("wrong_field_count",), (None,)]
    )


def test_delivery_date_falls_back_to_mtime_outside_dated_folder(spark, tmp_path):
    path = tmp_path / "2020-01-01" / "inbox" / "2021-01-01.csv"
    write_feed_file(path, VALID_RECORD)
    mtime = datetime(2024, 1, 27, 12, tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
    assert feed.scan_csv(spark, [str(tmp_path)]).first().delivered_on == DAY


def test_lenient_load_overwrites_table_and_reports_every_file(database, tmp_path):
    landing = tmp_path / "landing"
    previous_landing = write_feed_file(
        tmp_path / "earlier" / "scrape_products.csv", VALID_RECORD, "junk"
    )
    assert (
        loads.load_skip_errors(
            database, "raw", previous_landing, pattern="no such name"
        )
        == 0
    )
    assert loads.load_skip_errors(database, "raw", previous_landing) == 1

    write_feed_file(
        landing / str(DAY) / "scrape_products.csv.gz",
        VALID_RECORD,
        "",
        *MALFORMED_RECORDS,
        VALID_RECORD,
    )
    write_feed_file(landing / str(NEXT_DAY) / "scrape_products.csv.gz")
    (landing / str(DAY) / "Scrape_Products.gz").write_text(
        "not gzip, so it must not be opened"
    )
    loads.load_skip_errors(database, "raw", str(landing))

    assert loaded_files(database) == row_multiset([(DAY, "scrape_products.csv.gz")] * 2)
    assert row_multiset(
        database.read("raw_rejected").select("record", "error")
    ) == row_multiset(MALFORMED_RECORDS.items())
    assert row_multiset(
        loads.load_report(database, "raw", str(landing))
    ) == row_multiset(
        [
            (DAY, "scrape_products.csv.gz", True, 2, 3, 4),
            (NEXT_DAY, "scrape_products.csv.gz", True, 0, 0, 0),
            (DAY, "Scrape_Products.gz", False, 0, 0, 0),
        ]
    )


@pytest.mark.parametrize("record", MALFORMED_RECORDS)
def test_one_malformed_record_aborts_a_strict_load(database, tmp_path, record):
    loads.load_abort_on_error(
        database, "raw", [write_feed_file(tmp_path / str(DAY) / "a.csv", VALID_RECORD)]
    )
    write_feed_file(tmp_path / str(NEXT_DAY) / "good.csv", VALID_RECORD)
    folder = write_feed_file(tmp_path / str(NEXT_DAY) / "bad.csv", VALID_RECORD, record)
    with pytest.raises(
        loads.LoadAborted, match=f"{MALFORMED_RECORDS[record]} in {NEXT_DAY}/bad.csv"
    ):
        loads.load_abort_on_error(database, "raw", [folder])
    assert loaded_files(database) == row_multiset([(DAY, "a.csv")])


def test_load_keys_appends_only_listed_files_and_is_idempotent(database, tmp_path):
    for key in (f"{DAY}/a*.csv", f"{DAY}/ab.csv", f"{NEXT_DAY}/a*.csv"):
        write_feed_file(tmp_path / key, VALID_RECORD)
    write_feed_file(tmp_path / f"{DAY}/header_only.csv")

    def load(*keys):
        return loads.load_keys(database, "raw", str(tmp_path), keys)

    assert load(f"{DAY}/a*.csv", f"{DAY}/a*.csv") == 1
    assert load(f"{DAY}/a*.csv", f"{NEXT_DAY}/a*.csv") == 1
    assert load(f"{NEXT_DAY}/a*.csv") == load(f"{DAY}/header_only.csv") == load() == 0
    with pytest.raises(AnalysisException):
        load(f"{DAY}/ab.csv", f"{DAY}/missing.csv")
    with pytest.raises(LookupError, match="_missing"):
        load(f"{DAY}/ab.csv", f"{DAY}/_missing.csv")
    assert loaded_files(database) == row_multiset(
        [(DAY, "a*.csv"), (NEXT_DAY, "a*.csv")]
    )
