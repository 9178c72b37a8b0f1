"""Helpers for building synthetic product feeds in tests."""

import csv
import gzip
import io

from shelftrail.model import FEED_TEXT_COLUMNS
from shelftrail.sources.declared import SCHEMAS
from tests.support import table

HEADER = ",".join(["index", *FEED_TEXT_COLUMNS])


def make_raw_row(row_index=0, delivered_on=None, **values):
    """Build a raw table row, with nulls for unspecified columns."""
    assert set(values) <= set(FEED_TEXT_COLUMNS)
    return (row_index, *[values.get(name) for name in FEED_TEXT_COLUMNS], delivered_on)


def make_raw_df(spark, rows):
    """Create a DataFrame from rows built by `make_raw_row`."""
    return table(spark, SCHEMAS["raw_products"], rows)


def csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    """Serialize the fields as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_scrape_record(product_id, scraped_at, price="1", index=0):
    """Build the CSV record for a single scrape."""
    return csv_line(
        make_raw_row(index, product_id=product_id, scraped_at=scraped_at, price=price)[
            :-1
        ]
    )


def write_feed_file(path, *records, header=HEADER, newline="\n"):
    """Write a feed file, compressed if its name ends in .gz, and return its folder."""
    content = "".join(record + newline for record in (header, *records)).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)
