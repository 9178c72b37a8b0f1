"""Small synthetic test tables with deliberate data quality issues.

Values are sampled from small pools, so nulls, ties, duplicates and overlaps are common, and the
data is skewed towards one hot key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from shelftrail.sources.declared import SCHEMAS, source_path
from tests.support import arrow_table

KEYS = ["hot"] * 8 + [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "\U0001f4a1",
    "～",
    "b",
    "c",
    "d",
]
TEXTS = [
    None,
    "",
    " ",
    "\t",
    "NULL",
    "Steel saw",
    "HEAVY-DUTY stainless steel",
    "x\ny",
    "é",
    "é",
]
BRANDS = [
    None,
    "",
    "  ",
    "N/A",
    "3M",
    "3m",
    "A - B",
    "a_b",
    "Édo",
    "Édo",
    "\U0001f4a1",
    "TBD",
]
URLS = [
    None,
    "",
    "shop.example",
    "shop.example?next=/p/1",
    "android-app://m.shop.example/x",
    "https://shop.example:8080/p/1/?uid=41&id=&utm_source=a#b",
    "http://shop.example/go?to=https://other.example/&utm_medium=xutm_medium=y",
]
PRICES = [
    None,
    "",
    "0",
    "-5",
    ".5",
    "7.",
    "1.2.3",
    "$1,299.005",
    "10",
    "35",
    "510",
    "9" * 17,
    "?",
]
SKUS = [None, "", "1", "2.5", " -2.5 ", "1e3", "1e30", "SKU-1"]
STOCK_STATES = [None, "", "InStock", "in stock", "in-stock", "PREORDER"]
TIMES = [
    None,
    "",
    "junk",
    "2024-02-30",
    "2024-01-20",
    "2024-01-20Z",
    " 2024-01-20",
    "2024-01-20 10:00",
    "2024-01-20 24:00:00",
    "2024-01-20T10:00:00.123456789+02:00",
    "2023-03-12 02:30:00",
    "03/12/2023 02:30:00",
    "02/30/2024",
    "1/2/2024",
    "9999999999",
]
AMOUNTS = [None, Decimal("0.00"), Decimal("-1.50"), Decimal("9.99"), Decimal("1200.00")]
FLOATS = [None, 1.0, 1.00004, 1.00005, float("nan"), float("inf"), 1e30]
DEGREES = [None, 0.0, 45.5, -89.0, 179.0, float("nan"), float("-inf")]
DAYS = [date(2024, 1, day) for day in (17, 18, 19, 22, 30)]
TIMESTAMPS = [
    datetime(2021, 6, 1),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 31, 23),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2023, 12, 31, 23, 59, 59, 1),
    datetime(2024, 2, 29),
    *[datetime(2022, 1, 1) + timedelta(hours=900 * n) for n in range(20)],
]


def write_edge_case_tables(folder, seed, rows=300):
    """Write each declared source table to `folder` as Parquet. Use `rows=0` for empty tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_raw_product(_):
        valid_timestamp = f"2024-01-{rng.randint(10, 25)} 0{rng.randint(0, 5)}:00:00"
        scraped_at = choice([choice(TIMES), valid_timestamp])
        sku = choice([*SKUS, str(rng.randint(3, 900))])
        text_fields = [
            choice(URLS),
            choice(TEXTS),
            choice(TEXTS[:2]),
            choice(TEXTS[:3]),
        ]
        codes = [choice([None, "", "usd", "eur"]), choice(STOCK_STATES)]
        product_fields = [
            choice(KEYS),
            sku,
            choice([None, "", "007"]),
            choice(BRANDS),
            choice(PRICES),
        ]
        page_id = choice([None, "", "a", f"u{rng.randint(0, 900)}"])
        return (
            choice([None, 0, 1]),
            *text_fields,
            *product_fields,
            *codes,
            page_id,
            scraped_at,
            choice(DAYS),
        )

    def make_product_version(_):
        start = choice(TIMESTAMPS)
        end = choice([None, None, None, datetime(9999, 12, 31), *TIMESTAMPS])
        key = choice(
            [*KEYS, "gone", f"k{rng.randint(0, 20)}", f"k{rng.randint(0, 20)}"]
        )
        text_fields = [
            choice(URLS[:2]),
            choice(TEXTS),
            None,
            None,
            key,
            None,
            None,
            choice(BRANDS),
        ]
        offer_fields = [
            choice(AMOUNTS),
            choice(["USD", "EUR"]),
            choice([None, "instock"]),
            None,
        ]
        return (
            key,
            *text_fields,
            *offer_fields,
            choice([start, TIMESTAMPS[0]]),
            start,
            start,
            end,
            f"{key}{start}",
        )

    def make_v1_export(_):
        product_fields = [
            choice(KEYS[7:10]),
            choice([None, "", "1"]),
            choice(TEXTS[:2]),
            choice(BRANDS[:5]),
        ]
        return (
            *product_fields,
            choice(FLOATS),
            "USD",
            choice([None, True, False]),
            DAYS[0],
        )

    def make_v2_export(_):
        product_fields = [
            choice([None, -1]),
            choice(KEYS[7:10]),
            choice(BRANDS[:4] + ["new"]),
            choice(TEXTS[:2]),
        ]
        return (
            *product_fields,
            None,
            "USD",
            choice(FLOATS),
            choice([None, Decimal("4.50")]),
            DAYS[1],
        )

    def make_shipping_quote(index):
        quote_id = 2**63 - 1 if index == 0 else 2 * index + choice([0, 1])
        key_and_timestamp = [
            choice([*KEYS, "k1", "k2", "unknown"]),
            choice([None, *TIMESTAMPS]),
        ]
        quote_fields = [
            choice([None, "test", "TEST", "accepted", "expired"]),
            choice([None, 0, 3]),
        ]
        return (
            quote_id,
            *key_and_timestamp,
            *quote_fields,
            *rng.choices(AMOUNTS, k=4),
            *rng.choices(DEGREES, k=4),
        )

    def make_sku_block(index):
        lower_bound = choice([None, 50, 50, *rng.choices(range(900), k=5)])
        return (
            index,
            None,
            lower_bound,
            choice([None, (lower_bound or 0) + rng.randint(-1, 6)]),
        )

    row_factories = {
        "raw_products": make_raw_product,
        "product_snapshot": make_product_version,
        "export_products_v1": make_v1_export,
        "export_products_v2": make_v2_export,
        "shipping_quotes": make_shipping_quote,
        "sku_blocks": make_sku_block,
    }
    for name, make_row in row_factories.items():
        records = [make_row(index) for index in range(rows)]
        if records and name != "sku_blocks":
            records += rng.choices(records, k=rows // 10) + [choice(records)] * (
                rows // 2
            )
        rng.shuffle(records)
        pq.write_table(arrow_table(SCHEMAS[name], records), source_path(folder, name))
    return folder
