"""Data quality checks for the product feed, snapshot history, shipping quotes and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from shelftrail.execution import materialize
from shelftrail.functions import natural_key, normalize_case
from shelftrail.functions.calendar import END_OF_TIME
from shelftrail.model import IDENTIFIERS, Entity
from shelftrail.operators.cleaning import fill_defaults
from shelftrail.operators.dimensions import scd2_window
from shelftrail.quality import groups, ordering, prices, rows, tables
from shelftrail.queries.common import (
    END_OF_TIME_SQL,
    RUN_TIME,
    RUN_TIME_SQL,
    STAGED_SQL,
    read_staged_products,
)
from shelftrail.queries.history import SCD2_WINDOW_SQL
from shelftrail.sources.declared import read_source

# The shop's valid availability values, and the placeholders scrapers use for a missing brand.
AVAILABILITIES = (
    "instock",
    "outofstock",
    "limitedavailability",
    "preorder",
    "discontinued",
)
PLACEHOLDER_BRANDS = ("Unbranded", "N/A", "unknown", "TBD")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose derived natural key is null."""
    raw_df = read_source(spark, data_dir, "raw_products")
    violations_df = rows.check_not_null(raw_df, natural_key(*IDENTIFIERS))
    return violations_df.select("delivered_on", "row_index", "url", "title")


CHECK_NOT_NULL_SQL = """
    SELECT delivered_on, row_index, url, title FROM raw_products
    WHERE concat(product_id, sku, uniq_id) = ''
"""


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose discount is negative or exceeds the item total."""
    quotes_df = read_source(spark, data_dir, "shipping_quotes")
    violations_df = rows.check_accepted_range(
        quotes_df, "discount", 0, col("item_total")
    )
    return violations_df.select("quote_id", "item_total", "discount")


CHECK_ACCEPTED_RANGE_SQL = """
    SELECT quote_id, item_total, discount FROM shipping_quotes
    WHERE discount < 0 OR discount > item_total
"""


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions with `valid_from >= valid_to` or a non-positive price."""
    rules = {
        "starts_before_end": rows.is_false("valid_from < valid_to"),
        "price_positive": rows.is_false("> 0", column="price"),
    }
    violations_df = rows.find_rule_violations(
        read_source(spark, data_dir, "product_snapshot"), rules
    )
    return violations_df.select(
        "rule_name", "product_nk", "valid_from", "valid_to", "price"
    )


CHECK_EXPRESSION_SQL = """
    SELECT 'starts_before_end' AS rule_name, product_nk, valid_from, valid_to, price
    FROM product_snapshot WHERE valid_from >= valid_to
    UNION ALL
    SELECT 'price_positive', product_nk, valid_from, valid_to, price
    FROM product_snapshot WHERE price <= 0
"""

DISPLAY_TEXT_COLUMNS = ("title", "description", "brand")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-null titles, descriptions and brands that are empty or contain only spaces."""
    raw_df = read_source(spark, data_dir, "raw_products")
    unpivoted_df = raw_df.unpivot(
        ["delivered_on", "row_index"], DISPLAY_TEXT_COLUMNS, "column_name", "text"
    )
    return (
        rows.check_not_empty_string(unpivoted_df, "text")
        .withColumn("fails_untrimmed", rows.is_empty("text", trim_whitespace=False))
        .drop("text")
    )


CHECK_NOT_EMPTY_STRING_SQL = " UNION ALL ".join(f"""
    SELECT delivered_on, row_index, '{name}' AS column_name, {name} = '' AS fails_untrimmed
    FROM raw_products WHERE replace({name}, ' ', '') = ''
    """ for name in DISPLAY_TEXT_COLUMNS)


def check_misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price strings that parse to a plausible but incorrect amount, with the reason.

    Checks on the cleaned price cannot detect these: '-5' and '10 - 20' parse as 5 and 1020.
    """
    raw_df = read_source(spark, data_dir, "raw_products")
    price_counts_df = raw_df.groupBy(col("price").alias("price_text")).agg(
        count("*").alias("n_records")
    )
    violations_df = prices.check_misread_prices(price_counts_df, "price_text")
    return violations_df.select("reason", "price_text", "n_records", "read_as")


_REASONS_SQL = " ".join(
    f"WHEN regexp_matches(price, $${pattern}$$) THEN '{reason}'"
    for reason, pattern in prices.REASON_PATTERNS.items()
)

CHECK_MISREAD_PRICES_SQL = f"""
    SELECT CASE WHEN number <> '' THEN 'other_amount' {_REASONS_SQL} ELSE 'not_an_amount' END
            AS reason,
        price AS price_text, n_records, read_as
    FROM (
        SELECT price, count(*) AS n_records,
            regexp_extract(price, $${prices.AMOUNT_PATTERN}$$, 1) AS number,
            try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS read_as,
            try_cast(regexp_replace(number, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS meant
        FROM raw_products GROUP BY price
    )
    WHERE read_as IS NOT NULL AND read_as IS DISTINCT FROM meant
"""


def check_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose `valid_from` differs from the scrape timestamp, `updated_at`."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    violations_df = rows.check_columns_equal(
        history_df, actual="valid_from", expected="updated_at"
    )
    return violations_df.select("product_nk", "scd_id", "valid_from", "updated_at")


CHECK_COLUMNS_EQUAL_SQL = """
    SELECT product_nk, scd_id, valid_from, updated_at FROM product_snapshot
    WHERE valid_from <> updated_at
"""


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder values found in the brand column."""
    raw_df = read_source(spark, data_dir, "raw_products")
    return groups.check_not_accepted_values(raw_df, "brand", PLACEHOLDER_BRANDS)


CHECK_NOT_ACCEPTED_VALUES_SQL = f"""
    SELECT DISTINCT brand AS value_field FROM raw_products WHERE brand IN {PLACEHOLDER_BRANDS}
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid availability values with their row counts."""
    raw_df = read_source(spark, data_dir, "raw_products")
    availability = normalize_case("availability", "lower")
    return groups.check_accepted_values(raw_df, availability, AVAILABILITIES)


CHECK_ACCEPTED_VALUES_SQL = f"""
    SELECT availability AS value_field, count(*) AS n_records FROM ({STAGED_SQL})
    WHERE availability NOT IN {AVAILABILITIES} GROUP BY availability
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate `scd_id` values in the history."""
    return groups.check_unique(
        read_source(spark, data_dir, "product_snapshot"), "scd_id"
    )


CHECK_UNIQUE_SQL = """
    SELECT scd_id AS unique_field, count(*) AS n_records FROM product_snapshot
    GROUP BY scd_id HAVING count(scd_id) > 1
"""


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (`product_nk`, `valid_from`) combinations in the history."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return groups.check_unique_combination(history_df, ["product_nk", "valid_from"])


CHECK_UNIQUE_COMBINATION_SQL = """
    SELECT product_nk, valid_from, count(*) AS n_records FROM product_snapshot
    GROUP BY ALL HAVING n_records > 1
"""


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that do not have exactly one current version."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return groups.check_single_current(history_df, "product_nk", isnull("valid_to"))


CHECK_SINGLE_CURRENT_SQL = """
    SELECT product_nk AS k, count(*) - count(valid_to) AS cnt FROM product_snapshot
    GROUP BY product_nk HAVING cnt <> 1
"""


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands whose barcode (`gtin13`) is null in every staged row."""
    return groups.check_at_least_one(
        read_staged_products(spark, data_dir), "gtin13", ["brand"]
    )


CHECK_AT_LEAST_ONE_SQL = f"""
    SELECT brand, count(*) AS row_count FROM ({STAGED_SQL})
    GROUP BY brand HAVING max(gtin13) IS NULL
"""


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose price is constant across their history."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return groups.check_not_constant(history_df, "price", ["product_nk"])


CHECK_NOT_CONSTANT_SQL = """
    SELECT product_nk, max(price) AS price FROM product_snapshot
    GROUP BY product_nk HAVING count(DISTINCT product_snapshot.price) = 1
"""


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (delivery date, brand) groups where fewer than 80% of rows have a barcode."""
    return groups.check_not_null_proportion(
        read_staged_products(spark, data_dir),
        "gtin13",
        at_least=0.8,
        group_by=["delivered_on", "brand"],
    )


CHECK_NOT_NULL_PROPORTION_SQL = f"""
    SELECT delivered_on, brand, count(gtin13) / count(*) AS not_null_proportion
    FROM ({STAGED_SQL}) GROUP BY ALL HAVING 5 * count(gtin13) < 4 * count(*)
"""


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose latest version is more than 30 days old as of `RUN_TIME`."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return groups.check_recency(
        history_df, "updated_at", "day", 30, RUN_TIME, group_by=["product_nk"]
    )


CHECK_RECENCY_SQL = f"""
    SELECT product_nk, max(updated_at) AS most_recent, {RUN_TIME_SQL} - INTERVAL 30 DAY AS threshold
    FROM product_snapshot GROUP BY product_nk HAVING most_recent < threshold
"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-test quotes whose `product_nk` has no matching current product."""
    violations_df = tables.check_relationships(
        read_source(spark, data_dir, "shipping_quotes"),
        read_source(spark, data_dir, "product_snapshot"),
        column="product_nk",
        field="product_nk",
        from_condition="quote_status <> 'test'",
        to_condition="valid_to IS NULL",
    )
    return violations_df.selectExpr("quote_id", "product_nk AS id")


CHECK_RELATIONSHIPS_SQL = """
    SELECT quote_id, product_nk AS id FROM shipping_quotes q
    WHERE product_nk IS NOT NULL AND quote_status <> 'test' AND NOT EXISTS (
        SELECT 1 FROM product_snapshot p WHERE p.product_nk = q.product_nk AND p.valid_to IS NULL
    )
"""


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per brand in the product exports before and after the migration."""
    return tables.check_equal_rowcount(
        *_read_exports(spark, data_dir), group_by=["brand"]
    )


CHECK_EQUAL_ROWCOUNT_SQL = """
    SELECT brand_a, brand_b, count_a, count_b, abs(count_a - count_b) AS diff_count
    FROM (SELECT brand AS brand_a, count(*) AS count_a FROM export_products_v1 GROUP BY ALL)
    FULL JOIN (SELECT brand AS brand_b, count(*) AS count_b FROM export_products_v2 GROUP BY ALL)
        ON brand_a = brand_b
"""


def check_equal_rowcount_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands whose row counts differ between exports, including those in only one."""
    counts_df = tables.check_equal_rowcount(
        *_read_exports(spark, data_dir), ["brand"], strict=True
    )
    return counts_df.filter("diff_count > 0").selectExpr(
        "coalesce(brand_a, brand_b) AS brand", "count_a", "count_b", "diff_count"
    )


CHECK_EQUAL_ROWCOUNT_STRICT_SQL = """
    SELECT coalesce(a.brand, b.brand) AS brand, coalesce(a.n, 0) AS count_a,
        coalesce(b.n, 0) AS count_b, abs(count_a - count_b) AS diff_count
    FROM (SELECT brand, count(*) AS n FROM export_products_v1 GROUP BY ALL) a
    FULL JOIN (SELECT brand, count(*) AS n FROM export_products_v2 GROUP BY ALL) b
        ON a.brand IS NOT DISTINCT FROM b.brand
    WHERE diff_count > 0
"""


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each product has fewer expired quotes than accepted quotes."""
    quotes_df = read_source(spark, data_dir, "shipping_quotes")
    return tables.check_fewer_rows_than(
        quotes_df.filter("quote_status = 'expired'"),
        quotes_df.filter("quote_status = 'accepted'"),
        group_by=["product_nk"],
    )


CHECK_FEWER_ROWS_THAN_SQL = """
    WITH counts AS (
        SELECT product_nk, quote_status, count(*) AS n FROM shipping_quotes GROUP BY ALL
    )
    SELECT a.product_nk AS product_nk_a, b.product_nk AS product_nk_b,
        a.n AS count_our_model, b.n AS count_comparison_model,
        if(a.n >= b.n, greatest(a.n - b.n, 1), 0) AS row_count_delta
    FROM (FROM counts WHERE quote_status = 'expired') a
    FULL JOIN (FROM counts WHERE quote_status = 'accepted') b ON a.product_nk = b.product_nk
"""


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between exports, ignoring floating-point error in prices."""
    compare_columns = ["product_id", "title", "brand", "currency", "price"]
    return tables.check_equality(
        *_read_exports(spark, data_dir), compare_columns, precision=4, whole_digits=20
    )


_COMPARED_SQL = """
    product_id, title, brand, currency, try_cast(CAST(price AS VARCHAR) AS DECIMAL(24,4)) AS price
"""

CHECK_EQUALITY_SQL = f"""
    WITH a AS (SELECT {_COMPARED_SQL} FROM export_products_v1),
    b AS (SELECT {_COMPARED_SQL} FROM export_products_v2)
    SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
"""


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands whose frequency differs between the two exports."""
    return tables.check_cardinality_equality(
        *_read_exports(spark, data_dir), "brand", "brand"
    )


CHECK_CARDINALITY_EQUALITY_SQL = """
    SELECT brand, num_rows FROM (
        SELECT brand, count(*) AS num_rows FROM export_products_v1 GROUP BY brand
        UNION ALL SELECT brand, count(*) FROM export_products_v2 GROUP BY brand
    )
    GROUP BY brand, num_rows HAVING count(*) = 1
"""


def check_no_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stored versions of a product with overlapping validity intervals."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return ordering.check_no_overlaps(history_df, "product_nk")


def overlapping_pairs_sql(versions: str) -> str:
    """Build DuckDB SQL that self-joins each product's versions to find overlaps."""
    return f"""
        WITH spans AS (
            SELECT product_nk AS k, valid_from, valid_to,
                coalesce(valid_to, {END_OF_TIME_SQL}) AS stop
            FROM ({versions})
        )
        SELECT k, x.valid_from AS vf, x.valid_to AS vt,
            y.valid_from AS other_vf, y.valid_to AS other_vt
        FROM spans x JOIN spans y USING (k)
        WHERE x.valid_from < y.stop AND y.valid_from < x.stop
            AND (x.valid_from <> y.valid_from OR x.stop <> y.stop)
    """


CHECK_NO_OVERLAPS_SQL = overlapping_pairs_sql("FROM product_snapshot")


def check_window_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping pairs in the window dimension, built from keys and timestamps only."""
    timestamps_df = read_staged_products(spark, data_dir).select(
        "product_nk", "updated_at"
    )
    versions_df = scd2_window(timestamps_df, Entity("product_nk"), RUN_TIME)
    intervals_df = materialize(
        versions_df.select("product_nk", "valid_from", "valid_to")
    )
    return ordering.check_no_overlaps(intervals_df, "product_nk")


CHECK_WINDOW_OVERLAPS_SQL = overlapping_pairs_sql(SCD2_WINDOW_SQL)


def check_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose interval is empty or not contiguous with the product's next one."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    bounded_df = fill_defaults(history_df, {"valid_to": END_OF_TIME})
    return ordering.check_exclusive_ranges(
        bounded_df, "valid_from", "valid_to", ["product_nk"], gaps="not_allowed"
    )


CHECK_HISTORY_GAPS_SQL = f"""
    SELECT *, lead(lower_bound) OVER (PARTITION BY product_nk ORDER BY lower_bound, upper_bound)
        AS next_lower_bound
    FROM (
        SELECT product_nk, valid_from AS lower_bound,
            coalesce(valid_to, {END_OF_TIME_SQL}) AS upper_bound
        FROM product_snapshot
    )
    QUALIFY lower_bound >= upper_bound OR upper_bound <> next_lower_bound
"""


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reserved SKU ranges that are invalid or overlap the next range in the table."""
    sku_blocks_df = read_source(spark, data_dir, "sku_blocks")
    return ordering.check_exclusive_ranges(sku_blocks_df, "lower_bound", "upper_bound")


CHECK_EXCLUSIVE_RANGES_SQL = """
    SELECT lower_bound, upper_bound, lead(lower_bound) OVER w AS next_lower_bound
    FROM sku_blocks WINDOW w AS (ORDER BY lower_bound, upper_bound, block_id)
    QUALIFY (
        lower_bound < upper_bound
        AND (lead(block_id) OVER w IS NULL OR upper_bound <= next_lower_bound)
    ) IS NOT TRUE
"""


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote IDs that are duplicates or follow a gap in the table-wide sequence."""
    quotes_df = read_source(spark, data_dir, "shipping_quotes")
    return ordering.check_sequential_values(quotes_df, "quote_id")


CHECK_SEQUENTIAL_VALUES_SQL = """
    SELECT quote_id, lag(quote_id) OVER (ORDER BY quote_id) AS previous_quote_id
    FROM shipping_quotes QUALIFY quote_id - 1 <> previous_quote_id
"""


def check_sequential_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery dates on which a product reappears after a gap in the feed."""
    keyed_df = read_staged_products(spark, data_dir).filter("product_nk IS NOT NULL")
    return ordering.check_sequential_values(
        keyed_df,
        "delivered_on",
        datepart="day",
        group_by=["product_nk"],
        ignore_repeats=True,
    )


CHECK_SEQUENTIAL_DAYS_SQL = f"""
    SELECT product_nk, delivered_on,
        lag(delivered_on) OVER (PARTITION BY product_nk ORDER BY delivered_on)
            AS previous_delivered_on
    FROM (SELECT DISTINCT product_nk, delivered_on FROM ({STAGED_SQL}) WHERE product_nk IS NOT NULL)
    QUALIFY delivered_on - previous_delivered_on <> 1
"""


def _read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_source(spark, data_dir, "export_products_v1"),
        read_source(spark, data_dir, "export_products_v2"),
    )
