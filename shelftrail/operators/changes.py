"""Change detection between scrapes, deliveries and point-in-time snapshots of the history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lag, struct, when

from shelftrail.execution import materialize
from shelftrail.functions import safe_divide
from shelftrail.functions.columns import as_literal
from shelftrail.model import Entity
from shelftrail.operators.history import get_latest_rows, valid_at
from shelftrail.operators.selection import filter_not_null
from shelftrail.operators.sequences import with_neighbors

PRICE_COLUMNS = ("old_price", "old_currency", "new_price", "new_currency")


def price_changes(scrapes: DataFrame, entity: Entity) -> DataFrame:
    """Return the scrapes whose price or currency differs from the key's last known price.

    Scrapes with a null price are skipped, so an outage is not reported as two changes.
    """
    key, time_col = entity.key, entity.updated_at
    lag_cols = {"old_price": "price", "old_currency": "currency"}
    is_changed = "NOT (old_price <=> price AND old_currency <=> currency)"
    keyed_df = filter_not_null(scrapes, key)
    tiebreak = _prune_tiebreak_attributes(entity, list(lag_cols.values())).tiebreak

    # Most scrapes repeat the previous price. Dropping them first leaves few rows to compare across
    # null-price gaps.
    candidates_df = materialize(
        with_neighbors(
            keyed_df, [key], [time_col], previous=lag_cols, tiebreak=tiebreak
        )
        .filter(f"price IS NOT NULL AND {is_changed}")
        .select(key, time_col, "price", "currency")
    )
    return (
        with_neighbors(candidates_df, [key], [time_col], previous=lag_cols)
        .filter(f"old_price IS NOT NULL AND {is_changed}")
        .withColumnsRenamed(
            {time_col: "changed_at", "price": "new_price", "currency": "new_currency"}
        )
        .select(key, "changed_at", *PRICE_COLUMNS, _price_ratio())
    )


def attribute_changes(scrapes: DataFrame, entity: Entity) -> DataFrame:
    """Build an audit trail with one row per attribute changed between consecutive scrapes."""
    key, time_col = entity.key, entity.updated_at
    lag_cols = {f"_old_{name}": name for name in (time_col, *entity.attributes)}
    fields = [
        f"'{name}', string(_old_{name}), string({name})" for name in entity.attributes
    ]
    is_unchanged = " AND ".join(f"_old_{name} <=> {name}" for name in entity.attributes)
    keyed_df = filter_not_null(scrapes, key)
    return (
        with_neighbors(
            keyed_df, [key], [time_col], previous=lag_cols, tiebreak=entity.tiebreak
        )
        .filter(f"_old_{time_col} IS NOT NULL AND NOT ({is_unchanged})")
        .selectExpr(
            key,
            f"{time_col} AS changed_at",
            f"stack({len(fields)}, {', '.join(fields)}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def detect_value_changes(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each key's value changes as `changed_at`, `old_<value_col>` and `new_<value_col>`.

    If a key has several values at the same timestamp, the lowest is used.
    """
    old_col = f"old_{value_col}"
    new_col = f"new_{value_col}"
    values_df = df.select(
        key, col(time_col).alias("changed_at"), col(value_col).alias(new_col)
    )
    lag_cols = {old_col: new_col, "_previous_at": "changed_at"}
    return (
        with_neighbors(
            values_df, [key], ["changed_at"], previous=lag_cols, tiebreak=[new_col]
        )
        .filter(f"_previous_at IS NOT NULL AND NOT {old_col} <=> {new_col}")
        .select(key, "changed_at", old_col, new_col)
    )


def delivery_changes(
    scrapes: DataFrame, entity: Entity, delivery: str, compare: Sequence[str]
) -> DataFrame:
    """Count the `added`, `removed`, `changed` and `unchanged` keys in each delivery.

    Each key's latest row is compared with its latest row in the previous delivery, using the
    `compare` columns.
    """
    # One row per key and delivery. The null-key row only ensures its delivery is in the result.
    latest_df = get_latest_rows(
        scrapes, _prune_tiebreak_attributes(entity, compare), delivery
    )
    key_window = Window.partitionBy(entity.key).orderBy(delivery)
    state = struct(*compare)
    last_seen_counts_df = (
        latest_df.select(
            delivery,
            col(entity.key).isNotNull().alias("keyed"),
            lag(delivery).over(key_window).alias("last_seen"),
            (lag(state).over(key_window) == state).alias("same"),
        )
        .groupBy(delivery, "last_seen")
        .agg(
            count_if("keyed").alias("keys"),
            expr("count_if(keyed AND same)").alias("same"),
        )
    )
    delivery_counts_df = last_seen_counts_df.groupBy(delivery).agg(
        F.sum("keys").alias("keys"),
        F.max(struct("last_seen", "keys", "same")).alias("recent"),
    )

    # The data is now aggregated to one row per delivery.
    delivery_window = Window.orderBy(delivery)
    in_previous_delivery = col("recent.last_seen") == lag(delivery).over(
        delivery_window
    )
    retained_count = when(in_previous_delivery, col("recent.keys")).otherwise(0)
    unchanged_count = when(in_previous_delivery, col("recent.same")).otherwise(0)
    return delivery_counts_df.select(
        delivery,
        (col("keys") - retained_count).alias("added"),
        (lag("keys", default=0).over(delivery_window) - retained_count).alias(
            "removed"
        ),
        (retained_count - unchanged_count).alias("changed"),
        unchanged_count.alias("unchanged"),
    )


def compare_prices_at(
    history_df: DataFrame, key: str, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Compare prices at two points in time, labeling each key 'added', 'dropped' or 'kept'.

    Overlapping versions are resolved by latest `valid_from`, then lowest price and currency. Both
    snapshots are computed in a single scan and aggregation.
    """

    def get_price_as_of(timestamp: datetime) -> Column:
        age = as_literal(timestamp) - col("valid_from")
        sort_key = struct(age, isnull("price"), "price", "currency")
        return F.min(when(valid_at(timestamp), sort_key))

    return (
        history_df.filter(
            col(key).isNotNull() & (valid_at(old_time) | valid_at(new_time))
        )
        .groupBy(key)
        .agg(
            get_price_as_of(old_time).alias("old"),
            get_price_as_of(new_time).alias("new"),
        )
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'kept' END"
            " AS status",
            *[f"{name.replace('_', '.')} AS {name}" for name in PRICE_COLUMNS],
        )
        .select("*", _price_ratio())
    )


def _price_ratio() -> Column:
    is_same_currency = col("old_currency") == col("new_currency")
    return when(is_same_currency, safe_divide("new_price", "old_price")).alias(
        "price_ratio"
    )


def _prune_tiebreak_attributes(entity: Entity, required_cols: Sequence[str]) -> Entity:
    """Drop attributes that only break ties between rows already equal on `required_cols`."""
    last_index = max(entity.attributes.index(name) for name in required_cols)
    return replace(entity, attributes=entity.attributes[: last_index + 1])
