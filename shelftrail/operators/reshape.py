"""Aggregate, pivot, unpivot and union DataFrames of any schema."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ilike, like, lit, rlike, transform, when
from pyspark.sql.types import DataType, StructField

from shelftrail.functions import slugify
from shelftrail.functions.columns import ColumnOrName, as_column, as_literal
from shelftrail.operators.selection import column_values, columns_except, filter_rows

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": like,
    "ilike": ilike,
    "rlike": rlike,
}


def group_by_first_columns(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Aggregate by the table's first `n` columns."""
    if not 0 <= n <= len(df.columns):
        raise ValueError(f"cannot group by the first {n} of {len(df.columns)} columns")
    return df.groupBy(*map(as_column, df.columns[:n])).agg(*aggregates)


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    agg: str = "sum",
    cmp: str = "=",
    then_value: Any = 1,
    else_value: Any = 0,
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    slug: bool = False,
) -> DataFrame:
    """Pivot to one row per group and one aggregate column per value, counting rows by default.

    A row contributes `then_value` to every column whose value it matches under `cmp` (possibly
    several) and `else_value` to the others; both may be columns. Unlike Spark's built-in pivot, a
    cell with no matching rows is therefore 0. With `slug`, column names are made identifier-safe.
    """
    if cmp not in COMPARISONS:
        raise ValueError(f"cmp must be one of {', '.join(COMPARISONS)}, not {cmp!r}")
    group_cols = [as_column(name) for name in group_by]
    if not values:
        return df.select(*group_cols).distinct()

    names = [f"{prefix}{value}{suffix}" for value in values]
    names = _make_names_unique(
        _slugify_names(df.sparkSession, names) if slug else names, taken=group_by
    )
    then_expr = as_literal(then_value)
    else_expr = as_literal(else_value)
    case_exprs = [
        when(
            COMPARISONS[cmp](as_column(column), as_literal(value)), then_expr
        ).otherwise(else_expr)
        for value in values
    ]
    modifier = "DISTINCT " if distinct else ""
    return (
        df.select(
            *group_cols, *[expr.alias(f"_cell{i}") for i, expr in enumerate(case_exprs)]
        )
        .groupBy(*group_cols)
        .agg(
            *[
                F.expr(f"{agg}({modifier}_cell{i})").alias(name)
                for i, name in enumerate(names)
            ]
        )
    )


def pivot_dynamic(
    df: DataFrame, group_by: Sequence[str], column: ColumnOrName
) -> DataFrame:
    """Count rows per group, with one column per distinct non-null value, most frequent first.

    Columns are named after their value's slug, with a numeric suffix on collisions. Exceeding
    `spark.sql.pivotMaxValues` raises an error, so values are never silently dropped.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    value_rows = column_values(
        df, column, max_values + 1, where=as_column(column).isNotNull()
    ).collect()
    if len(value_rows) > max_values:
        raise ValueError(
            f"more than {max_values} values to pivot on; see spark.sql.pivotMaxValues"
        )
    values = [row.value for row in value_rows]
    group_cols = [as_column(name) for name in group_by]
    if not values:
        return df.select(*group_cols).distinct()
    names = _make_names_unique(
        _slugify_names(df.sparkSession, [str(value) for value in values]),
        taken=group_by,
    )
    # Spark's built-in pivot aggregates before pivoting, so more values add no per-row cost.
    projected_df = df.select(*group_cols, as_column(column).alias("_value"))
    pivoted_df = projected_df.groupBy(*group_cols).pivot("_value", values).count()
    return pivoted_df.toDF(*group_by, *names).fillna(0, names)


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column in a single scan, including null values.

    Columns in `keep` are retained as identifier columns and those in `remove` are dropped. Both
    are matched case-insensitively.
    """
    id_cols = [as_column(name) for name in keep]
    value_cols = columns_except(df, [*keep, *remove])
    cast_df = df.select(
        *id_cols, *[as_column(name).cast(cast_to).alias(name) for name in value_cols]
    )
    return cast_df.unpivot(
        id_cols, [as_column(name) for name in value_cols], field_name, value_name
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union tables by case-insensitive column name, recording each row's source in `source_column`.

    Columns appear in first-seen order and are null where a table lacks them. Each is cast to the
    first type seen unless `column_override` specifies another. `where` filters each input.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    included = {name.lower() for name in include}
    fields: dict[str, StructField] = {}
    for df in relations.values():
        for name in columns_except(df, exclude):
            if not included or name.lower() in included:
                fields.setdefault(name.lower(), df.schema[name])
    if not fields:
        raise ValueError(f"no columns to stack in the tables {list(relations)}")
    target_types = {name: field.dataType for name, field in fields.items()}
    target_types |= {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        source_fields = {field.name.lower(): field for field in df.schema}
        columns = [lit(source).alias(source_column)] if source_column else []
        for name, field in fields.items():
            source_field = source_fields.get(name)
            if source_field and (source_field.name, source_field.dataType) == (
                field.name,
                target_types[name],
            ):
                columns.append(as_column(source_field.name))
            else:
                value = as_column(source_field.name) if source_field else lit(None)
                columns.append(value.cast(target_types[name]).alias(field.name))
        return filter_rows(df, where).select(*columns)

    return reduce(
        DataFrame.union, [align_schema(source, df) for source, df in relations.items()]
    )


def _slugify_names(spark: SparkSession, names: Sequence[str]) -> list[str]:
    return (
        spark.sql("VALUES (0)").select(transform(lit(list(names)), slugify)).first()[0]
    )


def _make_names_unique(names: Sequence[str], taken: Sequence[str]) -> list[str]:
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        name = name or "_"
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
