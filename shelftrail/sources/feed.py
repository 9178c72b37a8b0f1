"""Read plain or compressed CSV feed files with a fixed schema.

File names can repeat, so files are identified by name and delivery date. The date comes from the
parent folder's suffix (`.../2024-01-27/products.csv`), falling back to the modification date.
All files are included by default, even those whose names Spark treats as hidden.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr
from pyspark.sql.types import IntegralType, StringType, StructType

from shelftrail.execution import run_in_parallel, new_temp_path
from shelftrail.functions.columns import quoted, create_literal_df, text_sql
from shelftrail.sources import records
from shelftrail.sources.declared import FEED_SCHEMA
from shelftrail.sources.files import HIDDEN_NAME_PATTERN, Folder, literal_path

FILE_ID_COLUMNS = ("delivered_on", "file_name")
LISTING_SCHEMA = "path STRING, length BIGINT, modified_ms BIGINT"
STRUCTURAL_ERRORS = ("too_long", "unclosed_quote", "wrong_field_count")

# Empty fields and this marker are parsed as null, whether quoted or not.
NULL_TEXT = "NULL"

# Files up to this size are read whole by a single task. Larger files are read in chunks.
SIZE_LIMIT_SETTING = "spark.shelftrail.maxUncutFileBytes"
SIZE_LIMIT = 64 * 2**20

# For these extensions, estimate the uncompressed size as the file size times COMPRESSION_RATIO.
COMPRESSED_FILE_PATTERN = re.compile(
    r".*\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)", re.DOTALL | re.IGNORECASE
)
COMPRESSION_RATIO = 32

# Set to true if in-progress uploads use file names that start with '_' or '.'.
SKIP_HIDDEN_SETTING = "spark.shelftrail.skipHiddenFiles"

_PATH_SQL = (
    "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
)
_FILE_ID_SQL = (
    r"""coalesce(
        try_cast(nullif(regexp_extract(path, r'(\d{4}-\d\d-\d\d)/[^/]*\z'), '') AS DATE),
        date(timestamp_millis(modified_ms))
    ) AS delivered_on""",
    "substring_index(path, '/', -1) AS file_name",
)


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str = FEED_SCHEMA,
    which_files: Column | str = "true",
) -> DataFrame:
    """Read CSV records from files and folders, skipping headers and mapping fields by position.

    Returns the schema columns, `delivered_on`, `file_name` and, for malformed records, `error` and
    the raw `record`. The error is 'wrong_field_count', 'bad_<column>', 'unclosed_quote' or
    'too_long'. `which_files` is a filter on the columns returned by `list_files`.
    """
    return scan_files(list_files(spark, paths).filter(which_files), schema).drop(
        "_path", "_hash"
    )


def scan_matching_files(
    spark: SparkSession, folder: str, pattern: str, schema: str = FEED_SCHEMA
) -> DataFrame:
    """Run `scan_csv` on files whose names fully match a regex. Other files are never opened."""
    return scan_csv(spark, [folder], schema, which_files=name_matches(pattern))


def scan_files(files_df: DataFrame, schema: str = FEED_SCHEMA) -> DataFrame:
    """Scan files from `list_files` like `scan_csv`, adding the record `_hash` and source `_path`.

    The paths are collected because Spark needs them on the driver to plan the read.
    """
    spark = files_df.sparkSession
    small_files = []
    large_files = []
    size_limit = int(spark.conf.get(SIZE_LIMIT_SETTING, str(SIZE_LIMIT)))
    for file in set(files_df.select("path", "length", "modified_ms").collect()):
        estimated_size = file.length * (
            COMPRESSION_RATIO if COMPRESSED_FILE_PATTERN.fullmatch(file.path) else 1
        )
        (large_files if estimated_size > size_limit else small_files).append(file)
    records_df = records.extract_records_from_files(
        _read_text(spark, small_files, wholetext=True)
    )
    if large_files:
        records_df = records_df.unionByName(
            records.extract_records_from_lines(
                _read_text(spark, large_files, lineSep="\n")
            )
        )
    return _parse_records(records_df, StructType.fromDDL(schema))


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List non-empty files (`LISTING_SCHEMA` plus `FILE_ID_COLUMNS`) without opening them."""
    visible_paths = [
        path for path in paths if not HIDDEN_NAME_PATTERN.search(path.rstrip("/"))
    ]
    hidden_df = create_literal_df(spark, LISTING_SCHEMA, hidden_files(spark, paths))
    listing_dfs = [hidden_df]
    if visible_paths:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = reader.load([literal_path(path) for path in visible_paths])
        files_df = files_df.selectExpr(
            f"{_PATH_SQL} AS path", "length", "unix_millis(modificationTime)"
        )
        listing_dfs.append(files_df.join(hidden_df, "path", "left_anti"))
    return (
        reduce(DataFrame.union, listing_dfs)
        .filter("length > 0")
        .selectExpr("*", *_FILE_ID_SQL)
    )


def hidden_files(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[str, int, int]]:
    """Return `LISTING_SCHEMA` rows for files Spark hides. Explicitly named ones are never skipped."""
    if spark.conf.get(SKIP_HIDDEN_SETTING, "false").lower() == "true":
        paths = [path for path in paths if HIDDEN_NAME_PATTERN.search(path.rstrip("/"))]
    return sorted(
        {file for path in paths for file in Folder(spark, path).hidden_files()}
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that ingest every new file under the source folder, recursively.

    By default, Spark ignores files a week older than the newest one, such as a late backfill.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def any_file_matches(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether `folder` exists and has a non-empty file whose name fully matches a regex."""
    if not Folder(spark, folder).exists():
        return False
    return not list_files(spark, [folder]).filter(name_matches(pattern)).isEmpty()


def name_matches(pattern: str) -> Column:
    """Return a predicate that checks whether `file_name` fully matches a regex."""
    return col("file_name").rlike(rf"\A(?:{pattern})\z")


def get_valid_records(scanned_df: DataFrame) -> DataFrame:
    """Return the well-formed records from a scan, including their source file columns."""
    return scanned_df.filter("error IS NULL").drop("error", "record")


def count_rejected_records(scanned_df: DataFrame) -> DataFrame:
    """Count a scan's malformed records (`n_records`) by file and `error`."""
    malformed_df = scanned_df.filter("error IS NOT NULL")
    return malformed_df.groupBy(*FILE_ID_COLUMNS, "error").agg(
        count("*").alias("n_records")
    )


def _read_text(
    spark: SparkSession, files: Sequence[Row], **options: str | bool
) -> DataFrame:
    """Read files as text, adding each file's `_path` and `FILE_ID_COLUMNS`.

    Spark readers skip hidden files, so these are copied to a shared staging folder first.
    """
    if not files:
        return create_literal_df(
            spark, "value STRING, _path STRING, delivered_on DATE, file_name STRING"
        )
    paths = [file.path for file in files if not HIDDEN_NAME_PATTERN.search(file.path)]
    origin_expr = (
        f"named_struct('path', {_PATH_SQL}, 'modified_ms', unix_millis(modified))"
    )
    if files_to_stage := [
        file for file in files if HIDDEN_NAME_PATTERN.search(file.path)
    ]:
        staging_folder = Folder(spark, new_temp_path(spark, "staged"))
        prefix = staging_folder.uri.rpartition("/")[2]
        codec_matches = [
            COMPRESSED_FILE_PATTERN.fullmatch(file.path) for file in files_to_stage
        ]
        staged_names = [
            f"{prefix}-{i}.{match[1] if match else 'csv'}"
            for i, match in enumerate(codec_matches)
        ]
        copies = list(zip(files_to_stage, staged_names))
        run_in_parallel(
            spark,
            [partial(staging_folder.copy_in, file.path, name) for file, name in copies],
        )
        paths += map(staging_folder.resolve, staged_names)
        origin_entries = ", ".join(
            f"'{name}', named_struct('path', {text_sql(f.path)}, 'modified_ms', {f.modified_ms}L)"
            for f, name in copies
        )
        origin_expr = f"coalesce(try_element_at(map({origin_entries}), _metadata.file_name), {origin_expr})"
    return (
        spark.read.text(
            sorted(map(literal_path, paths)), recursiveFileLookup=True, **options
        )
        .selectExpr("value", "_metadata.file_modification_time AS modified")
        .selectExpr("value", f"{origin_expr} AS origin")
        .select("value", "origin.*")
        .selectExpr("value", "path AS _path", *_FILE_ID_SQL)
    )


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    column_names = [quoted(name) for name in schema.names]
    file_columns = [*FILE_ID_COLUMNS, "_path"]
    structural_error_expr = f"""CASE
        WHEN is_piece THEN 'too_long'
        WHEN element_at(fields, -1) RLIKE {text_sql(records.UNCLOSED_FIELD_PATTERN)} THEN 'unclosed_quote'
        WHEN size(fields) <> {len(column_names)} THEN 'wrong_field_count' END"""
    null_markers = ", ".join(map(text_sql, ["", '""', NULL_TEXT, f'"{NULL_TEXT}"']))
    text_exprs = []
    cast_exprs = []
    error_exprs = ["_error"]
    for index, (name, field) in enumerate(zip(column_names, schema)):
        raw_expr = f"get(fields, {index})"
        text_exprs.append(
            f"if({raw_expr} IN ({null_markers}), NULL, {records.unquote_sql(raw_expr)}) AS {name}"
        )
        cast_expr = f"try_cast({name} AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, IntegralType):
            cast_expr = rf"if({name} RLIKE r'^[+-]?\d+\z', {cast_expr}, NULL)"
        if not isinstance(field.dataType, StringType):
            error_code = text_sql(f"bad_{field.name}")
            error_exprs.append(
                f"if({name} IS NOT NULL AND {cast_expr} IS NULL, {error_code}, NULL)"
            )
        cast_exprs.append(f"{cast_expr} AS {name}")

    # `explode` blocks predicate pushdown, so each record is split once regardless of downstream use.
    split_df = records_df.withColumn(
        "fields", explode(array(records.split_fields("record")))
    )
    return (
        split_df.selectExpr(
            *text_exprs,
            *file_columns,
            "record AS _record",
            f"{structural_error_expr} AS _error",
        )
        .withColumn("_error", expr(f"coalesce({', '.join(error_exprs)})"))
        .selectExpr(
            *cast_exprs,
            *FILE_ID_COLUMNS,
            "_error AS error",
            "if(_error IS NULL, NULL, _record) AS record",
            "_path",
            "xxhash64(_record) AS _hash",
        )
    )
