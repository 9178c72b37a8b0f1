"""Parse CSV records, either from whole files or from chunks of lines.

A record ends at an LF or CRLF outside quotes. A field is quoted only if it starts with a quote;
anywhere else a quote is a literal character. If a file would otherwise be a single line, carriage
returns are treated as line feeds.

Spark's CSV reader is not used: it infers the line ending from the header, treats the first
non-empty record as the header, fails a whole file on one very wide record, and reads each file in
a single task. Here the header is identified by position, and file size affects only the query plan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?)?+[^,\n]*+'
RECORD_PATTERN = rf"(?!\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\n?"
UNCLOSED_FIELD_PATTERN = rf"\A{_QUOTED_PREFIX_PATTERN}\z"

LINES_PER_CHUNK = 2_048

# Longer records (e.g. after an unclosed quote) do not fit in a task and are rejected in fragments.
MAX_RECORD_BYTES = 256 * 2**20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_fields(record: str) -> Column:
    """Split a record into fields, keeping their enclosing quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1)


def unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a field from `split_fields`."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unquoted}, {field})"""


def extract_records_from_files(files: DataFrame) -> DataFrame:
    """Extract each non-empty `record` after the header from a text scan with one `value` per file.

    Other columns are preserved, and `is_piece` is always false. No shuffle is needed.
    """
    text = col("value")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    text = _normalize_line_endings(
        text, expr(r"instr(value, '\n') IN (0, length(value))")
    )
    records = files.select(
        *_file_columns(files), posexplode(_split_records(text)).alias("place", "text")
    )
    return _to_nonempty_records(
        records.filter("place > 0").drop("place"), is_piece=lit(False)
    )


def extract_records_from_lines(lines: DataFrame) -> DataFrame:
    """Like `extract_records_from_files`, but for a splittable scan with one `value` per line.

    A task that starts mid-file cannot know whether it is inside quotes. Each chunk of lines is
    therefore parsed from both start states, and a window over one summary row per chunk selects
    the correct one. The text is shuffled once; only records that span chunks are shuffled again.
    """
    file_cols = _file_columns(lines)
    chunks = _group_lines_into_chunks(lines, file_cols)
    start_states = _compute_chunk_start_states(chunks, file_cols)
    is_single_line = expr(r"is_only_chunk AND NOT contains(value, '\n')")
    parsed_chunks = (
        chunks.join(start_states, [*file_cols, "chunk"])
        .withColumn("value", _normalize_line_endings(col("value"), is_single_line))
        .select(
            *start_states.columns,
            explode(array(_split_chunk(col("is_inside")))).alias("parts"),
        )
    )
    parts = parsed_chunks.selectExpr(
        *start_states.columns,
        "size(parts) AS count",
        "posexplode(parts) AS (place, text)",
    ).filter("endings_before + place > 0")
    is_continuation = expr("is_inside AND place = 0")
    is_incomplete = expr("place = count - 1")
    complete = parts.filter(~is_continuation & ~is_incomplete).select(
        *file_cols, "text"
    )

    # Strip the opening quote and the end sentinel added by `_split_chunk`.
    quote_len = is_continuation.cast("int")
    sentinel_len = is_incomplete.cast("int")
    fragments = parts.filter(is_continuation | is_incomplete).select(
        *file_cols,
        "chunk",
        expr("endings_before + least(place, 1) AS number"),
        substring(
            "text", 1 + quote_len, length("text") - quote_len - sentinel_len
        ).alias("text"),
    )
    reassembled = _reassemble_records(fragments.filter("text <> ''"), file_cols)
    return _to_nonempty_records(complete, lit(False)).unionByName(
        _to_nonempty_records(reassembled, col("is_piece"))
    )


def _normalize_line_endings(text: Column, is_single_line: Column) -> Column:
    return when(is_single_line, replace(text, lit("\r"), lit("\n"))).otherwise(text)


def _split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def _split_chunk(in_quotes: Column) -> Column:
    """Split a chunk into records. The last element is any incomplete record plus a `$` sentinel."""
    return _split_records(
        concat(when(in_quotes, '"').otherwise(""), "value", lit("\n$"))
    )


def _file_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "value"]


def _group_lines_into_chunks(lines: DataFrame, file: list[str]) -> DataFrame:
    """Concatenate consecutive lines into one `value` per `chunk`, a key that sorts in file order.

    Each task reads its file split in order, so line numbering is deterministic across retries.
    """
    chunk = struct("block", expr(f"line DIV {LINES_PER_CHUNK} AS number")).alias(
        "chunk"
    )
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    return (
        lines.selectExpr("*", "_metadata.file_block_start AS block")
        .withColumn("line", monotonically_increasing_id())
        .groupBy(*file, chunk)
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )


def _compute_chunk_start_states(chunks: DataFrame, file: list[str]) -> DataFrame:
    """Compute whether each chunk starts inside quotes and how many earlier chunks end a record."""

    def summarize_parse(parts: Column) -> Column:
        ends_in_quotes = element_at(parts, -1) != "$"
        ends_record = size(parts) > 1
        return struct(
            ends_in_quotes.cast("int").alias("inside"), ends_record.alias("ends")
        )

    transitions = transform(
        array(_split_chunk(lit(False)), _split_chunk(lit(True))), summarize_parse
    )
    file_window = Window.partitionBy(*file)
    preceding_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_if_unquoted = col("tried")[0].inside
    end_if_quoted = col("tried")[1].inside
    # A chunk preserves, flips or resets the quote state, so count the flips since the last reset.
    flips_at_reset = last(
        when(end_if_unquoted == end_if_quoted, col("flips")), ignorenulls=True
    )
    starts_in_quotes = (
        col("flips") - zeroifnull(flips_at_reset.over(preceding_window))
    ) % 2 == 1
    ends_record = col("tried")[col("is_inside").cast("int")].ends
    return (
        chunks.select(*file, "chunk", transitions.alias("tried"))
        .withColumn("flips", zeroifnull(F.sum(end_if_unquoted).over(preceding_window)))
        .withColumn("is_inside", starts_in_quotes)
        .withColumn("endings_before", count_if(ends_record).over(preceding_window))
        .withColumn("is_only_chunk", count("*").over(file_window) == 1)
        .drop("tried", "flips")
    )


def _reassemble_records(fragments: DataFrame, file: list[str]) -> DataFrame:
    """Concatenate fragments with the same record `number`, unless they exceed the size limit."""
    record_key = [*file, "number"]
    is_too_long = F.sum(octet_length("text")) > MAX_RECORD_BYTES
    size_flags = fragments.groupBy(*record_key).agg(is_too_long.alias("is_piece"))
    sorted_fragments = sort_array(collect_list(struct("chunk", "text")))["text"]
    return (
        fragments.join(size_flags, record_key)
        .groupBy(*record_key, "is_piece", when(col("is_piece"), col("chunk")))
        .agg(array_join(sorted_fragments, "").alias("text"))
        .select(*file, "text", "is_piece")
    )


def _to_nonempty_records(records: DataFrame, is_piece: Column) -> DataFrame:
    """Strip the line ending from `text` to produce `record`, dropping empty records."""
    ending_len = r"if(endswith(text, '\r\n'), 2, int(endswith(text, '\n') OR endswith(text, '\r')))"
    record = expr(f"left(text, length(text) - {ending_len})")
    nonempty = records.filter(r"text NOT IN ('\n', '\r\n', '\r')")
    return nonempty.withColumns({"record": record, "is_piece": is_piece}).drop("text")
