"""Rebuild conversations from event logs, and render them as training text with a loss mask.

A log has one row per event, with the message key (`conv_id`, `turn`, `message_id`), a sequence
number (`seq`), the event `kind`, and an optional `role` and `text`.

| kind         | effect on the message                                          |
| ------------ | -------------------------------------------------------------- |
| `message`    | creates it with its initial text                               |
| `delta`      | appends streamed text                                          |
| `edit`       | replaces the text                                              |
| `regenerate` | resets the text for a new generation                           |
| `delete`     | removes it, until a later message, edit or regenerate event    |
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from shelftrail.functions.columns import ColumnOrName, as_column, sort_order
from shelftrail.llm.columns import bind, null_to_empty
from shelftrail.operators.skew import fingerprint, find_hot_keys

MESSAGE_KEY = ("conv_id", "turn", "message_id")
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

# Chat template: the (prefix, suffix) that wraps each role's text.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("<s>[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
# Other roles are rendered with their name: (role prefix, text prefix, suffix).
NAMED_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[/SYS]",
    *NAMED_ROLE_MARKERS,
)

EVENTS_PER_CHUNK = 4_096
TURNS_PER_PART = 512


def reconstruct_messages(
    events: DataFrame, events_per_chunk: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Replay an event log and return the final `role` and `text` of each message.

    The latest non-null role is used. Redelivered events are deduplicated, null text is treated as
    empty, and events with a null or unknown kind are ignored. Events sort by `seq`, nulls first;
    ties put deltas after other kinds, then sort by text. Null is a valid key value.

    Merging events is associative, so they are aggregated per chunk and then per message. This
    avoids collecting all events of a long conversation or a heavily updated message in one task.
    """
    step = struct(
        col("seq").cast("long").alias("seq"),
        (col("kind") == "delta").alias("appends"),
        (col("kind") == "delete").alias("deletes"),
        null_to_empty("text").alias("text"),
        col("role").cast("string").alias("role"),
    )
    chunks = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .groupBy(*MESSAGE_KEY, floor(col("seq") / events_per_chunk))
        .agg(bind(sort_array(collect_set(step)), _combine_steps).alias("step"))
    )
    messages = chunks.groupBy(*MESSAGE_KEY).agg(
        bind(sort_array(collect_list("step")), _combine_steps).alias("final")
    )
    return messages.filter(~col("final.deletes")).select(
        *MESSAGE_KEY, "final.role", "final.text"
    )


def render_conversations(
    messages: DataFrame, loss_on_end: bool = False, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render messages as rows of `conv_id`, `part`, `text` and `loss_spans`.

    Turns are grouped by `part = floor(turn / turns_per_part)`, so a typical conversation fits in
    one row and a very long one is the concatenation of its parts. Spans use zero-based code point
    offsets and cover each assistant text, including its end marker if `loss_on_end` is set.
    Messages are ordered by `turn` and `message_id`, nulls last. A null role or text is treated as
    empty, and duplicate rows are each rendered.
    """
    role = null_to_empty("role")
    body = escape(null_to_empty("text"))
    role_cases = [
        when(role == name, concat(lit(prefix), "body", lit(suffix)))
        for name, (prefix, suffix) in ROLE_MARKERS.items()
    ]
    role_prefix, text_prefix, text_suffix = map(lit, NAMED_ROLE_MARKERS)
    fallback = concat(role_prefix, escape(role), text_prefix, "body", text_suffix)
    turns = messages.select(
        *MESSAGE_KEY,
        floor(col("turn") / turns_per_part).alias("part"),
        role.alias("role"),
        body.alias("body"),
    ).select(
        *MESSAGE_KEY, "part", "role", coalesce(*role_cases, fallback).alias("text")
    )

    sort_keys = sort_order(["turn", "message_id", "role", "text"])
    window = Window.partitionBy("conv_id", "part").orderBy(*sort_keys)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("text")).over(window) - F.length("text")
    parts = (
        turns.withColumn("start", start)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct("start", "role", "text"))).alias("turns"))
    )

    def build_loss_span(turn: Column) -> Column:
        prefix_len, suffix_len = map(len, ROLE_MARKERS["assistant"])
        length = (
            F.length(turn.text).cast("long")
            - prefix_len
            - (0 if loss_on_end else suffix_len)
        )
        return struct((turn.start + prefix_len).alias("start"), length.alias("length"))

    assistant_turns = F.filter("turns", lambda turn: turn.role == "assistant")
    return parts.select(
        "conv_id",
        "part",
        array_join("turns.text", "").alias("text"),
        transform(assistant_turns, build_loss_span).alias("loss_spans"),
    )


def format_chats(events: DataFrame, loss_on_end: bool = False) -> DataFrame:
    """Run `reconstruct_messages`, then `render_conversations`. Empty conversations are omitted.

    The log is repartitioned by conversation, and all steps reuse that single shuffle. To handle
    skew, conversations with more than one task's share of events are instead distributed by chunk,
    message and part.
    """

    def format_log(log: DataFrame) -> DataFrame:
        return render_conversations(reconstruct_messages(log), loss_on_end)

    is_hot = fingerprint(["conv_id"]).isin(
        find_hot_keys(events, ["conv_id"], even_if_small=True)
    )
    cold_events = events.filter(~is_hot).repartition("conv_id")
    return format_log(cold_events).union(format_log(events.filter(is_hot)))


def escape(text: Column) -> Column:
    """Double each backslash, and insert one after the first character of each control string."""
    control_patterns = [
        f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS
    ]
    return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(rendered: ColumnOrName) -> Column:
    """Parse rendered text into an array of turns, each with its `role` and original `text`."""

    def strip_markers(turn: Column, prefix: str, suffix: str) -> Column:
        return substring(
            turn, len(prefix) + 1, F.length(turn) - len(prefix) - len(suffix)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def parse(turn: Column) -> Column:
        role_cases = [
            when(
                turn.endswith(suffix),
                build_turn(lit(name), strip_markers(turn, prefix, suffix)),
            )
            for name, (prefix, suffix) in ROLE_MARKERS.items()
        ]
        role_prefix, text_prefix, text_suffix = NAMED_ROLE_MARKERS
        fields = split(
            strip_markers(turn, role_prefix, text_suffix), re.escape(text_prefix), 2
        )
        return coalesce(*role_cases, build_turn(get(fields, 0), get(fields, 1)))

    end_pattern = "|".join(
        re.escape(markers[-1])
        for markers in [*ROLE_MARKERS.values(), NAMED_ROLE_MARKERS]
    )
    return transform(
        array_remove(split(as_column(rendered), f"(?<={end_pattern})"), ""), parse
    )


def masked_text(rendered: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = span.length.cast("int")
        return unescape(substring(as_column(rendered), start, length))

    return array_join(transform(as_column(spans), extract_span), "")


def _combine_steps(steps: Column) -> Column:
    """Merge a sorted array of steps into a single equivalent step."""
    reset_positions = transform(
        steps, lambda step, index: when(~step.appends, index + 1)
    )
    since_last_reset = F.slice(
        steps, coalesce(array_max(reset_positions), lit(1)), size(steps)
    )
    return bind(
        since_last_reset,
        lambda active_steps: struct(
            active_steps[0].seq.alias("seq"),
            active_steps[0].appends.alias("appends"),
            active_steps[0].deletes.alias("deletes"),
            array_join(active_steps.text, "").alias("text"),
            try_element_at(array_compact(steps.role), lit(-1)).alias("role"),
        ),
    )
