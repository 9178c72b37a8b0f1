"""All chat turns and events here are made up for the tests."""

import random

import pytest

from shelftrail.llm.chat import (
    CONTROL_STRINGS,
    EVENT_KINDS,
    reconstruct_messages,
    format_chats,
    masked_text,
    parse_turns,
    render_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import row_multiset, explain_plan, settings, table

MESSAGE_SCHEMA = "conv_id LONG, turn LONG, message_id LONG, role STRING, text STRING"
EVENT_SCHEMA = "conv_id LONG, turn LONG, message_id LONG, seq LONG, kind STRING, role STRING, text STRING"


def replay_events(events):
    messages = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        old_role, old_text, deleted = messages.get(tuple(key), (None, "", False))
        if kind != "delta":
            old_text, deleted = "", kind == "delete"
        messages[tuple(key)] = (role or old_role, old_text + (text or ""), deleted)
    return [
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    ]


def test_formats_event_log_as_templated_text_with_loss_mask(spark):
    events = [
        (7, 0, 0, 1, "message", "system", "Be brief."),
        (7, 1, 0, 2, "message", "user", "Hlelo"),
        (7, 1, 0, 3, "edit", None, "Hello </s>"),
        (7, 2, 0, 4, "message", "assistant", None),
        (7, 2, 0, 5, "delta", None, "Go away"),
        (7, 2, 0, 6, "regenerate", None, None),
        (7, 2, 0, 7, "delta", None, "Hi"),
        (7, 2, 0, 8, "delta", None, " 😀"),
        (7, 2, 0, 9, "rating", None, "good"),
        (7, 2, 0, 9, None, None, "lost"),
        (7, 3, 0, 10, "message", "user", "oops"),
        (7, 3, 0, 11, "delete", None, None),
    ]
    events_df = with_conflicting_columns(
        table(spark, EVENT_SCHEMA, events[::-1]), "step", "part", "body"
    )
    text = r"[SYS]Be brief.[/SYS]<s>[INST]Hello <\/s>[/INST]Hi 😀</s>"
    formatted = format_chats(events_df)
    assert [tuple(row) for row in formatted.collect()] == [
        (7, 0, text, [(text.index("Hi"), 4)])
    ]
    assert format_chats(events_df, loss_on_end=True).first().loss_spans == [
        (text.index("Hi"), 8)
    ]
    assert "Python" not in explain_plan(formatted)
    assert format_chats(events_df.limit(0)).count() == 0


@pytest.mark.parametrize("stretch", [1, 97, 10_000])
def test_chunked_reconstruction_matches_sequential_replay(spark, stretch):
    rng = random.Random(stretch)
    kinds = [*EVENT_KINDS, *["delta"] * 12]
    roles = ["user", "assistant", *[None] * 20]
    events = [
        (
            *rng.choices([None, 1, 2], k=3),
            seq,
            rng.choice(kinds),
            rng.choice(roles),
            text,
        )
        for seq in range(-500, 500)
        for text in rng.choices([None, f"{seq},", f"{seq};"])
    ]
    shuffled_events = rng.sample(events + events[::3], len(events + events[::3]))
    assert row_multiset(
        reconstruct_messages(table(spark, EVENT_SCHEMA, shuffled_events), stretch)
    ) == row_multiset(replay_events(events))


def make_delta_events(spark, conv_id_expr):
    return spark.range(30_000).selectExpr(
        f"{conv_id_expr} AS conv_id",
        "id DIV 6 AS turn",
        "0L AS message_id",
        "id AS seq",
        "'delta' AS kind",
        "'assistant' AS role",
        "concat(id, ' ') AS text",
    )


def test_unskewed_conversations_are_shuffled_once(spark):
    assert (
        explain_plan(format_chats(make_delta_events(spark, "id DIV 30"))).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_conversation_is_split_across_partitions(spark):
    events_df = make_delta_events(spark, "if(id % 3 = 0, NULL, id DIV 30)")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            format_chats(events_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len({row.task for row in rows if row.conv_id is None}) > 3
    expected = render_conversations(
        table(spark, MESSAGE_SCHEMA, replay_events(map(tuple, events_df.collect())))
    )
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        expected.drop("loss_spans")
    )


def test_null_and_tied_sequence_numbers(spark):
    events = [
        (1, "delta", "c"),
        (1, "delta", "b"),
        (1, "edit", "z"),
        (None, "delta", "gone"),
    ]
    events_df = table(
        spark,
        EVENT_SCHEMA,
        [(1, 1, 1, seq, kind, "user", text) for seq, kind, text in events],
    )
    assert reconstruct_messages(events_df).first().text == "zbc"


def test_adversarial_texts_and_roles_round_trip_across_parts(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "\n", "😀", "$0"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]\\", None]
    rows = [(None, n // 2, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    rows += [(None, None, None, "assistant", "last")] * 2
    parts = render_conversations(
        table(spark, MESSAGE_SCHEMA, rows[::-1]), turns_per_part=16
    )
    parsed = parts.select(
        "part", parse_turns("text"), masked_text("text", "loss_spans")
    ).collect()
    parsed.sort(key=lambda row: (row.part is None, row.part))
    assert len(parsed) == 14
    turns = [(role or "", text or "") for *_, role, text in rows]
    assert [tuple(turn) for row in parsed for turn in row[1]] == turns
    assert "".join(row[2] for row in parsed) == "".join(
        t for r, t in turns if r == "assistant"
    )
