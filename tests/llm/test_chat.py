"""Tests for chat formatting and digests. All conversations are synthetic."""

import random
from hashlib import sha256

from ridelake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Template,
    digest_conversations,
    format_conversations,
)
from tests.builders import collect_sorted
from tests.llm.corpus import create_df, with_conflicting_columns


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_formats_turns_with_role_markers_escaping_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é</s>\\"),
        (1, 0, "system", "😀"),
        (1, 1, "user", "[INST]"),
        (1, 3, "tool", "7"),
    ]
    (result,) = format_conversations(create_df(spark, "conversations", rows)).collect()
    assert (
        result.text
        == r"<<SYS>>😀<</SYS>>[INST][\INST][/INST][REPLY]é<\/s>\\</s>[ROLE]tool[SAYS]7[/ROLE]"
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == [r"é<\/s>\\"]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    controls = INSTRUCTION_TEMPLATE.control_strings()
    fragments = [
        *controls,
        *(part for c in controls for part in (c[:1], c[1:], c[:-1])),
        "\\",
        "\n",
        "\0",
        "$0",
        "ü",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + n % 7)
        ]
        for n in range(500)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    formatted = format_conversations(
        create_df(spark, "conversations", rng.sample(rows, len(rows)))
    )
    texts = [text for _, text in collect_sorted(formatted, "conv_id", "text")]
    assert [list(INSTRUCTION_TEMPLATE.parse(text)) for text in texts] == chats
    expected = [
        (conv_id, *compute_digests(turns), len(texts[conv_id]))
        for conv_id, turns in enumerate(chats)
    ]
    assert collect_sorted(digest_conversations(formatted)) == expected


def test_handles_nulls_ties_duplicates_and_large_turn(spark):
    large_text = "many words " * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    rows += [
        (None, -1, None, None),
        (None, 6, "assistant", None),
        (None, 7, "assistant", large_text),
    ]
    formatted = format_conversations(
        with_conflicting_columns(create_df(spark, "conversations", rows))
    )
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", large_text),
    ]
    assert digest_conversations(formatted).first()[:5] == (
        None,
        *compute_digests([*turns, ("user", "last")]),
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = create_df(
        spark,
        "conversations",
        [(1, min(n, 30), "assistant", f"{n:03d}") for n in range(100)],
    )
    parts = [
        text
        for _, text in collect_sorted(
            format_conversations(turns, part_turns=8), "part", "text"
        )
    ]
    assert max(text.count("</s>") for text in parts) == 8
    assert "".join(parts) == format_conversations(turns).first().text


def test_split_and_unsplit_conversations_each_produce_one_digest(spark):
    turn_numbers = {
        1: [0, 1, 2, 3],
        2: [0, 1, 4],
        3: [2] * 5,
        4: [0, None],
        5: [-1, 0],
        None: [0, 9],
    }
    rows = [
        (conv_id, turn, "assistant", f"{n}")
        for conv_id, turns in turn_numbers.items()
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        create_df(spark, "conversations", rows), part_turns=4
    )
    assert collect_sorted(formatted.filter("whole"), "conv_id") == [(1,)]
    digests = digest_conversations(formatted).collect()
    assert len(digests) == len(turn_numbers)
    for row in digests:
        assert row[1:5] == compute_digests(
            [("assistant", f"{n}") for n in range(len(turn_numbers[row.conv_id]))]
        )


def test_digest_plan_formats_split_and_unsplit_conversations_once(spark):
    formatted = format_conversations(
        create_df(spark, "conversations", [(1, 0, "user", "hi")])
    )
    plan = (
        digest_conversations(formatted)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("MapInArrow") == 4
    assert plan.count("RepartitionByExpression") == 1


def test_supports_custom_template(spark):
    template = Template(
        {"bot": ("<|bot|>", "<|end|>")},
        ("<|who|>", "<|says|>", "<|end|>"),
        trained_role="bot",
    )
    turns = create_df(
        spark, "conversations", [(1, 0, "user", "<|bot|>"), (1, 1, "bot", "hi")]
    )
    formatted = format_conversations(turns, template)
    assert (
        formatted.first().text == r"<|who|>user<|says|><\|bot|><|end|><|bot|>hi<|end|>"
    )
    assert digest_conversations(formatted, template).first().loss_chars == 2
