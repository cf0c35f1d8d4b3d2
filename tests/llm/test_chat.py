"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainroute.llm.chat import (
    Turn,
    format_conversations,
    instruction_template,
    locate_turns,
    parse_turns,
    unescape,
)

TEXT_FRAGMENTS = [
    *"ab &<[{\n😀",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "&amp;",
    "&lt;",
    "&#91;",
    "{0}",
]
tricky_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
roles = st.sampled_from(["user", "assistant"]) | tricky_texts
conversations = st.lists(st.builds(Turn, roles, tricky_texts), max_size=6)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["part", "formatted", "turns"], F.lit("mine")))


@settings(deadline=None)
@given(conversations)
def test_turns_and_spans_round_trip(turns):
    formatted, spans, rewrites_history = locate_turns(instruction_template, turns)
    assert parse_turns(formatted) == turns and not rewrites_history
    assert [formatted[span.start : span.stop] for span in spans] == [
        instruction_template([turn]) for turn in turns
    ]
    assert [
        unescape(formatted[span.text_start : span.text_stop]) for span in spans
    ] == [turn.text for turn in turns]


def test_locates_spans_when_custom_template_repeats_turn_text():
    def template(turns):
        return "BEGIN " + "".join(
            f"{role}: {text.strip()} {role}\n" for role, text in turns
        )

    formatted, spans, rewrites_history = locate_turns(
        template, [Turn("user", " user "), Turn("a", "a"), Turn("a", "")]
    )
    assert (
        formatted == "BEGIN user: user user\na: a a\na:  a\n" and not rewrites_history
    )
    assert spans == [(0, 22, 12, 16), (22, 29, 25, 26), (29, 35, 32, 32)]


def test_history_rewriting_template_is_flagged_and_keeps_loss_mask(spark):
    def template(turns):
        texts = [re.sub("<think>.*</think>", "", turn.text) for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"<{turn.role}>{text}</>"
            for turn, text in zip(turns, texts)
            if turn.role != "tool"
        )

    messages = [
        ("user", "q"),
        ("assistant", "<think>x</think>one"),
        ("tool", "t"),
        ("assistant", "<think>y</think>two"),
    ]
    turns_df = make_turns_df(
        spark,
        [(1, index, *turn) for index, turn in enumerate(messages)]
        + [(2, 0, "user", "hi")],
    )
    rewritten, unchanged = (
        format_conversations(turns_df, template).orderBy("conv_id").collect()
    )
    assert rewritten.rewrites_history and not unchanged.rewrites_history
    texts = [
        (rewritten.formatted[turn.text_start : turn.text_stop], turn.loss)
        for turn in rewritten.turns
    ]
    assert texts == [
        ("q", False),
        ("one", True),
        ("", False),
        ("<think>y</think>two", True),
    ]


def test_long_and_edge_case_conversations_preserve_all_turns(spark):
    long_conversation = [(1, turn, "user", f"t{turn}") for turn in range(-3, 300)] + [
        (1, 300, "user", "again")
    ] * 25
    edge_cases = [
        (2, 0, None, None),
        (2, 1, "assistant", "x" * 300_000),
        (2, 1, "user", ""),
        (2, None, "a", "last"),
    ]
    rows = [(None, 0, "user", "nobody"), *long_conversation, *edge_cases]
    examples_df = format_conversations(make_turns_df(spark, rows[::-1]), max_turns=10)
    examples = examples_df.orderBy("conv_id", "piece").collect()
    assert max(len(example.turns) for example in examples) == 10
    actual = [
        (row.conv_id, *turn)
        for row in examples
        for turn in parse_turns(row.formatted)[row.context_turns :]
    ]
    assert actual == [
        (conv_id, role or "", text or "") for conv_id, _, role, text in rows
    ]


def test_turn_count_and_numbering_do_not_split_conversations_by_default(spark):
    def template(turns):
        return (
            "BEGIN "
            + "".join(turn.text.lower() for turn in turns[:-1])
            + turns[-1].text
        )

    numberings = [[0, 100, 200], [63, 64], [0, None], range(150), [7] * 70]
    rows = [
        (conv_id, turn, "assistant", "A")
        for conv_id, numbers in enumerate(numberings)
        for turn in numbers
    ]
    examples = (
        format_conversations(make_turns_df(spark, rows), template)
        .orderBy("conv_id")
        .collect()
    )
    assert [row.formatted for row in examples] == [
        f"BEGIN {'a' * (len(numbers) - 1)}A" for numbers in numberings
    ]
    assert all(row.rewrites_history for row in examples)


def test_splits_only_conversations_over_max_chars_and_excludes_context_from_loss(spark):
    texts_by_id = {
        1: [letter * 10 for letter in "abcdefg"] + ["h" * 99, "i"],
        2: [letter * 10 for letter in "wxyz"],
    }
    rows = [
        (conv_id, 100 * index, "assistant", text)
        for conv_id, texts in texts_by_id.items()
        for index, text in enumerate(texts)
    ]
    examples = (
        format_conversations(make_turns_df(spark, rows), max_chars=40)
        .orderBy("conv_id", "piece")
        .collect()
    )
    rendered_turns = [
        "".join(row.formatted[turn.text_start] for turn in row.turns)
        for row in examples
    ]
    loss_turns = [
        "".join(row.formatted[turn.text_start] for turn in row.turns if turn.loss)
        for row in examples
    ]
    assert rendered_turns == ["abcd", "cdef", "efg", "h", "i", "wxyz"]
    assert loss_turns == ["abcd", "ef", "g", "h", "i", "wxyz"]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()
