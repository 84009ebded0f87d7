"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from milepost.llm import chat_markup
from milepost.llm.chat import audit_conversations, format_conversations
from milepost.llm.turn_spans import locate_turns
from milepost.operators.frames import create_literal_df
from tests.llm.support import hypothesis_settings, with_conflicting_columns
from tests.support.plans import NO_COALESCE_CONF, configured, largest_partition_share
from tests.support.rows import values

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "1",
    "2",
    " ",
    "😀",
    "user",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_messages(*turns):
    return [{"role": role, "content": content} for role, content in turns]


def table(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def turn_contents(rendering):
    return [
        rendering.text[turn.content_start : turn.content_stop]
        for turn in rendering.turns
    ]


def digests(*turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
        len(chat_markup.render(make_messages(*turns))),
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(adversarial_texts, adversarial_texts), min_size=1, max_size=4)
)
def test_escaping_prevents_turn_delimiter_injection(turns):
    [rendering] = locate_turns(chat_markup.render, make_messages(*turns))
    assert chat_markup.parse(rendering.text) == turns
    assert list(map(chat_markup.unescape, turn_contents(rendering))) == [
        text for _, text in turns
    ]
    rendered_turns = [
        rendering.text[turn.start : turn.stop] for turn in rendering.turns
    ]
    assert rendered_turns == [chat_markup.render(make_messages(turn)) for turn in turns]


def test_trailing_eos_token_is_not_a_history_rewrite():
    def template(chat):
        return (
            "<s>"
            + "\n".join(f"{m['role']}: {m['content'].strip()}" for m in chat)
            + "</s>"
        )

    [rendering] = locate_turns(
        template, make_messages(("q", " a: 1 "), ("a", ""), ("q", "</s>"))
    )
    assert turn_contents(rendering) == ["a: 1", "", "</s>"]
    assert [(turn.start, turn.stop) for turn in rendering.turns] == [
        (0, 10),
        (10, 14),
        (14, 26),
    ]


def test_history_rewriting_template_emits_one_row_per_version(spark):
    def drop_earlier_reasoning(chat):
        *earlier, last = (message["content"] for message in chat)
        return "".join(f"[{text.split('/')[-1]}]" for text in earlier) + f"[{last}]"

    turns = [
        ("user", "Q1"),
        ("assistant", "hm/A1"),
        ("user", "Q2"),
        ("assistant", "so/A2"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, "user", "Q")
    ]
    formatted_df = format_conversations(table(spark, rows), drop_earlier_reasoning)
    assert values(
        formatted_df, "conv_id", "version", "rewrites_history", "text", "loss_spans"
    ) == [
        (1, 0, True, "[Q1][hm/A1]", [(5, 10)]),
        (1, 1, True, "[Q1][A1][Q2][so/A2]", [(13, 18)]),
        (2, 0, False, "[Q]", []),
    ]


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    long_text = "<|im_end|>\\😀" * 100_000
    rows = [
        *[(1, 5, "assistant", "twice")] * 2,
        (1, None, "user", "unnumbered"),
        (1, 5, None, "no role"),
        (1, -1, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    audit_df = audit_conversations(
        format_conversations(with_conflicting_columns(table(spark, rows)))
    )
    sorted_turns = [
        ("assistant", ""),
        ("", "no role"),
        *[("assistant", "twice")] * 2,
        rows[2][2:],
    ]
    expected = [
        (None, *digests(("assistant", long_text))),
        (1, *digests(*sorted_turns)),
    ]
    assert values(audit_df, *audit_df.columns) == expected
    assert audit_conversations(format_conversations(table(spark, []))).isEmpty()


def test_large_conversation_is_rendered_across_partitions(spark, large_data_plans):
    turns = [
        (("user", "assistant")[index % 2], f"text {index}") for index in range(1000)
    ]
    rows = [(None, index**2, *turn) for index, turn in enumerate(turns)]
    rows += [(conv_id, 0, "user", "short") for conv_id in range(20)]
    with configured(spark, NO_COALESCE_CONF):
        formatted_df = format_conversations(table(spark, rows), part_turns=16)
        assert largest_partition_share(formatted_df.where("conv_id IS NULL")) < 0.3
        assert max(map(len, values(formatted_df.select("turns.start"), "start"))) == 16
        audit_df = audit_conversations(formatted_df)
        actual = values(audit_df, *audit_df.columns)
    assert len(actual) == 21 and actual[0] == (None, *digests(*turns))
