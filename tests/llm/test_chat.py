"""Tests for the template compiler and conversation round trips. All turns are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiretrace.llm import jobs, sql, templates
from hiretrace.llm.chat import (
    TAGGED_TURNS,
    format_conversations,
    compute_conversation_digests,
)
from hiretrace.llm.templates import Constant, Loop, TemplateError, Variable
from tests.llm.support import EDGE_CASE_TEXTS, create_df
from tests.support.tables import assert_same_rows, run_sql, settings, tuples

TURN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def in_loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


def render(source, *messages):
    render_turn = templates.compile_template(source, ["<s>"])
    buffer = templates.RenderBuffer()
    for index, message in enumerate(messages):
        render_turn(templates.Turn(*message, index, len(messages)), buffer)
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.generated]


def test_renders_branches_functions_and_generation_markers():
    body = (
        "{{ '<s>' + upper(message['role']) }}{{ loop.index + 10 }}"
        "{% if message.role == 'system' and loop.first %}!"
        "{% elif loop.index0 % 2 == 0 %}{% generation %}{{ trim(message.content) }}."
        "{% endgeneration %}{% else %}{{ lower(message.content) or '-' }}{% endif %}"
    )
    messages = ("system", "x"), ("user", "<S>"), ("bot", " 🚀 "), ("user", "")
    assert render(f"[{in_loop(body)}]", *messages) == (
        r"[<s>SYSTEM11!<s>USER12<\s><s>BOT13🚀.<s>USER14-]",
        ["🚀."],
    )


def test_strips_comments_and_applies_whitespace_control():
    source = """
        {#- it's laid out for reading -#}
        {%- for message in messages -%}
            {%- if true %} {{ message.role }} {% endif -%}
            {{- '}} | trim %}\n' -}}
        {%- endfor -%}
    """
    assert render(source, ("user", "")) == (" user }} | trim %}\n", [])


def test_filter_has_higher_precedence_than_concatenation():
    body = "{{ ' <s>' + message['role'] | trim | capitalize + message.content.strip() + ' ' }}"
    assert render(in_loop(body), (" user ", " <s> ")) == (r" <s>User<\s> ", [])


def test_conditional_preserves_template_markers_and_escapes_message_markers():
    body = "{{ ('<s>' if loop.first else message.role) + message.content }}"
    assert render(in_loop(body), ("user", "a"), ("<s>", "<s>")) == (r"<s>a<\s><\s>", [])


def test_folds_constants_and_eliminates_dead_branches():
    body = "{% if style == 'long' %}{{ loop.index }}{% else %}{{ upper(mark) + ':' }} {% endif %}"
    tree = templates.parse(
        in_loop(body + "{{ message.content }}"), {"style": "short", "mark": "q"}
    )
    assert templates.fold_constants(tree) == (
        Loop((Constant("Q: "), Variable("message.content"))),
    )


@pytest.mark.parametrize(
    "source",
    [
        in_loop("{{ message.__class__ }}"),
        in_loop("{{ __import__('os') }}"),
        in_loop("{{ message.content.format(loop) }}"),
        in_loop("{{ 'a' * 999999999999 }}"),
        in_loop("{{ '%999999999999d' % 1 }}"),
        in_loop("{{ [x for x in messages] }}"),
        in_loop("{{ message.content | format }}"),
        in_loop("{{ message.content | __class__ }}"),
        in_loop("{# not closed"),
        in_loop("{{ 1 + }}"),
        in_loop("{{ message.role"),
        in_loop("{% include 'other' %}"),
        in_loop("{% if loop.last %}"),
        in_loop(in_loop("")),
        in_loop("") * 2,
        "{{ message.role }}" + in_loop(""),
        "{% generation %}" + in_loop("") + "{% endgeneration %}",
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        templates.compile_template(source, [])


@given(
    st.lists(st.sampled_from(["#", "###", "\\", "</turn>", "<", "/turn>", "\n", "a"]))
)
def test_escaping_removes_control_strings_and_is_reversible(fragments):
    escaped = templates.make_escaper(["###", "</turn>"])("".join(fragments))
    assert "###" not in escaped and "</turn>" not in escaped
    assert templates.unescape(escaped) == "".join(fragments)


def test_formatting_job_is_lossless(spark, corpus_dir):
    digests_df = compute_conversation_digests(
        jobs.formatted_conversations(spark, corpus_dir)
    ).drop("formatted_chars")
    assert_same_rows(
        tuples(digests_df), tuples(run_sql(corpus_dir, sql.CONVERSATION_DIGESTS))
    )


def test_edge_case_turns_round_trip_in_order(spark):
    injection = "\\" + "".join(TAGGED_TURNS.control_strings) + "\\"
    conversations = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (-5, injection, injection),
            (0, None, "a"),
            *[(0, "assistant", injection)] * 2,
            (None, "u", ""),
        ],
        None: [(1, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    parts_df = format_conversations(
        create_df(spark, rows, TURN_TYPES, clashing=True), part_turns=2
    )
    assert_same_rows(
        tuples(compute_conversation_digests(parts_df).drop("formatted_chars")), expected
    )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    rows = [
        (1, n // 20 * 3, ("user", "assistant")[n % 2], f"text {n}") for n in range(300)
    ]
    turns_df = create_df(spark, rows, TURN_TYPES)
    (unsplit,) = format_conversations(turns_df).collect()
    parts = sorted(format_conversations(turns_df, part_turns=7).collect())
    assert max(part.n_turns for part in parts) == 7
    assert "".join(part.text for part in parts) == unsplit.text
    assert unsplit.text.startswith("<chat>\n<turn>assistant<text>text 1</turn>\n")


@pytest.mark.parametrize("turn", [3, None])
def test_duplicate_turn_numbers_render_in_order_without_partition_skew(spark, turn):
    tied_rows = [(1, turn, "user", f"text {n % 2}") for n in range(3000)]
    rows = [(1, 0, "system", "first"), (1, 900, "assistant", "later"), *tied_rows]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        formatted_df = format_conversations(create_df(spark, rows, TURN_TYPES))
        parts = sorted(
            formatted_df.withColumn("task", F.spark_partition_id()).collect()
        )
    rows.sort(key=lambda row: (row[1] is None, row[1] or 0, *row[2:]))
    expected_body = "".join(
        f"<turn>{role}<text>{text}</turn>\n" for _, _, role, text in rows
    )
    assert "".join(part.text for part in parts) == f"<chat>\n{expected_body}</chat>"
    turns_per_partition = Counter(
        part.task for part in parts for _ in range(part.n_turns)
    )
    assert max(turns_per_partition.values()) < len(rows) / 3


def test_filter_on_concatenation_preserves_template_markers():
    body = "{{ (' <S>' + message.role + '<S>' + message.content) | lower | trim }}"
    assert render(in_loop(body), ("İ<S>", " A ")) == (f"<s>{'İ'.lower()}<\\s><s> a", [])


def test_boolean_and_conditional_expressions_short_circuit():
    body = (
        "{{ loop.index0 and 5 % loop.index0 }}{{ loop.first or 7 % loop.index0 }}"
        "{{ (9 % loop.index0 if loop.index0 else 1) + 1 }};"
    )
    assert render(in_loop(body), *[("user", "")] * 3)[0] == "0True2;001;112;"


INJECTION_TEXTS = st.text("<s>\\~ S", max_size=4)
TEMPLATE_PARTS = st.sampled_from(
    [
        *("<", "s", ">", "<s", "s>", "<s>"),
        *(
            "{{ message.role }}",
            "{{ message.content | lower }}",
            "{{ '<' + message.role + '>' }}",
        ),
        "{{ (message.role + 's' + message.content) | trim }}",
        "{% generation %}{{ message.content + message.role }}{% endgeneration %}",
    ]
)


@given(
    st.lists(TEMPLATE_PARTS, max_size=6),
    st.lists(st.tuples(INJECTION_TEXTS, INJECTION_TEXTS), max_size=3),
)
def test_messages_cannot_inject_control_strings(parts, messages):
    source = in_loop("".join(parts))
    baseline, _ = render(source, *[("", "")] * len(messages))
    assert render(source, *messages)[0].count("<s>") <= baseline.count("<s>")


@given(st.lists(INJECTION_TEXTS))
def test_concatenated_escaped_texts_round_trip_without_forming_control_strings(texts):
    joined = "".join(map(templates.make_escaper(["<s>"]), texts))
    assert "<s>" not in joined and templates.unescape(joined) == "".join(texts)
