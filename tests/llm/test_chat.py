"""Tests for the template compiler and conversation formatting round trips. All turns are synthetic."""

import hashlib
from collections import Counter
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revtrail.llm.chat import (
    HEADED_TURNS,
    ChatFormat,
    format_conversations,
    parse_headed_turns,
    unescape,
)
from revtrail.llm.queries import conversation_digests
from revtrail.llm.templates import (
    FUNCTIONS,
    Block,
    Constant,
    TemplateError,
    Write,
    compile_template,
    fold_constants,
    parse,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import to_multiset

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            "#",
            "###",
            "</turn>",
            "</turn",
            "\\",
            "\\23;",
            "\n",
            ": ",
            "@",
            "User",
            "{{ 1 }}",
            "😀",
        ]
    )
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


def wrap_in_message_loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


def messages(turns):
    return [{"role": role, "text": text} for role, text in turns]


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_constant_folding_produces_single_literal():
    source = (
        "{% set mark = '<' + upper(name) + '>' %}\n{{ mark }} "
        "{% if size > 3 and name in ['x'] %}{{ unknown }}{% elif not size == 0 or 1 %}{{ '}}' }}{% else %}no{% endif %}"
        "{{ {'a': -1}.a + size }}"
    )
    assert fold_constants(parse(source), {"name": "bot", "size": 5}) == Block(
        (Write(Constant("<BOT> }}4")),)
    )


STRING_EXPRESSIONS = st.deferred(
    lambda: st.sampled_from(
        ["''", "'a'", "' }} '", "name", "message.text", "message.role"]
    )
    | st.builds(
        "({} {} {})".format,
        STRING_EXPRESSIONS,
        st.sampled_from(["+", "and", "or"]),
        STRING_EXPRESSIONS,
    )
    | st.builds("{}({})".format, st.sampled_from(["upper", "trim"]), STRING_EXPRESSIONS)
    | st.builds(
        "({} if {} else {})".format,
        STRING_EXPRESSIONS,
        VALUE_EXPRESSIONS,
        STRING_EXPRESSIONS,
    )
)
VALUE_EXPRESSIONS = st.deferred(
    lambda: st.sampled_from(["0", "2", "None", "loop.index", "loop.first", "loop.last"])
    | STRING_EXPRESSIONS
    | st.builds(
        "({} {} {})".format,
        STRING_EXPRESSIONS,
        st.sampled_from(["==", "<", "in", "not in"]),
        STRING_EXPRESSIONS,
    )
    | st.builds(
        "({} or {} and not {})".format,
        VALUE_EXPRESSIONS,
        VALUE_EXPRESSIONS,
        VALUE_EXPRESSIONS,
    )
)
TEMPLATE_BLOCKS = st.recursive(
    st.lists(
        st.tuples(st.just("write"), VALUE_EXPRESSIONS)
        | st.tuples(st.just("set"), st.sampled_from(["''", "name + '!'"]))
    ),
    lambda body: st.lists(
        st.tuples(st.just("if"), VALUE_EXPRESSIONS, body, body)
        | st.tuples(st.just("mark"), body),
        max_size=3,
    ),
    max_leaves=5,
)


def to_template_source(block):
    tags = {
        "write": "{{{{ {} }}}}|",
        "set": "{{% set name = {} %}}",
        "if": "{{% if {} %}}{}{{% else %}}{}{{% endif %}}",
        "mark": "{{% generation %}}{}{{% endgeneration %}}",
    }
    return "".join(
        tags[kind].format(
            *(
                part if isinstance(part, str) else to_template_source(part)
                for part in parts
            )
        )
        for kind, *parts in block
    )


def interpret(block, scope, in_generation=False):
    """Yield each output character and whether it is in a generation block, evaluating expressions with ``eval``."""
    scope = dict(scope)
    for kind, operand, *branches in block:
        if kind == "write":
            yield from ((char, in_generation) for char in f"{eval(operand, scope)}|")
        elif kind == "set":
            scope["name"] = eval(operand, scope)
        elif kind == "if":
            yield from interpret(
                branches[not eval(operand, scope)], scope, in_generation
            )
        else:
            yield from interpret(operand, scope, True)


@settings(deadline=None, suppress_health_check=list(HealthCheck))
@given(TEMPLATE_BLOCKS)
def test_compiled_template_matches_reference_interpreter(block):
    turns = messages([("user", "hi "), ("assistant", ""), ("", "a")])
    expected = []
    for index, turn in enumerate(turns):
        loop = SimpleNamespace(index=index, first=index == 0, last=index == 2)
        expected += interpret(
            block,
            {
                **FUNCTIONS,
                "name": "bot",
                "message": SimpleNamespace(**turn),
                "loop": loop,
            },
        )
    rendered = compile_template(
        wrap_in_message_loop(to_template_source(block)),
        {"name": "bot", "loop": "shadowed"},
    ).render(turns)
    generation_offsets = {
        offset for start, end in rendered.spans for offset in range(start, end)
    }
    assert [
        (char, offset in generation_offsets)
        for offset, char in enumerate(rendered.text)
    ] == expected


def test_boolean_operators_return_an_operand():
    renderer = compile_template(
        wrap_in_message_loop(
            "{{ message.text or 'empty' }}/{{ message.text and 'full' }};"
        )
    )
    assert (
        renderer.render(messages([("user", "hello"), ("user", "")])).text
        == "hello/full;empty/;"
    )


def test_generation_spans_cover_enclosed_text_and_parts_match_full_render():
    body = "{% generation %}{{ loop.index }}{% generation %}{{ trim(message.text) }}{% endgeneration %}"
    renderer = compile_template(
        "["
        + wrap_in_message_loop(
            body + "{% endgeneration %}{{ '' if loop.last else ',' }}"
        )
        + "]"
    )
    turns = messages([("user", " é "), ("user", "b"), ("user", "")])
    rendered = renderer.render(turns)
    assert (rendered.text, rendered.spans) == ("[0é,1b,2]", [(1, 3), (4, 6), (7, 8)])
    assert [
        renderer.render(turns[:2], 0, 3).text,
        renderer.render(turns[2:], 2, 3).text,
    ] == ["[0é,1b,", "2]"]
    assert renderer.render([]).text == "[]"


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ ''.__class__ }}"),
        wrap_in_message_loop("{{ message.text.__class__ }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ message.text.upper() }}"),
        wrap_in_message_loop("{{ [x for x in message] }}"),
        wrap_in_message_loop("{{ 'a' * 999999999 }}"),
        wrap_in_message_loop("{{ secret }}"),
        wrap_in_message_loop("{% set copy = message.text %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop("{{ 1 "),
        wrap_in_message_loop(wrap_in_message_loop("")),
        "{% set a = 'x' %}" + "{% set a = a + a %}" * 60 + wrap_in_message_loop(""),
        "{{ message.text }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source).render(messages([("user", "hello")]))


@settings(deadline=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    rendered = HEADED_TURNS.compile().render(messages(turns))
    assert parse_headed_turns(rendered.text) == turns
    assert rendered.text.count("###") == rendered.text.count("</turn>") == len(turns)
    loss_texts = [unescape(rendered.text[start:end]) for start, end in rendered.spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_control_strings_that_escaping_could_produce():
    with pytest.raises(ValueError, match="control string"):
        ChatFormat(wrap_in_message_loop(""), ("end",))


def test_long_conversation_is_rendered_in_parts(spark):
    rows = [(1, turn // 9 * 3 - 20, "user", f"{turn:03}") for turn in range(200)]
    chat_format = ChatFormat(
        "[" + wrap_in_message_loop("{{ loop.index }}={{ message.text }} ") + "]", ()
    )
    parts = sorted(
        format_conversations(
            table(spark, rows[::-1]), chat_format, turns_per_part=8
        ).collect()
    )
    assert (
        "".join(part.text for part in parts)
        == "[" + "".join(f"{turn}={turn:03} " for turn in range(200)) + "]"
    )
    assert max(part.text.count("=") for part in parts) == 8


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "z"),
            (0, "user", "a"),
            (0, "user", "b"),
            (0, "user", "b"),
            (None, "assistant", "last"),
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], f"### {turn}")
            for turn in range(700)
        ],
        None: [(0, "Tool: x", "</turn>")],
    }
    expected = Counter()
    for conv_id, rows in conversations.items():
        turns = [(role or "", text or "") for _, role, text in rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_turns, loss_text)
        )
        rendered_length = HEADED_TURNS.compile().render(messages(turns)).length
        expected[
            conv_id,
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            rendered_length,
        ] += 1
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in reversed(conv_rows)
    ]
    assert to_multiset(conversation_digests(table(spark, rows))) == expected
    assert conversation_digests(table(spark, [])).collect() == []
