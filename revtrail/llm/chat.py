"""Format conversations for training with a compiled chat template, and parse the formatted text."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
)

from revtrail.llm.execution import Columns, map_batches
from revtrail.llm.templates import FUNCTIONS, Renderer, compile_template

TURNS_PER_PART = 256

FORMATTED_SCHEMA = "conv_id long, first_turn long, text string, loss_spans array<struct<start: long, end: long>>"

_ESCAPE_PATTERN = re.compile(r"\\([0-9a-f]+);")
_ESCAPE_ALPHABET = frozenset("\\0123456789abcdef;")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the control strings that delimit its output.

    Attributes:
        template: Template source (see ``templates``). It may call ``escape(text, *extra_control_strings)``.
        control_strings: Delimiters that must be escaped in message text to prevent turn injection.
        constants: Values for the template's free variables.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(
            not marker or marker[0] in _ESCAPE_ALPHABET or "\\" in marker
            for marker in self.control_strings
        ):
            raise ValueError(
                "A control string may hold no backslash, nor start with a hex digit or a semicolon."
            )

    def compile(self) -> Renderer:
        """Compile the template into a renderer."""
        return compile_template(
            self.template, self.constants, {**FUNCTIONS, "escape": self.escape}
        )

    def escape(self, text: str, *extra_control_strings: str) -> str:
        r"""Write each backslash, and each character that starts a control string, as ``\`` + hex code + ``;``."""
        pattern = (
            _compile_control_pattern((*self.control_strings, *extra_control_strings))
            if extra_control_strings
            else self._special
        )
        return pattern.sub(lambda match: f"\\{ord(match[0]):x};", text)

    @cached_property
    def _special(self) -> re.Pattern:
        return _compile_control_pattern(self.control_strings)


def _compile_control_pattern(control_strings: tuple[str, ...]) -> re.Pattern:
    return re.compile(
        "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in ("\\", *control_strings)
        )
    )


def unescape(text: str) -> str:
    """Undo ``ChatFormat.escape``."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


ROLE_HEADINGS = {"system": "System", "user": "User", "assistant": "Assistant"}

HEADED_TURNS = ChatFormat(
    template=(
        "{% for message in messages %}"
        "### {{ headings[message.role] if message.role in headings else '@' + escape(message.role, ':') }}: "
        "{% if message.role == 'assistant' %}"
        "{% generation %}{{ escape(message.text) }}{% endgeneration %}"
        "{% else %}{{ escape(message.text) }}{% endif %}"
        "</turn>\n"
        "{% endfor %}"
        "{% if prompt_for_reply %}### {{ headings.assistant }}: {% endif %}"
    ),
    control_strings=("###", "</turn>"),
    constants={"headings": ROLE_HEADINGS, "prompt_for_reply": False},
)

_HEADED_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)
_HEADING_TO_ROLE = {heading: role for role, heading in ROLE_HEADINGS.items()}


def parse_headed_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``HEADED_TURNS`` into one ``(role, text)`` tuple per turn."""
    turns = _HEADED_TURN_PATTERN.findall(formatted)
    return [
        (_HEADING_TO_ROLE.get(heading) or unescape(heading[1:]), unescape(text))
        for heading, text in turns
    ]


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = HEADED_TURNS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation's ``role`` and ``text`` values, grouped by ``conv_id`` and ordered by ``turn``.

    Conversations are rendered in parts, one per bucket of ``turns_per_part`` turn numbers, so no task holds a very
    long conversation in memory. Most have one part. Concatenating the parts in order gives the full rendered text.

    Null roles and texts are treated as empty strings, and null turns sort last. Rows with the same turn are all kept,
    ordered by role and text. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces no rows.

    Returns:
        One row per part with ``conv_id``, the zero-based ``first_turn`` index, the rendered ``text``, and
        ``loss_spans``, the code point ranges that the template marks for generation.
    """
    renderer = chat_format.compile()

    def render_batch(
        conv_ids: pa.Array,
        first_turns: pa.Array,
        turn_counts: pa.Array,
        messages: pa.Array,
    ) -> Columns:
        rendered = list(
            map(
                renderer.render,
                messages.to_pylist(),
                first_turns.to_pylist(),
                turn_counts.to_pylist(),
            )
        )
        texts = [part.text for part in rendered]
        spans = [part.spans for part in rendered]
        return {
            "conv_id": conv_ids,
            "first_turn": first_turns,
            "text": texts,
            "loss_spans": spans,
        }

    return map_batches(
        _split_conversations(turns_df, turns_per_part), render_batch, FORMATTED_SCHEMA
    )


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's conversation ID, message offset, conversation length and ordered messages.

    Message text is shuffled once, by turn bucket (``run``). Only the bucket counts are partitioned by conversation.
    """
    bucket_index = expr(f"cast(turn as long) div {turns_per_part}").alias("number")
    bucket_key = struct(
        col("conv_id").cast("long").alias("conv_id"), bucket_index
    ).alias("run")
    bucketed_df = turns_df.select(bucket_key, "turn", "role", "text").fillna(
        "", ["role", "text"]
    )

    conv_window = Window.partitionBy("run.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(col("run.number").asc_nulls_last())
    )
    offset_cols = [
        (running_count - col("count")).alias("before"),
        F.sum("count").over(conv_window).alias("total"),
    ]
    offsets_df = bucketed_df.groupBy("run").count().select("run", *offset_cols)

    row_index = (
        row_number().over(Window.partitionBy("run").orderBy("turn", "role", "text")) - 1
    )
    messages = sort_array(
        collect_list(struct("place", struct("role", "text").alias("message")))
    )["message"]
    part_start = (col("place") - col("place") % turns_per_part).alias("start")
    parts_df = (
        bucketed_df.withColumn("place", row_index)
        .groupBy("run", part_start)
        .agg(messages.alias("messages"))
    )
    first_turn = (col("before") + col("start")).alias("first")
    return parts_df.join(offsets_df, "run").select(
        "run.conv_id", first_turn, "total", "messages"
    )
