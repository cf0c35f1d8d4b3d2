"""Format conversations with a black-box chat template.

A template is any function from turns to text. It is called on successively longer prefixes of the conversation, and
the output appended by each call is that turn's span. Rendering the turn with two different placeholders locates its
text within the span, which determines the loss mask. If an output does not start with the previous one, the template
rewrites history (for example, by dropping earlier reasoning). This is flagged, and the texts are located in the final
rendering instead.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.llm.batches import SLICE_BYTES, map_batches, slice_batch, text_strings


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Zero-based code point offsets of a turn and its text in the formatted output."""

    start: int
    stop: int
    text_start: int
    text_stop: int


Template = Callable[[Sequence[Turn]], str]

# Every control token starts with "<" or "[", so escaped text cannot contain one.
_ESCAPE_SEQUENCES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_TURN_PATTERN = re.compile(
    r"\[INST\]([^\[<]*)\[/INST\]|<s>([^\[<]*)</s>|\[ROLE\]([^\[<]*)\[TEXT\]([^\[<]*)\[/TEXT\]"
)
_TURN_TYPE = pa.struct(
    {"role": pa.string(), **dict.fromkeys(Span._fields, pa.int32()), "loss": pa.bool_()}
)


def escape(text: str) -> str:
    for character, entity in _ESCAPE_SEQUENCES.items():
        text = text.replace(character, entity)
    return text


def unescape(text: str) -> str:
    for character, entity in reversed(_ESCAPE_SEQUENCES.items()):
        text = text.replace(entity, character)
    return text


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render turns as ``[INST]question[/INST]<s>answer</s>``, using ``[ROLE]name[TEXT]text[/TEXT]`` for other roles."""
    formats = {"user": "[INST]{1}[/INST]", "assistant": "<s>{1}</s>"}
    default_format = "[ROLE]{0}[TEXT]{1}[/TEXT]"
    return "".join(
        formats.get(role, default_format).format(escape(role), escape(text))
        for role, text in turns
    )


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of ``instruction_template`` back into turns."""
    turns, offset = [], 0
    while offset < len(formatted):
        if not (match := _TURN_PATTERN.match(formatted, offset)):
            raise ValueError(f"No turn starts at character {offset}")
        role = {1: "user", 2: "assistant"}.get(match.lastindex) or unescape(match[3])
        turns.append(Turn(role, unescape(match[match.lastindex])))
        offset = match.end()
    return turns


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Each conversation is rendered in a single task, in time quadratic in its number of turns. To bound memory, set
    ``max_turns`` or ``max_chars`` (total characters of turn text). Only conversations that exceed a limit are split,
    in turn order and always at turn boundaries. Each subsequent example starts with the most recent turns as context,
    as many as fit within half of each limit while leaving room for the next turn.

    Returns one row per example: ``conv_id``; ``piece``, the example's index within its conversation; the number of
    leading ``context_turns``, which are excluded from the loss; the ``formatted`` text; a ``rewrites_history`` flag;
    and ``turns``, each with its ``role``, the ``Span`` fields and a ``loss`` flag that is true if its text contributes
    to the loss. Text omitted by the template has an empty span.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Null ids are grouped into one conversation. Other columns are ignored.
    Empty input returns no rows.
    """
    turns_df = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    sorted_df = turns_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    schema = (
        f"conv_id {turns_df.dtypes[0][1]}, piece int, context_turns int, formatted string, rewrites_history boolean, "
        "turns array<struct<role string, start int, stop int, text_start int, text_stop int, loss boolean>>"
    )
    split = partial(
        _split_conversation,
        max_turns=max_turns or math.inf,
        max_chars=max_chars or math.inf,
    )
    render = partial(
        _format_sorted_batches,
        template=template,
        loss_roles=frozenset(loss_roles),
        split=split,
    )
    return map_batches(sorted_df, render, schema)


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[Span], bool]:
    """Return the formatted text, each turn's span, and whether the template rewrote earlier turns."""
    previous, spans = "", []
    for count in range(1, len(turns) + 1):
        current = template(turns[:count])
        if not current.startswith(previous):
            return *_locate_in_final(template, turns), True
        text_span = _locate_text(
            template, turns[:count], count - 1, current, len(previous)
        )
        spans.append(Span(len(previous), len(current), *text_span))
        previous = current
    return previous, spans, False


def _locate_in_final(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[Span]]:
    """Locate turns in the final rendering.

    Each span runs from the end of the previous turn's text to the end of its own. The last extends to the end of the
    output.
    """
    formatted, spans, start = template(turns), [], 0
    for index in range(len(turns)):
        text_start, text_stop = _locate_text(template, turns, index, formatted, start)
        spans.append(
            Span(
                start,
                text_stop if index < len(turns) - 1 else len(formatted),
                text_start,
                text_stop,
            )
        )
        start = text_stop
    return formatted, spans


def _locate_text(
    template: Template,
    turns: Sequence[Turn],
    index: int,
    formatted: str,
    min_offset: int,
) -> tuple[int, int]:
    probe_a, probe_b = (
        template(
            [
                *turns[:index],
                turns[index]._replace(text=placeholder),
                *turns[index + 1 :],
            ]
        )
        for placeholder in "ab"
    )
    if probe_a == probe_b:
        return min_offset, min_offset
    start = max(
        min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, formatted),
        ),
        min_offset,
    )
    suffixes = [text[start:][::-1] for text in (probe_a, probe_b, formatted)]
    return start, len(formatted) - min(
        _common_prefix_length(suffixes[0], suffixes[1]),
        _common_prefix_length(suffixes[0], suffixes[2]),
    )


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first.startswith(second[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _split_conversation(
    conversation: Iterable[Turn], max_turns: float, max_chars: float
) -> Iterator[tuple[list[Turn], int]]:
    """Yield each example's turns and the number of leading context turns that overlap the previous example."""
    turns, context_count, char_count = [], 0, 0
    for turn in conversation:
        if turns and (
            len(turns) >= max_turns or char_count + len(turn.text) > max_chars
        ):
            yield turns, context_count
            context_count = len(turns)
            char_budget = min(max_chars / 2, max_chars - len(turn.text))
            while context_count and (
                context_count > max_turns / 2 or char_count > char_budget
            ):
                char_count -= len(turns[-context_count].text)
                context_count -= 1
            turns = turns[len(turns) - context_count :]
        turns.append(turn)
        char_count += len(turn.text)
    yield turns, context_count


def _format_sorted_batches(
    batches: Iterator[pa.RecordBatch],
    template: Template,
    loss_roles: frozenset[str],
    split: Callable,
) -> Iterator[pa.RecordBatch]:
    fields = dict(
        piece=pa.int32(),
        context_turns=pa.int32(),
        formatted=pa.string(),
        rewrites_history=pa.bool_(),
    )
    id_field = {}

    def iter_rows() -> Iterator[tuple]:
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        ):
            id_field["conv_id"] = batch_slice["conv_id"].type
            conv_ids = batch_slice["conv_id"].to_pylist()
            yield from zip(
                conv_ids,
                map(Turn, text_strings(batch_slice, "role"), text_strings(batch_slice)),
            )

    def build_batch(records: Iterable[tuple]) -> pa.RecordBatch:
        example_type = pa.struct(id_field | fields | {"turns": pa.list_(_TURN_TYPE)})
        return pa.RecordBatch.from_struct_array(pa.array(records, example_type))

    examples, buffer_size = [], 0
    for conv_id, rows in groupby(iter_rows(), itemgetter(0)):
        for example_index, (turns, context_count) in enumerate(
            split(turn for _, turn in rows)
        ):
            formatted, spans, rewrites_history = locate_turns(template, turns)
            turn_records = [
                (
                    turn.role,
                    *span,
                    turn_index >= context_count and turn.role in loss_roles,
                )
                for turn_index, (turn, span) in enumerate(zip(turns, spans))
            ]
            examples.append(
                (
                    conv_id,
                    example_index,
                    context_count,
                    formatted,
                    rewrites_history,
                    turn_records,
                )
            )
            if (buffer_size := buffer_size + len(formatted) + len(turns)) > SLICE_BYTES:
                yield build_batch(examples)
                examples, buffer_size = [], 0
    if examples:
        yield build_batch(examples)
