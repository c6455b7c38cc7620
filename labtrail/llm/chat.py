"""Rebuild conversations from a chat service's event log, and render them for training.

The log has the columns ``conv_id``, ``turn`` (message position in the conversation), ``message_id``,
``seq`` (event order), ``action``, ``role`` and ``text``. The actions are:

================  ===================================================================
``start``         Start a message with a role and optional text.
``delta``         Append streamed text.
``edit``          Replace the text.
``regenerate``    Discard the current response and restart it with this text.
``delete``        Delete the message. A later start, edit or regenerate recreates it.
================  ===================================================================
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from labtrail.llm.arrays import BATCH_BYTES

SECTION_TURNS = 1024

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Control strings (these three delimiters and the ``reserved`` strings) are escaped in roles and text
    by inserting a backslash after their first character. Literal backslashes are doubled.
    """

    turn_start: str = "<s>"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        for control in self._controls:
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            n_overlaps = sum(
                (control in other) + other.startswith(suffixes)
                for other in self._controls
            )
            if not suffixes or "\\" in control or n_overlaps > 1:
                raise ValueError(
                    f"the control string {control!r} is too short, holds a backslash or overlaps one"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs, returning the text and the ``trained_role`` loss spans as code point offsets."""
        parts, spans, offset = [], [], 0
        for role, text in messages:
            header = self.turn_start + self.escape(role) + self.role_end
            body = self.escape(text)
            if role == self.trained_role:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + self.turn_end)
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.turn_start).split(self.role_end)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Replay an event log and render the final messages as ``conv_id``, ``section``, ``text`` and ``loss_spans``.

    Each conversation produces one row, section 0. Conversations longer than ``section_turns`` turns are
    split into additional sections, which are rendered independently and can be concatenated in order.

    Redelivered events are deduplicated, and events with a null or unknown action are ignored. A null text
    or role is treated as empty, and text is never truncated. Null turns and sequence numbers sort first,
    and a null ``conv_id`` or ``message_id`` is treated as a regular id. Messages within a turn are ordered by
    role and text. An empty log, or a conversation whose messages are all deleted, produces no rows.
    """
    sort_columns = [
        "conv_id",
        "section",
        "turn",
        "message_id",
        "seq",
        "action",
        "role",
        "text",
    ]

    def render_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, section_events in groupby(_rows(batches), itemgetter(0, 1)):
            turns = (
                _resolve_messages(turn_events)
                for _, turn_events in groupby(section_events, itemgetter(2))
            )
            text, spans = template.render(message for turn in turns for message in turn)
            if text:
                yield *key, text, spans

    section_expr = f"greatest(bigint(turn) DIV {section_turns}, 0) AS section"
    return (
        events.selectExpr("bigint(conv_id) AS conv_id", section_expr, *sort_columns[2:])
        .repartition("conv_id", "section")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            lambda batches: _to_record_batches(
                render_sections(batches), _FORMATTED_SCHEMA
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute checksums for validation against the source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask) and
    ``formatted_chars``. Digests are updated incrementally, one section at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, sections in groupby(_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for _, _, rendered, spans in sections:
                turns = template.parse(rendered)
                loss_text = "".join(
                    template.unescape(rendered[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(rendered)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    return (
        formatted.select(*_FORMATTED_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
        .mapInArrow(
            lambda batches: _to_record_batches(
                compute_digests(batches), _DIGEST_SCHEMA
            ),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )


def _resolve_messages(turn_events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Replay the sorted events of one turn and return its final (role, text) pairs."""
    messages = []
    for _, message_events in groupby(turn_events, itemgetter(3)):
        current_role, parts, is_deleted = "", [], False
        for (*_, action, role, text), _ in groupby(message_events):
            if action in ("start", "edit", "regenerate"):
                current_role = role or current_role
                parts = [text or ""]
                is_deleted = False
            elif action == "delta":
                current_role = role or current_role
                parts.append(text or "")
            elif action == "delete":
                is_deleted = True
        if parts and not is_deleted:
            messages.append((current_role, "".join(parts)))
    return sorted(messages)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(len(value) for value in row if isinstance(value, str))
        if buffer_size >= BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
