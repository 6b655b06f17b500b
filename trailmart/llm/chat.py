"""Reconstruct conversations from a chat event log and render them as training text with a loss mask.

An event has conv_id, turn (the position of the message it applies to), seq (its order in the log), kind,
role and text. The kind determines its effect on the latest message in its turn:

- `message` starts a new message;
- `delta` appends streamed text;
- `edit` and `regenerate` replace the accumulated text with the event's text;
- `delete` marks the message as deleted until an edit or regeneration restores it.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmart.llm.columns import to_valid_text

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_BLOCK = 1024
PIECE_CHARS = 2**20
_RENDERED_SCHEMA = "block long, piece int, n_turns int, text string, loss_spans array<struct<start: int, end: int>>"


class ChatTemplate:
    """Control strings that delimit each turn, with escaping to prevent message text from injecting them.

    `markers` maps each role to its opening and closing strings. For any other role, the name is written between
    the first two strings of `other`. Escaping inserts a backslash after the first character of each control string
    in the text (`<\\/s>`), including already escaped ones. It is reversible and leaves all other text unchanged.
    """

    def __init__(
        self, markers: Mapping[str, tuple[str, str]], other: tuple[str, str, str]
    ):
        self._markers, self._other = dict(markers), other
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        controls = sorted(
            {*other, *(control for pair in markers.values() for control in pair)}
        )
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control) for control in controls
        ):
            raise ValueError(
                "control strings must look like <name> or [name], so that no two can overlap"
            )
        if len({*self._roles, other[0]}) <= len(markers):
            raise ValueError("each role needs an opening string of its own")
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in control_parts)
        )
        self._escape = re.compile(
            "|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in control_parts)
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        return self._escape.sub("", text) if "\\" in text else text

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as (opening string, escaped text, closing string)."""
        start, middle, end = self._other
        opening, closing = self._markers.get(role) or (
            start + self.escape(role) + middle,
            end,
        )
        return opening, self.escape(text), closing

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each turn of a rendered conversation."""
        parts = self._control.split(rendered)
        sections = zip(parts[1::2], parts[2::2])
        for opening, content in sections:
            if opening in self._roles:
                yield self._roles[opening], self.unescape(content)
            else:
                yield self.unescape(content), self.unescape(next(sections)[1])
            next(sections)


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


class _Event(NamedTuple):
    conv_id: object
    block: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str
    text: str


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert complete messages (conv_id, turn, role, text) to `message` events, preserving duplicates."""
    seq = F.lit(None).cast("long").alias("seq")
    kind = F.lit(MESSAGE).alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Iterable[str] = ("assistant",),
    train_on_closing: bool = False,
) -> DataFrame:
    """Replay events and render the final messages as (conv_id, block, piece, n_turns, text, loss_spans).

    A conversation normally produces one row. Very long ones are partitioned into blocks of TURNS_PER_BLOCK turns,
    and each block is split at turn boundaries into pieces of about PIECE_CHARS characters. Concatenating them in
    (block, piece) order gives the full text. `loss_spans` cover the message text of `trained_roles`, plus the
    closing strings if `train_on_closing` is set.

    A null role or text is treated as empty, a null kind defaults to `message`, and unknown kinds are ignored.
    Rows with a null conv_id form one conversation. Null turn and seq values sort last, with ties broken by kind,
    role and text. Identical events with a non-null seq are deduplicated. An event for a turn with no message
    starts one. Other columns are dropped. An empty log or a conversation with no remaining messages yields no rows.
    """
    loss_roles = frozenset(trained_roles)
    piece_chars = PIECE_CHARS
    turn = F.col("turn").cast("long")
    kind = F.coalesce("kind", F.lit(MESSAGE))
    block = F.floor(turn / TURNS_PER_BLOCK)
    event_log = events.select(
        "conv_id",
        block,
        turn,
        F.col("seq").cast("long"),
        kind,
        to_valid_text("role"),
        to_valid_text("text"),
    )
    event_log = event_log.toDF(*_Event._fields).where(F.col("kind").isin(*KINDS))
    schema = StructType(
        [event_log.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_pieces(messages: Iterator[tuple[str, str]]) -> Iterator[dict]:
        turns, spans, length = [], [], 0
        for role, text in messages:
            opening, body, closing = template.render(role, text)
            turns.append(opening + body + closing)
            start = length + len(opening)
            length = length + len(turns[-1])
            if role in loss_roles:
                spans.append(
                    {
                        "start": start,
                        "end": length if train_on_closing else start + len(body),
                    }
                )
            if length >= piece_chars:
                yield {
                    "n_turns": len(turns),
                    "text": "".join(turns),
                    "loss_spans": spans,
                }
                turns, spans, length = [], [], 0
        if turns:
            yield {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_events = (
            _Event(**row) for batch in batches for row in batch.to_pylist()
        )
        rows, buffered_chars = [], 0
        for (conv_id, block_id), block_events in groupby(
            sorted_events, attrgetter("conv_id", "block")
        ):
            for piece_index, piece in enumerate(
                render_pieces(_replay_events(block_events))
            ):
                rows.append(
                    {
                        "conv_id": conv_id,
                        "block": block_id,
                        "piece": piece_index,
                        **piece,
                    }
                )
                buffered_chars += len(piece["text"])
                if buffered_chars >= piece_chars:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sort_keys = [
        "conv_id",
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("seq"),
        kind_order,
        "role",
        "text",
    ]
    return (
        event_log.repartition("conv_id", "block")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(render_partition, schema)
    )


def _replay_events(events: Iterable[_Event]) -> Iterator[tuple[str, str]]:
    """Yield the role and final text of each message from sorted events, buffering one message at a time."""
    for _, turn_events in groupby(events, attrgetter("turn")):
        role = ""
        parts = []
        is_deleted = False
        previous = None
        for event in turn_events:
            if event == previous and event.seq is not None:
                continue
            if event.kind == MESSAGE and previous and not is_deleted:
                yield role, "".join(parts)
            role = event.role if event.kind == MESSAGE else role or event.role
            if event.kind == DELTA:
                parts.append(event.text)
            else:
                parts = [event.text]
                is_deleted = event.kind == DELETE
            previous = event
        if not is_deleted:
            yield role, "".join(parts)
