"""Build training text by replaying chat event logs into their final messages.

A log has one row per event, in any order, and follows ``EVENT_SCHEMA``. ``seq`` orders the events within
a conversation. ``turn`` is the position of the message an event applies to, and ``message_id``
distinguishes messages that share a turn. The ``kind`` of an event is one of:

``message``     starts a message with its ``role`` and optional initial ``text``
``delta``       appends streamed ``text`` to the message
``edit``        replaces the message content with ``text``
``regenerate``  discards the content streamed so far and restarts the response with ``text``
``delete``      removes the message, e.g. a turn on a branch abandoned after an edit
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.llm.tasks import map_rows, sanitize_text

EVENT_SCHEMA = "conv_id bigint, seq bigint, turn bigint, message_id bigint, kind string, role string, text string"
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 256

_PART_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, ignored_events bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, the role, a newline, the text, ``closing`` and another newline.

    To prevent turn injection, roles and text are escaped: backslashes are doubled, and a backslash is inserted after
    a marker's first character. Both markers must start with the same character and contain it nowhere else.
    The loss mask covers the text of ``learned_role`` turns, plus their closing markers if ``learn_closing`` is set.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self):
        markers = self.opening + self.closing
        first_char = self.opening[:1]
        prefix_free = not (
            self.opening.startswith(self.closing)
            or self.closing.startswith(self.opening)
        )
        if not (
            prefix_free
            and self.closing[0] == first_char
            and markers.count(first_char) == 2
        ) or {"\\", "\n"} & set(markers):
            raise ValueError(
                "markers must differ, begin with one character found nowhere else, and hold no \\ or \\n"
            )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the text with its loss spans as [start, end) code point offsets."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role).replace("\n", "\\\n") + "\n"
            body = self.escape(text)
            if role == self.learned_role:
                start = offset + len(header)
                spans.append(
                    (start, start + len(body) + self.learn_closing * len(self.closing))
                )
            parts.append(f"{header}{body}{self.closing}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by ``render`` back into (role, text) turns."""
        for turn in formatted.split(self.closing + "\n")[:-1]:
            role, text = re.fullmatch(
                r"(?s)((?:[^\\\n]|\\.)*+)\n(.*)", turn.removeprefix(self.opening)
            ).groups()
            yield self.unescape(role), self.unescape(text)

    def escape(self, text: str) -> str:
        return self._control.sub(r"\g<0>\\", text)

    def unescape(self, escaped: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", escaped)

    @cached_property
    def _control(self) -> re.Pattern:
        first_char, opening, closing = map(
            re.escape, (self.opening[0], self.opening[1:], self.closing[1:])
        )
        return re.compile(rf"\\|{first_char}(?={opening}|{closing})")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay each conversation's events and render the final messages with a loss mask.

    Returns ``conv_id``, ``part``, ``n_turns``, ``ignored_events``, ``text`` and ``loss_spans``. A part covers
    ``turns_per_part`` turn numbers, so a typical conversation is one row and a very long one is split across
    tasks. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, a null id is a valid key, and a null ``seq`` or ``turn`` sorts last.
    Duplicate events are applied once. Ties on ``seq`` are broken by kind, in the order of the module docstring,
    and ties on ``turn`` by role and text. Events of an unknown kind and deltas for a deleted message are
    skipped and counted in ``ignored_events``. Other columns are ignored.
    """
    numeric_cols = [
        F.col(name).cast("bigint") for name in ("conv_id", "seq", "turn", "message_id")
    ]
    log_df = events.select(
        *numeric_cols,
        *(sanitize_text(name).alias(name) for name in ("kind", "role", "text")),
    )
    log_df = log_df.select(
        "conv_id",
        part_index(F.col("turn"), turns_per_part).alias("part"),
        *log_df.columns[1:],
    )
    kind_order = F.array_position(
        F.lit([MESSAGE, DELTA, EDIT, REGENERATE, DELETE]), F.col("kind")
    )
    sort_keys = [
        "conv_id",
        "part",
        F.asc_nulls_last("seq"),
        kind_order,
        *log_df.columns[3:],
    ]
    sorted_df = log_df.repartition("conv_id", "part").sortWithinPartitions(*sort_keys)
    return map_rows(sorted_df, partial(_render_parts, template), _PART_SCHEMA)


def part_index(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains ``turn``."""
    return F.coalesce(
        F.call_function("div", turn, F.lit(turns_per_part)), F.lit(_LAST_PART)
    )


def _render_parts(template: ChatTemplate, events: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, part), part_events in groupby(events, itemgetter(0, 1)):
        turns, ignored_count = _apply_events(
            event[3:] for event, _ in groupby(part_events)
        )
        yield conv_id, part, len(turns), ignored_count, *template.render(turns)


def _apply_events(events: Iterable[tuple]) -> tuple[list[tuple[str, str]], int]:
    """Apply events in order and return the final (role, text) turns and the number of ignored events."""
    roles = {}
    texts = {}
    deleted_keys = set()
    ignored_count = 0
    for turn, message_id, kind, role, text in events:
        message_key = turn, message_id
        if kind in (MESSAGE, EDIT, REGENERATE):
            texts[message_key] = [text]
            deleted_keys.discard(message_key)
        elif kind == DELTA and message_key not in deleted_keys:
            texts.setdefault(message_key, []).append(text)
        elif kind == DELETE:
            texts.pop(message_key, None)
            deleted_keys.add(message_key)
        else:
            ignored_count += 1
            continue
        roles[message_key] = role or roles.get(message_key, "")
    sorted_turns = sorted(
        (key[0] is None, key[0], roles[key], "".join(deltas))
        for key, deltas in texts.items()
    )
    return [(role, text) for *_, role, text in sorted_turns], ignored_count
