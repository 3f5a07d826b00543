"""Chat conversations as marked-up text segments with loss flags.

A template names the markers around each role's turns, the roles that are
learned from, and which role may follow which: a finite-state machine whose
state is the last role. Conversations are sorted and read as a stream, so
memory does not depend on their length. Control strings inside a text are
escaped, which :func:`read_back` undoes.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare


@dataclass(frozen=True)
class Template:
    """Markers per role, learned roles and allowed successions (None: the start)."""

    markers: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    #: Around the name of any other role, and after its text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def controls(self) -> tuple[str, ...]:
        """Every marker; none may hold the first character of one further on than at its start."""
        return (*(m for pair in self.markers.values() for m in pair), *self.other)

    def opening(self, role: str) -> str:
        if role in self.markers:
            return self.markers[role][0]
        return self.other[0] + self.escape(role) + self.other[1]

    def closing(self, role: str) -> str:
        return self.markers[role][1] if role in self.markers else self.other[2]

    def escape(self, text: str) -> str:
        r"""Put a backslash after the first character of each control string: ``<s>`` becomes ``<\s>``.

        One that already has backslashes there gets one more, so that none is ambiguous.
        """
        return _controls(self.controls()).sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return _controls(self.controls()).sub(lambda m: m[0][1:], text)

    def parse_turn(self, formatted: str) -> tuple[str, str]:
        """(role, text) of one formatted turn."""
        for role, (start, end) in self.markers.items():
            if formatted.startswith(start) and formatted.endswith(end):
                return role, self.unescape(formatted[len(start):len(formatted) - len(end)])
        start, middle, end = self.other
        role, _, text = formatted.removeprefix(start).removesuffix(end).partition(middle)
        return self.unescape(role), self.unescape(text)


@lru_cache
def _controls(controls: tuple[str, ...]) -> re.Pattern:
    """A control string's first character, any backslashes, and its rest."""
    return re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in controls))


SEGMENTS = "conv_id bigint, turn bigint, segment int, role string, text string, loss boolean, in_order boolean"


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per segment: conv_id, turn (from 0), segment (0 opening, 1 text, 2 closing), role, text, loss, in_order.

    Rows of a conversation are taken by ``turn``, nulls first, and ties by role
    and text; repeated rows are turns of their own. A null text or role counts
    as empty. ``in_order`` is false where the role may not follow the one
    before; such turns are formatted all the same. The result is sorted by
    conversation, turn and segment within each partition. Other columns are
    ignored, and an empty table gives an empty result.
    """
    prepare(rows.sparkSession)

    def segments(batches):
        conv, turn, last = object(), 0, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conv:
                    conv, turn, last = conv_id, 0, None
                fits = role in template.follows.get(last, ())
                for k, (part, loss) in enumerate(((template.opening(role), False),
                                                  (template.escape(text), role in template.learned),
                                                  (template.closing(role), False))):
                    out.append((conv_id, turn, k, role, part, loss, fits))
                turn, last = turn + 1, role
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.string(),
                                                                pa.string(), pa.bool_(), pa.bool_()))],
                    ["conv_id", "turn", "segment", "role", "text", "loss", "in_order"])

    ordered = (rows.select(F.col("conv_id").cast("bigint").alias("c"), F.col("turn").alias("t"),
                           F.coalesce("role", F.lit("")).alias("r"), F.coalesce("text", F.lit("")).alias("x"))
               .repartition("c").sortWithinPartitions("c", "t", "r", "x").select("c", "r", "x"))
    return ordered.mapInArrow(segments, SEGMENTS)


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what the formatted text holds: turns and learned text as digests, and lengths.

    ``segments`` must come in the order in which :func:`format_conversations`
    gives them. Only one turn is held at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def digests(batches):
        conv, state = None, None

        def row():
            return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]

        def batch_of(done):
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        held = ""
        for batch in batches:
            done = []
            for conv_id, part, segment, loss, fits in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conv:
                    if state is not None:
                        done.append(row())
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                held += part
                state[4] += len(part)
                state[5] &= fits
                if loss:
                    learned = template.unescape(part)
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                if segment == 2:
                    role, text = template.parse_turn(held)
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    held = ""
            if done:
                yield batch_of(done)
        if state is not None:
            yield batch_of([row()])

    return segments.select("conv_id", "text", "segment", "loss", "in_order").mapInArrow(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
                 " formatted_chars bigint, valid boolean")
