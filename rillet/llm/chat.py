"""Format conversations through a template that is only ever called, never inspected.

The renderer turns a list of turns into text. Each turn's span is found by rendering
successive prefixes and comparing consecutive outputs: what the longer one adds is the new
turn. A template whose longer output does not begin with the shorter one rewrites history,
and the conversation is reported as such instead of being given wrong spans. A probe
character in place of the turn's text then shows where the text lies inside its span, which
is what a loss mask needs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBE = "\ue000"
BACKSLASH = "\\"
Turns = list[tuple[str, str]]
SPANS = ("conv_id bigint, position bigint, role string, piece string, start bigint, text_start bigint, "
         "text_end bigint, in_loss boolean, rewrites_history boolean")


def escape(text: str) -> str:
    """Break up the template's control strings; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("#", "\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: Turns) -> str:
    """One line ``### role: text</turn>`` a turn, with control strings inside roles and texts escaped."""
    return "".join(f"### {escape(role).replace(':', BACKSLASH + ':')}: {escape(text)}</turn>\n" for role, text in turns)


def read_turn(piece: str) -> tuple[str, str]:
    """The role and text that ``marked_turns`` wrote as ``piece``."""
    role, text = re.fullmatch(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", piece, re.DOTALL).groups()
    return unescape(role), unescape(text)


def locate_turn(render: Callable[[Turns], str], before: Turns, turn: tuple[str, str]) -> tuple:
    """The text that ``turn`` adds after ``before``, and where the turn's own text lies in it.

    Returns (None, None, None) when adding the turn changes what was rendered before it. The two
    positions are None when the template changes the text's surroundings along with the text.
    """
    known = render(before)
    piece, probe = render([*before, turn]), render([*before, (turn[0], PROBE)])
    if not (piece.startswith(known) and probe.startswith(known)):
        return None, None, None
    piece = piece[len(known):]
    head, found, tail = probe[len(known):].partition(PROBE)
    if not found or len(head) + len(tail) > len(piece) or not (piece.startswith(head) and piece.endswith(tail)):
        return piece, None, None
    return piece, len(head), len(piece) - len(tail)


def format_conversations(turns: DataFrame, render: Callable[[Turns], str] = marked_turns, context: int | None = None,
                         loss_role: str = "assistant") -> DataFrame:
    """One row per turn: its formatted piece, its start in the conversation's formatted text, the
    text's place inside the piece, and whether that text counts towards the loss.

    ``turns`` has conv_id, turn, role and text. ``context`` is how many earlier turns can influence
    how a turn is rendered. None, which suits any template, renders whole prefixes, at a cost that grows with
    the square of a conversation's length; for ``marked_turns``, 0 or more will do. Joining a conversation's pieces gives its formatted text.

    Rows of one conversation come in order within one partition, and a task holds only ``context``
    turns of it at a time (all with None). Turns with the same number are ordered by role and text, and repeated rows
    are repeated turns. Null roles and texts are empty. Rows without a conv_id form one conversation.
    Where the template rewrites history, the turn has ``rewrites_history`` and no piece.
    """

    def run(batches):
        conversation, before, position, start = object(), [], 0, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, before, position, start = conv, [], 0, 0
                piece, text_start, text_end = locate_turn(render, before, (role, text))
                rows.append((conv, position, role, piece, start, text_start, text_end, role == loss_role, piece is None))
                position, start = position + 1, start + len(piece or "")
                before.append((role, text))
                if context is not None:
                    del before[:max(0, len(before) - context)]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 3, pa.bool_(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[x.split()[0] for x in SPANS.split(", ")])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", text("role"), text("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SPANS))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in one row, to compare runs and to audit losses.

    Takes the rows of ``format_conversations`` as it returns them. turns_sha256 covers each turn's role
    and text, loss_sha256 all text under the loss mask. Hashes are fed turn by turn, so a conversation of
    any length takes constant memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def run(batches):
        state = None

        def closed(s):
            return s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]

        for batch in batches:
            rows = []
            columns = ("conv_id", "position", "piece", "text_start", "text_end", "in_loss")
            for conv, position, piece, a, b, in_loss in zip(*(batch.column(c).to_pylist() for c in columns)):
                if position == 0:
                    if state:
                        rows.append(closed(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    learned = unescape(piece[a:b])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(piece)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(closed(state), kinds)], names=names)

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
