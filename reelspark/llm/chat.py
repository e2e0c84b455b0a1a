"""Chat formatting whose text reads back as exactly the turns that went in.

A turn is written as three parts, each ended by a line break: ``### role``, its text and
``</turn>``. A parser reads the text back. A turn is first written as it is; where the parser recovers
anything else, the content in its way is escaped until source and recovered turn are equal.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "\n</turn>\n"
#: A control string in a text, with the backslashes before it.
CONTROL = re.compile(r"(\\*)(### |</turn>)")

TURN_SCHEMA = "conv_id long, position long, role string, formatted string, loss_start long, loss_end long"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def unescaped(text: str) -> str:
    """A text without the backslash that was put before each control string."""
    return CONTROL.sub(lambda m: m[0][1:], text)


def parse_turns(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the (escaped) text starts and ends.

    Raises ValueError where the text does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(text):
        line_end = text.find("\n", at)
        if not text.startswith(START, at) or line_end < 0:
            raise ValueError(f"no turn starts at {at}")
        end = text.find(END, line_end + 1)
        if end < 0:
            raise ValueError(f"the turn at {at} does not end")
        body = text[line_end + 1: end]
        if any(not slashes for slashes, _ in CONTROL.findall(body)):
            raise ValueError(f"an unescaped control string in the turn at {at}")
        role = text[at + len(START): line_end].encode("latin-1", "backslashreplace").decode("unicode_escape")
        turns.append((role, unescaped(body), line_end + 1, end))
        at = end + len(END)
    return turns


def format_turn(role: str, text: str) -> str:
    """One turn as text; content is escaped only where the parser would misread it."""
    plain_role, safe_role = role, role.encode("unicode_escape").decode("ascii")
    safe_text = CONTROL.sub(lambda m: "\\" + m[0], text)
    for as_role, as_text in ((plain_role, text), (plain_role, safe_text), (safe_role, safe_text)):
        written = f"{START}{as_role}\n{as_text}{END}"
        try:
            if [t[:2] for t in parse_turns(written)] == [(role, text)]:
                return written
        except ValueError:
            continue
    raise ValueError(f"a turn of {len(text)} characters does not read back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every turn formatted, in order: joined by ``position`` they are the conversation's text.

    ``turns`` holds conv_id, turn, role, text. A null role or text counts as empty, a null turn
    comes first, equal turns are ordered by role and text, repeated rows are kept. For turns of
    the assistant ``loss_start`` and ``loss_end`` give the place of the text in the whole
    conversation; they are null for others. Rows of a conversation stay together and in order,
    and tasks stream them, so a long conversation never has to fit in memory.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, position, length = None, 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != conv:
                    conv, position, length = conv_id, 0, 0
                written = format_turn(role, text)
                _, _, start, end = parse_turns(written)[0]
                spans = (length + start, length + end) if role == "assistant" else (None, None)
                rows.append((conv_id, position, role, written, *spans))
                position, length = position + 1, length + len(written)
            out = pd.DataFrame(rows, columns=["conv_id", "position", "role", "formatted", "loss_start", "loss_end"])
            yield out.astype({"loss_start": "Int64", "loss_end": "Int64"})

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (turns.select("conv_id", "turn", *text).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInPandas(write, TURN_SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, from parsing its formatted text and the spans under the loss mask.

    turns_sha256 digests role, line break, text, line break per turn; loss_sha256 digests the
    unescaped text between ``loss_start`` and ``loss_end``, loss_chars counts it; formatted_chars is the length of the
    text. ``formatted`` must come straight from ``format_conversations``, whose order it relies on.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]
        conv, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> tuple:
            return conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            done = []
            for conv_id, written, start, end in zip(*[batch[c] for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
                if conv_id != conv:
                    if conv is not None:
                        done.append(row())
                    conv, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, text, _, _ in parse_turns(written):
                    turns.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                if pd.notna(start):
                    masked = unescaped(written[int(start) - counts[2]: int(end) - counts[2]])
                    loss.update(masked.encode())
                    counts[1] += len(masked)
                counts[2] += len(written)
            yield pd.DataFrame(done, columns=columns)
        if conv is not None:
            yield pd.DataFrame([row()], columns=columns)

    return formatted.mapInPandas(digest, DIGEST_SCHEMA)
