"""Chat transcripts for training, rebuilt from an event log.

A chat service logs what happens: whole messages, streamed pieces, edits and
regenerated answers. The log is gathered by conversation, sorted by sequence
number and folded into the final messages, which a template renders as one text
with the spans that a model should learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def fold(events: Iterable[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) messages from (kind, target, role, text) events in order.

    * ``message`` adds a message.
    * ``delta`` adds to the last message; if that has another role, it begins one.
    * ``edit`` replaces the text of message number ``target`` and drops what followed.
    * ``regenerate`` drops message number ``target`` and what followed; its new text comes in later events.

    Messages are numbered from 0; without a target the last one is meant. An
    edit of a message that doesn't exist adds it. Other kinds change nothing.
    """
    messages: list[list] = []
    for kind, target, role, text in events:
        at = len(messages) - 1 if target is None else target
        if kind == "delta" and messages and messages[-1][0] == role:
            messages[-1][1].append(text)
        elif kind in ("message", "delta"):
            messages.append([role, [text]])
        elif kind == "edit":
            role = messages[at][0] if 0 <= at < len(messages) else role
            messages[max(at, 0):] = [[role, [text]]]
        elif kind == "regenerate":
            del messages[max(at, 0):]
    return [(role, "".join(parts)) for role, parts in messages]


def escape(text: str) -> str:
    """``text`` with a backslash inside every ``<|``, so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also ends at a line break, so this is written ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(messages: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The transcript, and start and end of each learned text in it (code points, end exclusive)."""
    out, at, spans = [], 0, []
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans += [at + len(head), at + len(head) + len(body)]
        out += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a transcript that ``render`` made."""
    turns = (turn.split("\n", 1) for turn in formatted.removesuffix(f"{END}\n").removeprefix(START).split(f"{END}\n{START}"))
    return [(unescape_role(role), unescape(text)) for role, text in turns] if formatted else []


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` of each conversation in an event log.

    ``events`` has ``conv_id, seq, kind, target, role, text``. Null roles and
    texts count as empty, a null kind as ``message``. Events of one sequence
    number are taken in the order of their other columns, those without a number last. Repeated rows count
    as often as they occur. Rows without a ``conv_id`` make one conversation
    without one. An empty log gives an empty result; other columns are ignored.

    A conversation becomes one text and so passes through one task.
    """
    event = F.struct(F.col("seq").isNull().alias("unnumbered"), "seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.col("target").cast("bigint").alias("target"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("log"))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rendered = [render(fold((e["kind"], e["target"], e["role"], e["text"]) for e in log)) for log in batch["log"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [r[0] for r in rendered],
                                "loss_spans": [r[1] for r in rendered]})

    return logs.mapInPandas(formatted, "conv_id bigint, formatted string, loss_spans array<bigint>")


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What transcripts hold, read back from them: turns, learned text and length.

    ``turns_sha256`` is over role, line break, text and line break of each
    turn, ``loss_sha256`` over all learned texts in a row.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                turns = parse(text)
                learned = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return transcripts.mapInPandas(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                            "loss_sha256 string, formatted_chars bigint")
