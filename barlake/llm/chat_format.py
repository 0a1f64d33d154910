"""Chat transcripts from event logs, rendered for training.

A conversation is logged as events: whole messages, streamed pieces of them,
edits and regenerations. Logs are partitioned by conversation and sorted by
sequence number; a task then folds one conversation at a time into its final
messages and renders them with turn marks and a loss mask over what the
assistant says.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Kinds of event. A ``message`` opens a message with its text; a ``delta``
#: adds to the message that its ``message`` names, opening it if need be; an
#: ``edit`` replaces its text; a ``regenerate`` empties it for new deltas; both
#: of the latter discard what was said after it.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"

EVENT_SCHEMA = "conv_id bigint, seq bigint, kind string, message string, role string, text string"

RENDERED_SCHEMA = (
    "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, stop: bigint>>"
)


def escape(text: str) -> str:
    """``text`` without any control string: ``<|`` becomes ``<||``."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """The final (role, text) messages of one conversation's sorted events. An
    event that repeats the one before it, sequence number included, counts
    once, unless it is a whole message."""
    messages: list[list] = []
    place: dict[str, int] = {}
    previous = None
    for event in events:
        kind, name = event["kind"], event["message"]
        if event == previous and kind != MESSAGE:
            continue
        previous = event
        text = event["text"] or ""
        if kind == MESSAGE or name not in place:
            if kind != MESSAGE and kind != DELTA:
                continue
            if name is not None:
                place[name] = len(messages)
            messages.append([event["role"] or "", [text]])
            continue
        at = place[name]
        if kind == DELTA:
            messages[at][1].append(text)
            continue
        messages[at][1] = [text] if kind == EDIT else []
        del messages[at + 1 :]
        place = {n: i for n, i in place.items() if i <= at}
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The transcript, and the ranges of code points that the loss counts: the
    text of each assistant message."""
    out, at, spans = [], 0, []
    for role, text in messages:
        head, body = f"{START}{escape(role).replace('\n', '<|n|>')}\n", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        out += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a transcript: the inverse of ``render``."""
    messages = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(f"{END}\n").partition("\n")
        messages.append((unescape(role.replace("<|n|>", "\n")), unescape(text)))
    return messages


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` for each conversation in
    the columns of ``EVENT_SCHEMA``; other columns are ignored.

    Events of equal ``seq`` are taken in the order of their other columns; NULL
    texts and roles are empty, and rows with a NULL ``conv_id`` form one
    conversation. Edits and regenerations of an unknown message have no effect.
    """
    order = ["conv_id", "seq", "kind", "message", "role", "text"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, log in groupby(records(batches), key=lambda e: e["conv_id"]):
            text, spans = render(fold(log))
            out.append({"conv_id": conv_id, "formatted": text, "loss_spans": spans})
            size += len(text)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span))])
    logs = events.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return logs.mapInArrow(rows, RENDERED_SCHEMA)


def message_events(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log with
    one whole message for each row."""
    none = F.lit(None).cast("string")
    return turns.select(
        "conv_id", F.col("turn").alias("seq"), F.lit(MESSAGE).alias("kind"), none.alias("message"), "role", "text"
    )
