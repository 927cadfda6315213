r"""Chat formatting: turns of typed content parts as training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document.  Each part type has its
own rule for what it leaves in the text: texts stay, attachments leave a placeholder, and
their references are kept in order beside it.  A placeholder stands for as many tokens as the
model later expands it to.

Turns are written as <|role|>role<|text|>text<|end|>.  Text parts that follow each other are one
text.  Control strings of common chat templates inside a text get a backslash behind their first character, and those that already
have backslashes there get one more, so reading a text back removes exactly one.

Null texts and roles count as empty, a null or empty content gives an empty text, and parts
of an unknown type are treated as text.  Turns with the same number follow each other by role
and text.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(?:/?s>|/?INST\]|/?SYS>|\|)"
ESCAPE = rf"([<\[]\\*)(?={CONTROL})"
UNESCAPE = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
PART = "struct<type:string,text:string,ref:string,units:bigint>"

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
EXPANSION = {"image": 256, "audio": 25, "document": 512}


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE, r"$1\\")


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def _by_type(part: Column, attachment, text: Column) -> Column:
    """Choose by a part's type: attachment(type) for the attachments, else text."""
    kinds = list(EXPANSION)
    chosen = F.when(part["type"] == kinds[0], attachment(kinds[0]))
    for kind in kinds[1:]:
        chosen = chosen.when(part["type"] == kind, attachment(kind))
    return chosen.otherwise(text)


def _body(content: Column) -> Column:
    """The parts as one text: attachments as placeholders, and the text between them escaped as a whole."""
    empty = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def add(body: Column, part: Column) -> Column:
        place = lambda kind: F.struct(F.concat(body["done"], escaped(body["text"]), F.lit(f"<|{kind}|>")).alias("done"), F.lit("").alias("text"))
        text = F.concat(body["text"], F.coalesce(part["text"], F.lit("")))
        return _by_type(part, place, F.struct(body["done"].alias("done"), text.alias("text")))

    return F.aggregate(content, empty, add, lambda body: F.concat(body["done"], escaped(body["text"])))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, content array of PART).

    Returns conv_id, turn, formatted, loss_start and loss_end (code points of `formatted` that
    the loss covers: the content of assistant turns), attachments in order (type, ref) and
    attachment_tokens, what the placeholders expand to.
    """
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    units = lambda p: F.coalesce(p["units"], F.lit(1))
    tokens = F.transform(content, lambda p: _by_type(p, lambda kind: units(p) * EXPANSION[kind], F.lit(0).cast("bigint")))
    attached = F.filter(content, lambda p: F.coalesce(p["type"].isin(*EXPANSION), F.lit(False)))
    head = F.concat(F.lit("<|role|>"), escaped(F.col("role")), F.lit("<|text|>"))
    start = F.length("_head")
    return turns.select("conv_id", "turn", "role", head.alias("_head"), _body(content).alias("_body"),
                        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"))).alias("attachments"),
                        F.aggregate(tokens, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("attachment_tokens")).select(
        "conv_id",
        "turn",
        F.concat("_head", "_body", F.lit("<|end|>")).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("role") == "assistant", start + F.length("_body")).otherwise(start).alias("loss_end"),
        "attachments",
        "attachment_tokens",
    )


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    return ((unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted))


class _Digest:
    """What one conversation reads back as, turn by turn."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.chars, self.loss = conv_id, 0, 0, 0
        self.all, self.masked = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        masked = unescaped(formatted[start:end])
        self.masked.update(masked.encode())
        self.loss += len(masked)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss, self.masked.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each closed by a line feed),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars.  Turns
    stream through in order, so a conversation may have any number of them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(done: list[_Digest]) -> pa.RecordBatch:
            columns = zip(*(d.row() for d in done), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        current = None
        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current] if current else []
                    current = _Digest(conv_id)
                current.add(formatted, start, end)
            if done:
                yield written(done)
        if current:
            yield written([current])

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                            "loss_sha256 string, formatted_chars bigint")
    )


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns whose content is a single text part, from plain rows (conv_id, turn, role, text)."""
    part = F.struct(F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("bigint").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("content"))
