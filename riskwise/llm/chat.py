"""Chat formatting: conversations of typed content parts as one training text.

A turn's content is a text or a list of parts: texts, images, audio and documents,
which may hold parts of their own.  A visitor walks the parts in order.  Texts are
written out; every attachment becomes a placeholder, and its reference and the number
of tokens that the placeholder will expand to are recorded.

A formatted turn is ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a newline.  All
control strings begin with ``<|``.  Where a role or text has these two characters, also
with backslashes between them, one more backslash is put between them, so that a text can
neither end its turn nor pose as an attachment, and reading back gives the very same text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.digests import group_digests

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Tokens of an attachment: one for each image patch of this edge in pixels, for each so many
#: seconds of audio, and so many for a document page without parts of its own.
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512

#: A formatted turn: its text, the character ranges that training learns from, and its attachments.
TURN_SCHEMA = ("formatted string, loss array<struct<start: int, end: int>>, attachments array<struct<"
               "place: int, kind: string, reference: string, tokens: long>>, attachment_tokens long")
_ARROW = {
    "formatted": pa.string(),
    "loss": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    "attachments": pa.list_(pa.struct([("place", pa.int32()), ("kind", pa.string()),
                                       ("reference", pa.string()), ("tokens", pa.int64())])),
    "attachment_tokens": pa.int64(),
}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _number(value) -> float:
    """A measure of an attachment; what is missing, negative or no number counts as 0."""
    try:
        return max(float(value), 0.0) if math.isfinite(float(value)) else 0.0
    except (TypeError, ValueError):
        return 0.0


class PartVisitor:
    """Flattens the parts of one turn.  Another kind of part needs one more method."""

    def __init__(self, role: str, learn: bool):
        self.pieces = [START, escape(role), SEPARATOR]
        self.length = sum(map(len, self.pieces))
        self.learn = learn
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def walk(self, parts: list) -> None:
        self.waiting = parts[::-1]
        while self.waiting:
            part = self.waiting.pop()
            if isinstance(part, str):
                part = {"type": "text", "text": part}
            if isinstance(part, dict):
                getattr(self, f"visit_{part.get('type')}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        text = escape(str(part.get("text") or ""))
        if text and self.learn:
            self.loss.append({"start": self.length, "end": self.length + len(text)})
        self._write(text)

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil(_number(part.get(side)) / PATCH_PIXELS) for side in ("width", "height"))
        self._attach("image", part, max(across * down, 1))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, max(math.ceil(_number(part.get("seconds")) * AUDIO_TOKENS_PER_SECOND), 1))

    def visit_document(self, part: dict) -> None:
        """A document with parts of its own is its placeholder, followed by these parts."""
        inner = part.get("parts")
        self._attach("document", part, 1 if inner else max(int(_number(part.get("pages"))), 1) * TOKENS_PER_PAGE)
        if isinstance(inner, list):
            self.waiting.extend(inner[::-1])

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 1)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        reference = part.get("ref")
        self.attachments.append({"place": self.length, "kind": kind, "tokens": tokens,
                                 "reference": None if reference is None else str(reference)})
        self._write(f"<|{kind}|>")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def finish(self) -> dict:
        return {"formatted": "".join(self.pieces) + END + "\n", "loss": self.loss, "attachments": self.attachments,
                "attachment_tokens": sum(a["tokens"] for a in self.attachments)}


def parts_of(text: str | None, parts: str | None) -> list:
    """The content of a turn: ``parts``, a JSON list, or else its plain ``text``."""
    if parts is not None:
        try:
            found = json.loads(parts)
        except (ValueError, RecursionError):
            found = None
        if isinstance(found, list):
            return found
    return [text or ""]


def format_turns(conversations: DataFrame, learn_from: tuple[str, ...] = ("assistant",),
                 parts: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role`` and the columns of ``TURN_SCHEMA``.

    A conversation's training text is ``formatted`` of its turns, joined in order of ``turn``.
    ``loss`` holds the ranges of characters in ``formatted`` that are texts of the roles
    ``learn_from``.  ``parts`` names a column with JSON lists of typed parts: ``text`` (with
    ``text``), ``image`` (``ref``, ``width``, ``height``), ``audio`` (``ref``, ``seconds``) and
    ``document`` (``ref``, ``pages`` or ``parts``).  Where it is null or no JSON list, the
    column ``text`` counts.  Null roles and texts are empty; a part of another type becomes
    a ``<|file|>``.  Every turn is formatted by itself, so no conversation has to fit a task."""
    content = F.col(parts).cast("string") if parts else F.lit(None).cast("string")
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                "role", F.col("text").alias("text"), content.alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for role, text, listed in zip(*[batch[name].to_pylist() for name in ("role", "text", "parts")]):
                visitor = PartVisitor(role or "", role in learn_from)
                visitor.walk(parts_of(text, listed))
                out.append(visitor.finish())
            made = [pa.array([row[name] for row in out], kind) for name, kind in _ARROW.items()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], batch["role"], *made],
                                             names=["conv_id", "turn", "role", *_ARROW])

    return rows.mapInArrow(run, f"conv_id long, turn long, role string, {TURN_SCHEMA}")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, as they were before; placeholders stay."""
    role, content = formatted.removeprefix(START).removesuffix(END + "\n").split(SEPARATOR, 1)
    return unescape(role), unescape(content)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatting keeps of each conversation, read back from the formatted turns.

    One row per ``conv_id``: ``n_turns``, ``turns_sha256`` over role, newline, text and newline of
    each turn, ``loss_chars`` and ``loss_sha256`` over the texts to learn from, ``formatted_chars``,
    and ``attachment_tokens``.  Turns count in order of ``turn`` (null first), then role and
    formatted text.  Rows without a ``conv_id`` belong to no conversation and are left out."""
    turns = format_turns(conversations.where("conv_id is not null"))
    # the text to learn from is cut out by its ranges and put before the turn, after its length
    learned = F.expr("array_join(transform(loss, r -> substring(formatted, r.start + 1, r.end - r.start)), '')")
    rows = turns.select("conv_id", "turn", "role", "formatted", "attachment_tokens", learned.alias("learned"))
    packed = rows.withColumn("packed", F.concat(F.length("learned"), F.lit(":"), "learned", "formatted"))

    def cut(text: str) -> tuple[str, str]:
        length, rest = text.split(":", 1)
        return rest[:int(length)], rest[int(length):]

    digests = group_digests(packed, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "formatted"], "packed", {
        "turns_sha256": lambda text: "{}\n{}\n".format(*read_turn(cut(text)[1])),
        "loss_sha256": lambda text: unescape(cut(text)[0])})
    plain = F.expr(r"regexp_replace(learned, r'<\\(\\*)\|', '<$1|')")
    counts = rows.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sum(F.length(plain)).cast("long").alias("loss_chars"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        F.sum("attachment_tokens").alias("attachment_tokens"))
    return counts.join(digests, "conv_id").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "attachment_tokens")
