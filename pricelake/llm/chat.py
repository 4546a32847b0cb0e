"""Chat turns as training text: typed content parts, a reversible template and a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order. Attachments become numbered placeholders, their
references and expanded token counts are recorded, and text is escaped so that
no text can be taken for a mark of the template. A formatted conversation is its
turns' segments one after the other, so it can be of any length: no step needs
it in one piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = "array<struct<kind string, text string, ref string, units int>>"
SEGMENT_TYPE = ("struct<formatted string, loss_start int, loss_end int, n_chars int,"
                " attachments array<struct<position int, kind string, ref string, n_tokens int>>>")

#: Tokens that one unit of an attachment takes up once a model expands its placeholder:
#: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
_ROLE_MARKS = {escaped: plain for plain, escaped in _ROLE_ESCAPES.items()}


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash goes in between, and before backslashes that stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class TurnVisitor:
    """Visits the parts of one turn in order and gathers its text and attachments.

    Text parts that follow each other are escaped together, as a mark could
    otherwise form where they meet.
    """

    pieces: list[str] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            self.words.append(part["text"] or "")
        elif kind in TOKENS_PER_UNIT:
            self.visit_attachment(kind, part)
        else:
            raise ValueError(f"unknown kind of content part: {kind}")

    def visit_attachment(self, kind: str, part: dict) -> None:
        position = len(self.attachments)
        self.close_text()
        self.pieces.append(f"<|{kind}:{position}|>")
        self.attachments.append({"position": position, "kind": kind, "ref": part["ref"],
                                 "n_tokens": TOKENS_PER_UNIT[kind] * max(1, part["units"] or 1)})

    def close_text(self) -> None:
        self.pieces.append(escape("".join(self.words)))
        self.words = []

    def body(self) -> str:
        self.close_text()
        return "".join(self.pieces)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn's segment, and the stretch of it (in code points) that the loss covers: an assistant's words."""
    visitor = TurnVisitor()
    for part in parts or []:
        visitor.visit(part)
    head = TURN_START + re.sub(r"[\\\n<]", lambda m: _ROLE_ESCAPES[m.group()], role or "") + "\n"
    body = visitor.body()
    covered = len(body) if role == "assistant" else 0
    return {"formatted": head + body + TURN_END, "loss_start": len(head), "loss_end": len(head) + covered,
            "n_chars": len(head) + len(body) + len(TURN_END), "attachments": visitor.attachments}


def text_parts(text: Column) -> Column:
    """A plain text as the content of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units"))).cast(PART_TYPE)


def format_turns(turns: DataFrame, role: str = "role", content: str = "content") -> DataFrame:
    """``turns`` with the columns of one formatted segment each, in place of ``content``.

    ``formatted`` is the segment, ``loss_start`` and ``loss_end`` bound what the
    loss covers, ``attachments`` lists the attachments by placeholder number.
    NULL content, texts and roles count as empty; repeated rows are turns of
    their own. Existing columns of the new names are replaced.
    """
    @F.arrow_udf(SEGMENT_TYPE)
    def segment(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                          ("n_chars", pa.int32()), ("attachments", pa.list_(pa.struct([
                              ("position", pa.int32()), ("kind", pa.string()), ("ref", pa.string()),
                              ("n_tokens", pa.int32())])))])
        for roles, contents in batches:
            yield pa.array(map(format_turn, roles.to_pylist(), contents.to_pylist()), kind)

    names = ["formatted", "loss_start", "loss_end", "n_chars", "attachments"]
    rest = [c for c in turns.columns if c not in (content, *names)]
    return (turns.withColumn("_segment", segment(role, content))
            .select(*rest, *(F.col(f"_segment.{n}").alias(n) for n in names)))


def read_segment(formatted: str, loss_start: int, loss_end: int) -> tuple[str, str, str]:
    """Role, text and text under the loss of a formatted segment."""
    head, body = formatted.removeprefix(TURN_START).removesuffix(TURN_END).split("\n", 1)
    role = re.sub(r"\\[\\nl]", lambda m: _ROLE_MARKS[m.group()], head)
    return role, unescape(body), unescape(formatted[loss_start:loss_end])


def conversation_digests(segments: DataFrame, conversation: str, order: str) -> DataFrame:
    """Each conversation read back from its segments: counts, and digests of its turns and of its loss text.

    Turns follow ``order`` (NULLs last), equal ones their segment. Sorted segments
    stream through the hashes, so a conversation of any length takes constant
    memory. NULL conversations form one of their own.
    """
    key = segments.schema[conversation]
    schema = StructType([key, *(StructField(name, kind) for name, kind in (
        ("n_turns", LongType()), ("turns_sha256", StringType()), ("loss_chars", LongType()),
        ("loss_sha256", StringType()), ("formatted_chars", LongType())))])
    arrow_schema = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for value, turns in groupby(rows, lambda row: row[conversation]):
            n, said, covered_chars, covered_text, size = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for turn in turns:
                role, text, covered = read_segment(turn["formatted"], turn["loss_start"], turn["loss_end"])
                n += 1
                said.update(f"{role}\n{text}\n".encode())
                covered_chars += len(covered)
                covered_text.update(covered.encode())
                size += len(turn["formatted"])
            done.append(dict(zip(schema.names, (value, n, said.hexdigest(), covered_chars,
                                                covered_text.hexdigest(), size))))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, arrow_schema)

    return (segments.repartition(F.col(conversation))
            .sortWithinPartitions(conversation, F.col(order).asc_nulls_last(), "formatted")
            .select(conversation, "formatted", "loss_start", "loss_end").mapInArrow(digest, schema))
