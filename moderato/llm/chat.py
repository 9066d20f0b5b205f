"""Conversations as training text with a loss mask and placeholders for attachments.

A message is a list of typed parts. A visitor flattens them in order: text is
escaped and written out, while an image, an audio clip or a document leaves a
placeholder and is recorded with its reference, its place and the number of
tokens it will expand to.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that a tokenizer or another template may read as control marks.
CONTROL = (START, END, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_TAILS = "|".join(re.escape(t) for t in sorted({c[1:] for c in CONTROL}))
_ESCAPE = re.compile(rf"([{_HEADS}])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([{_HEADS}])\\(\\*)(?={_TAILS})")

#: Fields of a part besides its ``type`` and ``text``, with their types.
EMPTY = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
ATTACHMENT = "struct<type: string, ref: string, position: int, tokens: int>"
SPAN = "struct<start: int, end: int>"


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, however many are there already."""
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


@dataclass
class Flattener:
    """Visits the parts of a conversation and collects its text, loss mask and attachments."""

    patch: int = 28
    audio_rate: float = 12.5
    page_tokens: int = 800
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def attach(self, part: dict, tokens: float) -> None:
        kind = part["type"]
        record = {"type": kind, "ref": part["ref"], "position": self.length, "tokens": max(1, math.ceil(tokens))}
        self.attachments.append(record)
        self.write(PLACEHOLDERS[kind])

    def visit_text(self, part: dict) -> None:
        self.write(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, (part["seconds"] or 0) * self.audio_rate)

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.page_tokens)

    def message(self, role: str | None, parts: list[dict]) -> None:
        name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        self.write(f"{START}{name}\n")
        start, run = self.length, []
        for part in [*parts, None]:
            if part is not None and part["type"] not in PLACEHOLDERS:
                run.append(part["text"] or "")
                continue
            # neighbouring texts are escaped as one, so that no control string forms where they meet
            self.visit_text({"text": escape("".join(run))})
            run = []
            if part is not None:
                getattr(self, f"visit_{part['type']}")(part)
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(f"{END}\n")


_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and unescaped text (placeholders included) of every turn of a formatted conversation."""
    names = {r"\n": "\n", r"\\": "\\"}
    return [
        (re.sub(r"\\[n\\]", lambda x: names[x.group()], unescape(m[1])), unescape(m[2])) for m in _TURN.finditer(formatted)
    ]


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows of ``conv_id, turn, role, text``."""
    empty = ", ".join(f"'{n}', cast(null as {t})" for n, t in EMPTY.items())
    part = F.expr(f"named_struct('type', 'text', 'text', text, {empty})")
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(messages: DataFrame, **sizes: float) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, loss, attachments, n_attachment_tokens``.

    ``messages`` has ``conv_id, turn, role, parts``. Turns are ordered by
    ``turn``, nulls first; equal turns by role and parts, so repeated rows
    stay and the result never depends on their order. Null parts and texts
    are empty, parts of an unknown type count as text. A conversation is one
    training text and so is put together in one task.
    """
    key = messages.schema["conv_id"].dataType.simpleString()
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for turns in frame["turns"]:
                out = Flattener(**sizes)
                for turn in turns:
                    out.message(turn["role"], [] if turn["parts"] is None else list(turn["parts"]))
                tokens = sum(a["tokens"] for a in out.attachments)
                rows.append((len(turns), "".join(out.pieces), out.loss, out.attachments, tokens))
            made = pd.DataFrame(rows, columns=["n_turns", "formatted", "loss", "attachments", "n_attachment_tokens"])
            made.insert(0, "conv_id", frame["conv_id"].to_numpy())
            yield made

    return turns.mapInPandas(
        run,
        f"conv_id {key}, n_turns long, formatted string, loss array<{SPAN}>, attachments array<{ATTACHMENT}>,"
        " n_attachment_tokens long",
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Turn and loss digests of formatted conversations, read back from their text and mask."""
    key = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for conv, text, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"], strict=True):
                turns = read_back(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                rows.append(
                    (conv, len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _sha(learned), len(text))
                )
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=names)

    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        run,
        f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
