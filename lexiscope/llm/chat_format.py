"""Turning chat records of several layouts into one marked-up text with a loss mask.

The layout of a JSON record is recognised by a fingerprint of the paths of its
fields, which selects a declarative mapping to canonical turns.  The template
marks every turn, and control strings inside texts are escaped so that a text
can neither end its turn nor open another; undoing it gives the same text back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

OPEN, BREAK, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"

#: Strings that steer common chat models.  Backslashes after the first
#: character count as escapes, so that escaping can always be undone.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>|(?:bos|eos|pad|unk|start_of_turn|end_of_turn)>)")


class Layout(NamedTuple):
    """Where a record keeps its turns: in a list with role and text fields, in single fields, or both.

    Turns from single fields come first.  ``optional`` names fields that a record may
    lack, and others that it may have but that repeat what stands elsewhere.
    """

    turns: str | None
    role: str | None
    text: str | None
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """The paths that a record of this layout must have."""
        listed = [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else []
        return listed + [f for f, _ in self.fields if f not in self.optional]


SYSTEM = ("system", "system")

#: Known layouts.  Where several fields have one role, their texts are joined by an empty line.
LAYOUTS = (
    Layout("messages", "role", "content", (SYSTEM,), ("system", "prompt")),
    Layout("conversations", "from", "value", (SYSTEM,), ("system",)),
    Layout(None, None, None, (SYSTEM, ("prompt", "user"), ("response", "assistant")), ("system",)),
    Layout(None, None, None, (SYSTEM, ("prompt", "user"), ("completion", "assistant")), ("system",)),
    Layout(None, None, None, (SYSTEM, ("instruction", "user"), ("input", "user"), ("output", "assistant")), ("system", "input")),
)

#: Names of roles in layouts with a ``from`` field.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
KNOWN_PATHS = {p for layout in LAYOUTS for p in (*layout.paths(), *layout.optional)}


def fingerprint(paths) -> str:
    """A hash of the field paths that any layout knows; others (ids, scores, dates) don't count."""
    return hashlib.sha256("\n".join(sorted(KNOWN_PATHS.intersection(paths))).encode()).hexdigest()[:16]


#: Each layout under the fingerprints of all its forms, with and without optional fields.
BY_FINGERPRINT = {
    fingerprint([*layout.paths(), *some]): layout
    for layout in LAYOUTS for n in range(len(layout.optional) + 1) for some in combinations(layout.optional, n)
}


def whole(text) -> str:
    """A text with U+FFFD for each half of a broken surrogate pair, which no file can hold; null is empty."""
    return str(text or "").encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def field_paths(value, path: str = "") -> Iterator[str]:
    """The paths of all fields with a plain value; list items share the path ``[]``."""
    if isinstance(value, dict):
        for key, item in value.items():
            yield from field_paths(item, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for item in value:
            yield from field_paths(item, f"{path}[]")
    else:
        yield path


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of each turn; None if the record is no JSON object or its layout is unknown."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = BY_FINGERPRINT.get(fingerprint(set(field_paths(value)))) if isinstance(value, dict) else None
    if layout is None:
        return None
    merged: dict[str, list[str]] = {}
    for field, role in layout.fields:
        if field in value:
            merged.setdefault(role, []).append(whole(value[field]))
    turns = [(role, "\n\n".join(t for t in texts if t or len(texts) == 1)) for role, texts in merged.items()]
    known = ROLES if layout.role == "from" else {}
    for turn in value[layout.turns] if layout.turns else ():
        if isinstance(turn, dict):
            role = whole(turn.get(layout.role))
            turns.append((known.get(role, role), whole(turn.get(layout.text))))
    return turns


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return re.sub(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)", 1), r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the spans of it that count for the loss: what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + BREAK, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, text = part.removesuffix(CLOSE).split(BREAK, 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def format_chats(records: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """One row per record: its ``layout`` fingerprint, ``formatted`` text and ``loss_spans``.

    ``record_col`` holds one JSON object per record.  Null or broken JSON and
    unknown layouts give a row with a null text, so that they can be looked up;
    their fingerprint is null only without a JSON object.  A null role or text
    counts as empty.  Repeated rows are formatted as often as they occur; other
    columns are ignored.
    """
    kind = dict(records.dtypes)[id_col]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, record in batch.itertuples(index=False, name=None):
                turns = canonical_turns(record)
                try:
                    value = json.loads(record or "")
                except ValueError:
                    value = None
                layout = fingerprint(set(field_paths(value))) if isinstance(value, dict) else None
                text, spans = render(turns) if turns is not None else (None, None)
                out.append((key, layout, text, spans and [{"start": a, "end": b} for a, b in spans] or ([] if turns is not None else None)))
            yield pd.DataFrame(out, columns=[id_col, "layout", "formatted", "loss_spans"])

    return records.select(id_col, record_col).mapInPandas(
        convert, f"`{id_col}` {kind}, layout string, formatted string, loss_spans array<struct<start: long, end: long>>"
    )
