"""Packing tokenised documents into training sequences of a fixed length, by best-two-fit.

Each task reads its documents once, cuts them into tokens and packs what fills
whole sequences.  The pieces left over by all tasks are then mixed evenly and
packed again, so that long and short ones meet wherever they were stored.
Memory holds the waiting pieces only (each shorter than a sequence), never
whole inputs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.sources.storage import scratch_path

#: Splits texts into the units that byte-level pair merges work on.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same units, found faster, for texts without two white-space characters in a row.
SPLIT_SINGLE_SPACES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    """Encodes texts as the byte-level BPE tokenizer that the JSON ``definition`` describes.

    Special tokens spelled out in a text get their own ids, and none is added.
    """
    import tiktoken

    spec = json.loads(definition)
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    to_byte = {chr(b): b for b in shown}
    to_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in to_byte.values())}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(to_byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    full, single = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        for name, pattern in (("full", SPLIT), ("single-spaces", SPLIT_SINGLE_SPACES))
    )
    spaces = re.compile(r"\s\s")

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return full.encode(text, allowed_special="all")
        return (full if spaces.search(text) else single).encode_ordinary(text)

    return encode


def best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Packs items into bins; yields each bin as positions in ``lengths`` (1 to ``capacity``).

    A bin is filled greedily with the longest item that fits.  If a gap is
    left, its shortest item gives way to the two unpacked items that fill the
    widened gap best, when those fill it better.  Which lengths are unpacked is
    kept as the bits of one integer, and mirrored in another, so each search is
    a few word-wide operations.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    have = sum(1 << n for n in waiting)
    mirror = sum(1 << (capacity - n) for n in waiting)

    def take(n: int) -> int:
        nonlocal have, mirror
        i = waiting[n].pop()
        if not waiting[n]:
            have ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return i

    def put_back(n: int, i: int) -> None:
        nonlocal have, mirror
        waiting[n].append(i)
        have |= 1 << n
        mirror |= 1 << (capacity - n)

    def best_pair(room: int, least: int) -> tuple[int, int] | None:
        for total in range(room, least, -1):
            both = have & (mirror >> (capacity - total))
            while both:
                a = both.bit_length() - 1
                if a != total - a or len(waiting[a]) > 1:
                    return a, total - a
                both ^= 1 << a
        return None

    while have:
        items, gap = [], capacity
        while gap and (n := (have & ((2 << gap) - 1)).bit_length() - 1) > 0:
            items.append(take(n))
            gap -= n
        if gap and have:
            last = items[-1]
            if pair := best_pair(gap + lengths[last], lengths[last]):
                items.pop()
                items += [take(pair[0]), take(pair[1])]
                put_back(lengths[last], last)
        yield items


def pieces(doc: int, ids: array, capacity: int) -> Iterator[tuple]:
    """A document's ``piece``, ``start``, ``length`` and ``ids``; all pieces but the first are full."""
    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
        yield doc, piece, start, end - start, ids[start:end].tobytes()


def placed(items: Iterator[tuple], next_id: int, capacity: int, pool: int, gaps: bool = True) -> Iterator[tuple]:
    """``items`` with their ``sequence_id``, counted from ``next_id``, and ``offset``.

    Up to ``pool`` items wait at a time.  When more come, full sequences leave,
    and if over half of the pool remains, the fullest others too.  Without
    ``gaps``, items of sequences that are not full come out with a null
    ``sequence_id`` and a number of their own as ``offset``.
    """
    waiting: list[tuple] = []

    def place(chosen: list[tuple]) -> Iterator[tuple]:
        nonlocal next_id
        offset, full = 0, sum(item[3] for item in chosen) == capacity
        for item in chosen:
            if full or gaps:
                yield (*item, next_id, offset)
                offset += item[3]
            else:
                yield (*item, None, next_id)
                next_id += 1
        next_id += 1

    def drain(last: bool) -> Iterator[tuple]:
        bins = list(best_two_fit([item[3] for item in waiting], capacity))
        filled = [sum(waiting[i][3] for i in b) for b in bins]
        rest, left = [], len(waiting)
        for b in sorted(range(len(bins)), key=lambda b: -filled[b]):
            chosen = [waiting[i] for i in bins[b]]
            if last or filled[b] == capacity or left > pool // 2:
                yield from place(chosen)
                left -= len(chosen)
            else:
                rest += chosen
        waiting[:] = rest

    for item in items:
        if item[3] == capacity:
            yield from place([item])
        else:
            waiting.append(item)
        if len(waiting) >= pool:
            yield from drain(last=False)
    yield from drain(last=True)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in PACKED.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    while part := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _definition(tokenizer_json: str) -> str:
    with open(tokenizer_json, encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    pool: int = 16384,
) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the path of a byte-level BPE definition, read once
    on the driver.  A document is its token ids and then ``end_id``; a null
    text counts as empty.  Only documents longer than ``capacity`` are cut, and
    then all pieces but the first are full.  Returns one row per piece: its
    place in the document (``piece``, ``start``, ``length``), its token ids as
    little-endian 32-bit integers, and its place in a sequence
    (``sequence_id``, ``offset``).  Repeated rows are packed as often as they
    occur; other columns are ignored.

    Up to ``pool`` pieces wait in a task at a time.  The first pass is written
    to the shared checkpoint folder; what fills no sequence there is dealt out
    anew in random order, so each task of the second pass packs a fair sample.
    """
    definition = _definition(tokenizer_json)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition)
        items = (
            item
            for batch in batches
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
            for item in pieces(doc, array("I", [*encode(text.as_py() or ""), end_id]), capacity)
        )
        yield from _batches(placed(items, TaskContext.get().partitionId() << 40, capacity, pool, gaps=False))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (item for batch in batches for item in zip(*(c.to_pylist() for c in batch.columns[:5])))
        yield from _batches(placed(items, 1 << 62 | TaskContext.get().partitionId() << 40, capacity, pool))

    path = scratch_path(docs.sparkSession, "packing")
    docs.select(id_col, text_col).mapInArrow(fill, PACKED).write.option("compression", "zstd").parquet(path)
    first = docs.sparkSession.read.schema(PACKED).parquet(path)
    mixed = F.xxhash64("offset")
    rest = first.filter("sequence_id is null").repartition(mixed).sortWithinPartitions(mixed)
    return first.filter("sequence_id is not null").union(rest.mapInArrow(finish, PACKED))


def pack_in_order(
    docs: DataFrame,
    tokenizer_json: str,
    range_number: F.Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    pool: int = 16384,
) -> DataFrame:
    """Packs documents like :func:`pack_documents`, but only with others of the same range of a training order.

    ``range_number`` (0 to 2**40 - 1) ascends in that order, and so do the
    ``sequence_id`` of the ranges.  A range is packed by one task, so it should
    hold some thousand documents, no more than ``pool``.
    """
    definition = _definition(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition)
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)))
        yield from _batches(
            item
            for number, members in groupby(rows, key=lambda row: row[0])
            for item in placed(
                (item for _, doc, text in members for item in pieces(doc, array("I", [*encode(text.as_py() or ""), end_id]), capacity)),
                number << 23, capacity, pool,
            )
        )

    ranged = docs.select(range_number.alias("_range"), F.col(id_col), F.col(text_col))
    return ranged.repartition("_range").sortWithinPartitions("_range").mapInArrow(pack, PACKED)
