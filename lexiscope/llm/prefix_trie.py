"""The prefix trie of conversations: which of them share their first turns, and what sharing saves.

Conversations are sorted by their turns, so those under one node of the trie stand
side by side.  Each partition links neighbours by the number of first turns they
share and joins them with a union-find, deepest links first: every merge of two
groups is a branching node.  Nodes that reach a partition's edge are only parts;
equal ones are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.sources.storage import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes that stand for one turn.
MARK = 16
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", open boolean, parent_open boolean"


def turn_sequences(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order as (``mark``, ``words``): a fingerprint of role and text, and the text's words.

    Null roles and texts count as empty and null turn numbers come first; turns with
    the same number are ordered by their marks.  Only marks are shuffled, never texts.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    mark = F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary")))
    marked = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), mark.alias("mark"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("_t"),
    )
    ordered = F.array_sort(F.collect_list("_t"))
    return marked.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["mark"], t["words"])).alias("turns"))


def _keys(sequences: DataFrame) -> DataFrame:
    """``conv_id``, ``key`` (all marks behind one another) and ``words``."""
    marks = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["mark"])), ""))
    return sequences.select("conv_id", marks.alias("key"), F.transform("turns", lambda t: t["words"]).alias("words"))


def last_nodes(sequences: DataFrame) -> DataFrame:
    """``conv_id`` and ``node``, the trie node at which the conversation ends."""
    return _keys(sequences).select("conv_id", F.unhex(F.md5("key")).alias("node"))


def shared(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // MARK
    return int((np.frombuffer(a, np.uint64, n // 8) != np.frombuffer(b, np.uint64, n // 8)).argmax()) * 8 // MARK


def branches(sizes: np.ndarray, links: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Merges sorted distinct sequences into a tree, one row per sequence or branching node.

    ``sizes`` are the sequences' turns, ``links[i]`` what sequence i shares with the one
    before it.  Columns: ``depth``, ``left`` and ``right`` (the sequences below, both
    included), ``least`` (their smallest id), ``children`` and ``up`` (row of the parent, -1
    for none).
    """
    depth, left, right = sizes.tolist(), list(range(len(sizes))), list(range(len(sizes)))
    least, children, up = ids.tolist(), [0] * len(sizes), [-1] * len(sizes)
    group, top = list(range(len(sizes))), list(range(len(sizes)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in (np.argsort(-links[1:], kind="stable") + 1).tolist():
        a, b, at = find(i - 1), find(i), int(links[i])
        node, other = top[a], top[b]
        if depth[node] != at:
            up[node] = len(depth)
            for column, value in ((depth, at), (left, left[node]), (right, right[node]), (least, least[node]), (children, 1), (up, -1)):
                column.append(value)
            node = up[node]
        up[other], right[node] = node, right[other]
        least[node] = min(least[node], least[other])
        children[node] += 1
        group[b], top[a] = a, node
    return pd.DataFrame({"depth": depth, "left": left, "right": right, "least": least, "children": children, "up": up})


def partial_nodes(rows: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """All trie nodes of one partition's sorted distinct conversations, by the columns of ``PARTS``.

    ``before`` and ``after`` are the turns that its first and last conversation share with
    their neighbours in other partitions, -1 if there are none.
    """
    keys, n = rows["key"].tolist(), rows["n"].to_numpy()
    sizes = np.array([len(k) // MARK for k in keys])
    links = np.array([before, *(shared(a, b) for a, b in zip(keys, keys[1:])), after])
    tree = branches(sizes, links[:-1], rows["first"].to_numpy())
    sums = [np.concatenate([[0], np.cumsum(w, dtype=np.int64)]) for w in rows["words"]]
    total = lambda values: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    members, leaves = total(n), total(links[1:] < sizes)
    said = total([k * s[-1] for k, s in zip(n, sums)])
    # Words of turns that no earlier conversation has.
    new = total([s[-1] - s[max(link, 0)] for link, s in zip(links, sums)])

    # A branch stands for all nodes from below its parent to its own depth.
    above = np.where(tree["up"] >= 0, tree["depth"].to_numpy()[tree["up"]], -1)
    steps = tree["depth"].to_numpy() - above
    at = np.repeat(np.arange(len(tree)), steps)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps) + above[at] + 1
    top = depth == above[at] + 1
    left, right, end = tree["left"].to_numpy()[at], tree["right"].to_numpy()[at], tree["depth"].to_numpy()[at] == depth
    up = np.where(top, tree["up"].to_numpy()[at], at)
    started = links[left] > depth  # the first child began in an earlier partition
    until = np.array([sums[i][max(d - 1, 0)] for i, d in zip(left, depth)], np.int64)
    own = np.array([sums[i][-1] - sums[i][max(links[i], d - 1, 0)] for i, d in zip(left, depth)], np.int64)
    reaches = lambda l, r, d: ((l == 0) & (before >= d)) | ((r == len(keys) - 1) & (after >= d))
    name = lambda i, d: hashlib.md5(keys[i][: MARK * d], usedforsecurity=False).digest()
    n_convs = members[right + 1] - members[left]
    return pd.DataFrame({
        "node": [name(i, d) for i, d in zip(left, depth)],
        "parent": [name(i, d - 1) if d else None for i, d in zip(left, depth)],
        "depth": depth,
        "conv_id": tree["least"].to_numpy()[at],
        "parent_conv_id": pd.array(np.where(depth > 0, tree["least"].to_numpy()[up], 0), "Int64").copy(),
        "n_convs": n_convs,
        "n_children": np.where(end, tree["children"].to_numpy()[at], 1) - started,
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": said[right + 1] - said[left] - n_convs * until - (new[right + 1] - new[left + 1]) - own,
        "open": reaches(left, right, depth),
        "parent_open": (depth > 0) & reaches(tree["left"].to_numpy()[up], tree["right"].to_numpy()[up], depth - 1),
    })


def prefix_trie(sequences: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``sequences`` are those of :func:`turn_sequences`, one row per conversation; one
    without turns belongs to the root only, and an empty table gives no rows.
    ``node`` and ``parent`` name the sequence and the one a turn shorter.  Its members are
    all conversations that start with it: ``conv_id`` is the smallest of them,
    ``n_convs`` their number.  ``n_children`` counts the sequences a turn longer,
    ``n_leaves`` the nodes below it (itself included) that have none, and ``saved_tokens``
    sums, over all nodes below and itself, the words of the last turn for every member but one.

    Equal conversations are merged first, so the sort moves each once.  The driver holds the
    first and last conversation of each partition, as marks of 16 bytes a turn.  A
    task holds one partition's marks, so ``partitions`` should follow the input.
    """
    spark = sequences.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = _keys(sequences).groupBy("key", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    ordered = reliable_checkpoint(distinct.repartitionByRange(parts, "key").sortWithinPartitions("key").withColumn("_part", F.spark_partition_id()))
    edges = ordered.groupBy("_part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("_part").collect()
    links = [-1, *(shared(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])), -1]
    around = {row["_part"]: (links[i], links[i + 1]) for i, row in enumerate(edges)}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield partial_nodes(rows, *around[rows["_part"].iloc[0]])

    found = reliable_checkpoint(ordered.mapInPandas(build, PARTS))
    merged = reliable_checkpoint(found.filter("open").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS]))
    columns = ["node", "parent", "conv_id", "depth", "parent_conv_id", *COUNTS]
    inner = found.filter("not open and not parent_open").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    outer = found.filter("not open and parent_open").drop("parent_conv_id", "open", "parent_open").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.select(columns).union(outer.join(parents, "parent", "left").select(columns))
