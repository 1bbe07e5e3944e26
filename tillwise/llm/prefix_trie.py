"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Every distinct sequence of first turns is a node; conversations that begin with it are its
members. Conversations are sorted by their turns over the whole cluster, so the members of
a node stand next to each other. Within a run of sorted rows a sparse table answers range
minima over the common prefix lengths of neighbours. With it each prefix finds the ends of
its own interval of members by binary search, independently of all others. Runs are cut anywhere: a node's figures
are sums over its members, so the parts of a node that several runs hold are added up.

Defined cases: a null role or text counts as empty, a null list of turns as no turn. A
conversation without turns is a member of the root only. Equal conversations are members
of the same nodes. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import materialise

TURN = 16  # bytes of the digest that stands for a turn

_PARTS = {
    "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "at": pa.int64(), "ends": pa.binary(),
}
_PARTS_SQL = ", ".join(f"{n} {'binary' if t == pa.binary() else 'long'}" for n, t in _PARTS.items())


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id`` and ``turns`` (role, text), from one row per turn.

    Turns are in the order of ``turn``, null first; equal numbers by role, then text.
    """
    listed = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy("conv_id").agg(listed.alias("turns")).select("conv_id", F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two keys share; -1 if there is no neighbour."""
    if a is None or b is None:
        return -1
    n, most = 0, min(len(a), len(b))
    while n < most and a[n : n + TURN] == b[n : n + TURN]:
        n += TURN
    return n // TURN


class RangeMinimum:
    """Minima of any range of an array from a sparse table of minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, forward: bool) -> np.ndarray:
        """How many values in a row, from each start on, are at least ``least``: binary search."""
        steps = np.zeros_like(start)
        for k in reversed(range(len(self.levels))):
            low = start + steps if forward else start - steps - (1 << k) + 1
            inside = (low >= 0) & (low < len(self.levels[k]))
            steps += (inside & (self.levels[k][np.where(inside, low, 0)] >= least)) << k
        return steps


def run_nodes(keys: list[bytes], ids: np.ndarray, sizes: list[list[int]], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """The nodes of a run of sorted conversations, with what its members add to their figures.

    ``before`` and ``after`` are the keys next to the run. A node counts as new in the
    first conversation of the whole order that has it.
    """
    n = len(keys)
    depth = np.array([len(k) // TURN for k in keys])
    shared = np.array([shared_turns(a, b) for a, b in itertools.pairwise([before, *keys, after])])
    bytes_to = [np.concatenate(([0], np.cumsum(s, dtype=np.int64))) for s in sizes]  # text bytes of the first turns
    first_of = np.concatenate(([0], np.cumsum(depth + 1)))  # where each conversation's prefixes start
    row = np.repeat(np.arange(n), depth + 1)
    d = np.arange(len(row)) - first_of[row]
    bytes_before = np.concatenate([np.concatenate(([0], b[:-1])) for b in bytes_to])  # without a prefix's last turn

    minima = RangeMinimum(shared[1:n] if n > 1 else np.array([-2]))
    left = row - minima.reach(row - 1, d, forward=False)
    right = row + minima.reach(row, d, forward=True)

    total = np.array([b[-1] for b in bytes_to])
    new_bytes = total - np.array([b[max(s, 0)] for b, s in zip(bytes_to, shared)])
    up_to = lambda values: np.concatenate(([0], np.cumsum(values)))
    all_total, all_new, all_leaves = up_to(total), up_to(new_bytes), up_to(shared[1:] < depth)

    new = np.flatnonzero((d > shared[row]) & (d > 0))
    children = np.bincount(first_of[left[new - 1]] + d[new] - 1, minlength=len(row))

    at = np.flatnonzero(left == row)
    i, r, d = row[at], right[at], d[at]
    members = r - i + 1
    below = all_total[r + 1] - all_total[i] - members * bytes_before[at]
    distinct = np.minimum(new_bytes[i], total[i] - bytes_before[at]) + all_new[r + 1] - all_new[i + 1]
    paths = [list(_path(k)) for k in keys]
    firsts = [j for j in range(n) if not j or keys[j] != keys[j - 1]]
    ends = {j: ",".join(map(str, ids[j:k])).encode() for j, k in itertools.pairwise([*firsts, n])}
    places = list(zip(i.tolist(), d.tolist()))
    return {
        "node": [paths[j][k] for j, k in places], "parent": [paths[j][k - 1] if k else None for j, k in places],
        "depth": d, "conv_id": RangeMinimum(ids).between(i, r), "n_convs": members, "n_children": children[at],
        "n_leaves": all_leaves[r + 1] - all_leaves[i], "saved": below - distinct, "at": i,
        "ends": [ends[j] if k == depth[j] else None for j, k in places],
    }


def _path(key: bytes) -> Iterator[bytes]:
    """The names of the nodes from the root down to a conversation's last turn."""
    digest = hashlib.md5()
    yield digest.digest()
    for i in range(0, len(key), TURN):
        digest.update(key[i : i + TURN])
        yield digest.digest()


def _runs(edges: dict[int, tuple[bytes | None, bytes | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of each batch of a sorted partition; ``edges`` has the keys before and after each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch, following in itertools.pairwise(itertools.chain((b for b in batches if b.num_rows), [None])):
            keys, at = batch.column("key").to_pylist(), batch.column("at").to_numpy()
            outside = edges[int(at[0]) >> 33]
            nodes = run_nodes(
                keys, batch.column("conv_id").to_numpy(), batch.column("sizes").to_pylist(),
                outside[0] if before is None else before,
                outside[1] if following is None else following.column("key")[0].as_py(),
            )
            nodes["at"] = at[nodes["at"]]
            before = keys[-1]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[c], t) for c, t in _PARTS.items()], list(_PARTS))

    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node, taken in piece by piece."""
    rows = (r for b in batches for r in zip(b.column("node").to_pylist(), b.column("ends").to_pylist()))
    for node, pieces in itertools.groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(pieces)[1])
        for _, ids in pieces:
            digest.update(b"," + ids)
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["end_node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns: role and text).

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` names its parent. ``n_convs`` counts members, ``n_children``
    children and ``n_leaves`` childless nodes below or at it. ``saved_tokens`` is the
    text, in bytes, that a cache of this subtree saves: each node's last text times its members but
    one. ``ends_sha256`` digests the ids of the conversations that end here.
    """
    turn = "unhex(md5(concat(octet_length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, ''))))"
    checkpoint_dir(conversations.sparkSession)
    keyed = conversations.select(F.col("conv_id").cast("long"), F.expr("coalesce(turns, array())").alias("turns")).selectExpr(
        "conv_id", f"unhex(array_join(transform(turns, t -> hex({turn})), '')) AS key",
        "transform(turns, t -> coalesce(octet_length(t.text), 0)) AS sizes",
    )
    ordered = (
        keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        .withColumn("at", F.monotonically_increasing_id()).checkpoint()
    )
    bounds = ordered.groupBy(F.shiftright("at", 33).alias("run")).agg(F.min("key").alias("least"), F.max("key").alias("most")).orderBy("run").collect()
    edges = {
        r["run"]: (bytes(bounds[i - 1]["most"]) if i else None, bytes(bounds[i + 1]["least"]) if i + 1 < len(bounds) else None)
        for i, r in enumerate(bounds)
    }
    parts = materialise(ordered.mapInArrow(_runs(edges), _PARTS_SQL), "trie-parts")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = materialise(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "trie-nodes")
    ends = (
        parts.where("ends IS NOT NULL").select("node", "at", "ends").repartition("node").sortWithinPartitions("node", "at")
        .mapInArrow(_hash_ends, "end_node binary, ends_sha256 string")
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, F.col("parent") == F.col("above"), "left").join(ends, F.col("node") == F.col("end_node"), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
