"""Trie of conversation prefixes: how much a cache of shared openings saves.

Every distinct sequence of first turns is a node.  A node's key is a 128-bit
sum of its turns' hashes, each mixed with its place, so running sums give
the keys of all prefixes, also of a conversation that spans many tasks.

Subtree sums need no walk over the whole trie.  Conversations are dealt into
shards, and each shard holds the paths of its own.  A node's values count
only in the shard of its smallest member, whose path holds all of the node's
ancestors, so adding up the shards gives exact subtree sums, however many
conversations share an opening.  Inside a shard a minimal perfect hash gives
each distinct key a slot of flat arrays; values flow to the parents' slots,
deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbook.operators.relational import running_sum_within
from fundbook.sources.storage import materialize

#: Turns of a shard, about.
SHARD_TURNS = 1 << 17
#: Depths summed at once; a longer conversation is taken in pieces of so many turns.
BAND = 1 << 16
#: Conversation ids joined into one string before hashing.
JOINED_IDS = 256
LANES = 4
KEY, UP = ("a", "b"), ("up_a", "up_b")
NO_IDS = hashlib.sha256(b"").hexdigest()
SUMS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: n keys, slots 0 to n - 1.

    Keys that fall alone into a bit array get their slot from the array's
    running count; the others try the next array.  Each slot keeps its key,
    so a key that is not in the table gives -1 and never another one's slot.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.unique(keys, axis=0)
        self.keys, self.levels, used = np.empty_like(keys), [], 0
        while len(keys):
            at = self._places(keys, len(self.levels), 2 * len(keys) + 1)
            alone = np.bincount(at, minlength=2 * len(keys) + 1) == 1
            slots = used + np.cumsum(alone) - 1
            placed = alone[at]
            self.levels.append((alone, slots))
            self.keys[slots[at[placed]]] = keys[placed]
            used += int(placed.sum())
            keys = keys[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        a, b = keys.view(np.uint64).T
        mixed = (a ^ (b * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            hit = alone[at]
            found[left[hit]] = slots[at[hit]]
            left = left[~hit]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(1)
        return np.where(known, found, -1)


def subtree_sums(paths: pa.Table) -> pa.Table:
    """Leaves and savings below each node of one shard, itself included.
    ``paths`` has each node's key, depth, parent's key and own values; a node
    may stand in it several times."""
    column = lambda name: paths.column(name).to_numpy()
    keys = np.column_stack([column(c) for c in KEY])
    table = SlotTable(keys)
    slots, n = table.slots(keys), len(table.keys)
    depth, parent = np.zeros(n, np.int64), np.zeros(n, np.int64)
    depth[slots] = column("depth")
    parent[slots] = table.slots(np.column_stack([column(c) for c in UP]))
    values = np.zeros((n, 2), np.int64)
    np.add.at(values, slots, np.column_stack([column("leaf"), column("saved")]))
    order = np.argsort(depth, kind="stable")
    starts = np.searchsorted(depth[order], np.arange(depth.min(), depth.max() + 2))
    for first, last in zip(starts[-2:0:-1], starts[:1:-1]):
        level = order[first:last]
        np.add.at(values, parent[level], values[level])
    return pa.table([*table.keys.T, *values.T], schema=SUMS)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids sorted by node and id, as comma-joined strings of bounded length."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in (*KEY, "conv_id"))
        if not len(ids):
            continue
        new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        ends = [*new.tolist(), len(ids)]
        cuts = [i for start, end in zip([0, *ends], ends) for i in range(start, end, JOINED_IDS)]
        stops = np.minimum([*cuts[1:], len(ids)], len(ids))
        text = [",".join(map(str, ids[i:j].tolist())) for i, j in zip(cuts, stops)]
        yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(text)], [*KEY, "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its strings in order; nothing is held but the
    digest's own state."""
    node, state = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], [*KEY, "ends"])
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
            if (a, b) == node:
                state.update(b",")
            else:
                if node:
                    done.append(row())
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield row()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's prefixes, the empty one included: conv_id, depth,
    key, parent's key and the code points of the last text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("said"),
    )
    order = ["turn", "role", "said"]
    rows = running_sum_within(rows, ["conv_id"], order, {"depth": F.lit(1)}, keep_place=True)
    placed = F.md5(F.concat_ws(":", "depth", "said"))
    lanes = {f"_h{i}": F.conv(F.substring(placed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(LANES)}
    rows = running_sum_within(rows.withColumns(lanes), ["conv_id"], order, {f"_s{i}": F.col(f"_h{i}") for i in range(LANES)})
    low = lambda c: c.bitwiseAND(F.lit(0xFFFFFFFF))
    pair = lambda x, y: F.shiftleft(low(x), 32).bitwiseOR(low(y))
    now, before = ([F.col(f"_s{i}") - back * F.col(f"_h{i}") for i in range(LANES)] for back in (0, 1))
    none = F.lit(0).cast("long")
    prefixes = rows.select(
        "conv_id", F.col("depth").cast("long"), pair(*now[:2]).alias("a"), pair(*now[2:]).alias("b"),
        pair(*before[:2]).alias("up_a"), pair(*before[2:]).alias("up_b"), "chars",
    )
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")))
    empty = ids.where(F.col("conv_id").isNotNull()).distinct().select("conv_id", *[none.alias(c) for c in ("depth", *KEY, *UP, "chars")])
    return materialize(prefixes.unionByName(empty), "prefixes")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, band: int = BAND
) -> DataFrame:
    """One row per distinct sequence of first turns of (conv_id, turn, role,
    text), from the empty one at depth 0.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node
    above; ``n_convs`` counts members, ``n_children`` nodes right below,
    ``n_leaves`` childless nodes in the subtree.  ``saved_tokens`` adds up,
    over the subtree, the code points of each node's last text that a cache
    spares its members after the first.  ``ends_sha256`` is the digest of
    the comma-joined ids of conversations that end at the node.

    Turns go by ``turn`` (null first), equal ones by role and then by the
    text's digest; repeated rows are repeated turns.  A null role or text is
    empty.  Rows without a conv_id take no part.  Ids in ``conversations``
    are members even without a turn.  Without members there are no nodes.
    Other columns are ignored.
    """
    spark = turns.sparkSession
    paths = _paths(turns, conversations)
    n, deepest = paths.agg(F.count(F.lit(1)), F.max("depth")).first()
    nodes = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", *UP, "chars")],
    )
    children = nodes.where("depth > 0").groupBy(*[F.col(u).alias(k) for u, k in zip(UP, KEY)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, list(KEY), "left").fillna(0, ["n_children"])
    nodes = materialize(
        nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")}), "prefix_nodes"
    )
    shards = max(-(-n // shard_turns), int(spark.conf.get("spark.sql.shuffle.partitions")))
    summed, below = [], None
    for top in range((deepest or 0) // band * band, -1, -band):
        within = F.col("depth").between(top, top + band - 1)
        own = nodes.where(within)
        if below is not None:  # the next deeper band's sums belong to their parents
            own = own.join(below, list(KEY), "left").withColumns(
                {"leaf": F.col("leaf") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))}
            )
        own = own.select("conv_id", "depth", "leaf", "saved")
        dealt = paths.where(within).join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
        sums = (
            dealt.select(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), "depth", *KEY, *UP, "leaf", "saved")
            .groupBy("shard")
            .applyInArrow(subtree_sums, "a long, b long, n_leaves long, saved_tokens long")
            .groupBy(*KEY)
            .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        )
        summed.append(materialize(nodes.where(within).join(sums, list(KEY)), "prefix_sums"))
        below = summed[-1].where(F.col("depth") == top).groupBy(*[F.col(u).alias(k) for u, k in zip(UP, KEY)]).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
        )
    full = summed[0]
    for more in summed[1:]:
        full = full.unionByName(more)
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("last.a", "last.b", "conv_id")
    ends = (
        last.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
        .mapInArrow(_joined, "a long, b long, first long, ids string")
        .repartition(*KEY).sortWithinPartitions(*KEY, "first")
        .mapInArrow(_hashed, "a long, b long, ends string")
    )
    above = nodes.select(*[F.col(k).alias(u) for u, k in zip(UP, KEY)], F.col("conv_id").alias("above"))
    return (
        full.join(above, list(UP), "left")
        .join(ends, list(KEY), "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"),
        )
    )
