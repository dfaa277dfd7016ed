"""A trie of conversations that start alike, with what their shared turns save.

Conversations are sorted by their turns and cut into shards.  Each shard writes its
part of the trie as balanced parentheses: "(" enters a turn, ")" leaves it.  The
running excess of "(" over ")" is kept with its minimum per block, block of blocks
and so on, so the ")" that ends a subtree is found without walking through it.
The turns of a subtree lie side by side, so its conversations, leaves and savings
are differences of running totals.

Only turns on the way to a shard's first and last conversation can occur in other
shards too.  These shared spines, two paths a shard, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.plans.workspace import materialize

#: Entries of one block of excess values, and blocks of the next larger one.
BLOCK = 64
#: Parentheses whose partner is looked up at once.
AT_ONCE = 1 << 15

_COUNTS = "depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class Parentheses:
    """Balanced parentheses with range minima of their excess."""

    def __init__(self, opens: np.ndarray):
        self.opened = np.cumsum(opens)
        self.levels = [self._blocks(2 * self.opened - np.arange(1, len(opens) + 1))]
        while len(self.levels[-1]) > 1:
            self.levels.append(self._blocks(self.levels[-1].min(1)))

    @staticmethod
    def _blocks(values: np.ndarray) -> np.ndarray:
        filled = np.full(-(-len(values) // BLOCK) * BLOCK, np.iinfo(np.int32).max, np.int32)
        filled[:len(values)] = values
        return filled.reshape(-1, BLOCK)

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The position of the ")" that belongs to the "(" at each position."""
        return np.concatenate([self._find(at[i:i + AT_ONCE]) for i in range(0, len(at), AT_ONCE)])

    def _find(self, at: np.ndarray) -> np.ndarray:
        """The first later position with an excess below that at ``at``."""
        wanted = self.levels[0].reshape(-1)[at] - 1
        found, level_of = at.copy(), np.full(len(at), -1)
        open_, place = np.arange(len(at)), at
        for level, blocks in enumerate(self.levels):  # up, until the rest of a block goes low enough
            later = np.arange(BLOCK) > (place % BLOCK)[:, None]
            low = later & (blocks[place // BLOCK] <= wanted[open_, None])
            hit = low.any(1)
            found[open_[hit]] = (place // BLOCK * BLOCK + low.argmax(1))[hit]
            level_of[open_[hit]] = level
            open_, place = open_[~hit], (place // BLOCK)[~hit]
        for level in range(len(self.levels) - 1, 0, -1):  # and down, to the first low value in it
            down = np.flatnonzero(level_of >= level)
            low = self.levels[level - 1][found[down]] <= wanted[down, None]
            found[down] = found[down] * BLOCK + low.argmax(1)
        return found


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, from its conversations in order of their turns."""
    opens, convs = bytearray([1]), []
    depth, length, parent, n_ends, keys = [0], [0], [-1], [0], [b""]
    path, way, first_way = [], [0], None
    for batch in batches:
        convs.append(batch.column("id").to_numpy())
        for turns, lengths in zip(batch.column("path").to_pylist(), batch.column("lengths").to_pylist()):
            same, most = 0, min(len(path), len(turns))
            while same < most and path[same] == turns[same]:
                same += 1
            opens.extend(bytes(len(path) - same))
            del way[same + 1:]
            for d in range(same, len(turns)):
                keys.append(hashlib.blake2b(keys[way[-1]] + turns[d], digest_size=16).digest())
                parent.append(way[-1])
                way.append(len(depth))
                depth.append(d + 1)
                length.append(lengths[d])
                n_ends.append(0)
                opens.append(1)
            n_ends[way[-1]] += 1
            path = turns
            first_way = first_way or list(way)
    if not convs:
        return
    opens.extend(bytes(len(way)))

    convs, parent = np.concatenate(convs), np.array(parent)
    flags = np.frombuffer(opens, np.uint8)
    pairs, at = Parentheses(flags), np.flatnonzero(flags)
    last = pairs.opened[pairs.find_close(at)]  # a subtree is the nodes from its top to here
    shared = np.zeros(len(at), bool)
    shared[first_way + way] = True

    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    within = lambda values: (t := total(values))[last] - t[:-1]
    ended = total(n_ends)
    n_convs = ended[last] - ended[:-1]
    leaf = flags[at + 1] == 0
    # Every subtree has a conversation, so each pair bounds a piece that is not empty.
    bounds = np.stack([ended[:-1], ended[last]], 1).reshape(-1)
    smallest = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), bounds)[::2]
    columns = {
        "node": keys, "parent": [None if p < 0 else keys[p] for p in parent], "shared": shared,
        "conv_id": smallest, "parent_conv_id": pa.array(smallest[parent], mask=shared[parent]),
        "last_length": length, "depth": depth, "n_convs": n_convs,
        "n_children": np.bincount(parent[~shared], minlength=len(at)),
        "n_leaves": within(leaf & ~shared), "saved_tokens": within(np.where(shared, 0, (n_convs - 1) * np.array(length))),
        "ends": pa.ListArray.from_arrays(pa.array(ended, pa.int32()), pa.array(convs))}
    yield from pa.table(columns).to_batches(max_chunksize=10_000)


def _merge_spines(parts: pa.Table) -> pa.Table:
    """Shared nodes with the other shared nodes below them added in."""
    nodes = {r["node"]: r for r in parts.to_pylist()}
    upwards = sorted(nodes.values(), key=lambda r: -r["depth"])
    for r in upwards:
        if r["parent"] is not None:
            nodes[r["parent"]]["n_children"] += 1
    extra = {key: [0, 0] for key in nodes}
    for r in upwards:
        below = extra[r["node"]]
        below[0] += r["n_children"] == 0
        below[1] += (r["n_convs"] - 1) * r.pop("last_length")
        r["n_leaves"] += below[0]
        r["saved_tokens"] += below[1]
        if r["parent"] is not None:
            r["parent_conv_id"] = nodes[r["parent"]]["conv_id"]
            extra[r["parent"]] = [a + b for a, b in zip(extra[r["parent"]], below)]
    return pa.Table.from_pylist(upwards, schema=pa.schema(
        [("node", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
        + [(c.split()[0], pa.int64()) for c in _COUNTS.split(", ")]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000,
                id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes and the conversations that end in each.

    ``turns`` holds ``id_col``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A conversation is its turns in order of ``turn``, null first and equal numbers by a
    hash of the turn.  A null role or text is empty; a repeated row is a turn of its own; rows without
    an id take no part.  ``conversations`` may name ids that have no turns.

    Nodes: ``[node, conv_id, parent_conv_id, depth, n_convs, n_children, n_leaves,
    saved_tokens]``, one for each distinct sequence of first turns, the root being the
    empty one.  ``conv_id`` is the smallest of the ``n_convs`` conversations that start with it.
    ``saved_tokens`` adds up, over the subtree, the characters of a turn that need not be processed
    again for each further conversation.

    Ends: ``[node, first_id, conv_ids]``, lists of the ids that end in a node, each list in
    ascending order and of at most a shard's length.  Lists of one node do not overlap.

    Without any conversation both are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    narrow = turns.select(F.col(id_col).cast("long").alias("id"),
                          F.struct("turn", digest.alias("digest"), F.char_length(text).alias("length")).alias("turn"))
    if conversations is not None:
        narrow = narrow.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")).distinct(), True)
    sequences = materialize(
        narrow.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
        .select("id", F.col("t.digest").alias("path"), F.col("t.length").alias("lengths")), "turn-sequences")
    size = sequences.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    parts = materialize(
        sequences.repartitionByRange(-(-size // shard_turns) or 1, "path", "id").sortWithinPartitions("path", "id").mapInArrow(
            _shard_nodes, "node binary, parent binary, shared boolean, conv_id long, parent_conv_id long, last_length long, "
            f"{_COUNTS}, ends array<long>"), "trie-shards")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = materialize(
        parts.where("shared").groupBy("node", "parent", "depth", "last_length").agg(F.min("conv_id").alias("conv_id"), *sums)
        .groupBy().applyInArrow(_merge_spines, f"node binary, conv_id long, parent_conv_id long, {_COUNTS}"), "trie-spines")
    own = parts.where("NOT shared")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged"))
    below_spines = own.where("parent_conv_id IS NULL").join(above, "parent").withColumn("parent_conv_id", F.col("merged"))
    nodes = spines.unionByName(own.where("parent_conv_id IS NOT NULL").select(spines.columns)).unionByName(
        below_spines.select(spines.columns))
    ends = parts.where(F.size("ends") > 0).select("node", F.get("ends", F.lit(0)).alias("first_id"), F.col("ends").alias("conv_ids"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``[node, sha256]``: hash of the comma-joined ids that end in each node, in ascending order.

    Ids are read as a stream, so a node may hold any number of them.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
                text = ",".join(map(str, ids.values.to_pylist())).encode()
                if key == node:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(text)
            yield _digest_batch(done)
        if state:
            yield _digest_batch([(node, state.hexdigest())])

    return (ends.repartition("node").sortWithinPartitions("node", "first_id").select("node", "conv_ids")
            .mapInArrow(digests, "node binary, sha256 string"))


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["node", "sha256"])
