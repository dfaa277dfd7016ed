"""SimHash near-dedup: link documents whose fingerprints differ in few bits.

A fingerprint is the bitwise majority of the XXH64 hashes of all word
shingles of a text.  To find close fingerprints without comparing all pairs,
the 64 bits are cut into ``max_bits + 3`` blocks: two fingerprints that differ
in at most ``max_bits`` bits agree on at least three whole blocks.  Every
choice of three blocks is one table of buckets, and only fingerprints in one
bucket are compared bit by bit.

Exact copies share a fingerprint and are folded before any comparison.  A
bucket gives a spanning forest of its links, never all its pairs, and a very
large bucket is compared in pairs of bounded parts spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.groups import group_bounds, meet_in_parts, whole_groups
from adlens.operators.components import connected_components
from adlens.plans.workspace import materialize

SEED = 42
SHARED_BLOCKS = 3
#: Most fingerprints of one bucket that are compared in one go.
PART_SIZE = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text; 0 if it has no words.

    A-Z count as lower case.  A text with fewer words than ``shingle`` is one
    shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for w in words:
        starts.append(starts[-1] + len(w) + 1)
    n = max(1, len(words) - shingle + 1)
    ends = [s - 1 for s in starts[-n:]]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):  # bounded memory for very long texts
        h = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:min(n, i + (1 << 16))], ends[i:i + (1 << 16)])],
                     dtype=">u8")
        ones += np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``[id, fp]`` for every row, in no order; ``fp`` is the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of ``fps`` are connected, at
    most one for each: (reached, from)."""
    reached, origin = [], []
    left = fps
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count(front[:256, None] ^ left[None, :]) <= max_bits
            hit = near.any(0)
            reached.append(left[hit])
            origin.append(front[:256][near.argmax(0)[hit]])
            front, left = np.concatenate([front[256:], left[hit]]), left[~hit]
    empty = fps[:0]
    return np.concatenate([empty, *reached]), np.concatenate([empty, *origin])


def _block_keys(max_bits: int) -> list[tuple[int, int]]:
    """(table number, bit mask) for every choice of blocks."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [(i, sum(c)) for i, c in enumerate(combinations(blocks, SHARED_BLOCKS))]


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``[a, b]``: links between the distinct fingerprints ``[fp]`` that keep
    together all that are within ``max_bits`` bits, directly or by others."""
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(m)).cast("long")).alias("key"))
                     for i, m in _block_keys(max_bits)])
    rows = distinct.select("fp", F.inline(keys))
    dealt = meet_in_parts(rows, ["table", "key"], "fp", PART_SIZE)
    group = ["table", "key", "part"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group):
            fps = rows.column("fp").to_numpy().view(np.uint64)
            found = [spanning_links(fps[a:b], max_bits) for a, b in group_bounds(rows, group) if b - a > 1]
            ends = [np.concatenate([fps[:0], *[f[i] for f in found]]).view(np.int64) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``[id, fp, component]`` for every row of ``docs``.

    ``component`` is the smallest id among all documents that can be reached
    over links of at most ``max_bits`` differing bits, the row's own included.
    Null and blank texts have fingerprint 0 and link like any other.  Repeated
    rows are returned as often as they come.  Rows with a null id take part,
    but never name a component unless it has no other id (then it is null).
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    folded = prints.groupBy("fp").agg(F.min("id").alias("least_id"))
    groups = connected_components(close_links(folded.select("fp"), max_bits))
    root = F.coalesce("component", "fp").alias("root")
    rooted = folded.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least_id", root)
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component"))
    return prints.join(rooted.select("fp", "root").join(named, "root").select("fp", "component"), "fp").select(
        "id", "fp", "component")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the rows whose near-duplicate group has a smaller id.

    Rows with a null id always stay, as do rows that repeat the smallest id.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    copies = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti")
