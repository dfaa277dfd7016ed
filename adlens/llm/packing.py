"""Best-fit packing: put token pieces into as few fixed-size sequences as possible.

Pieces are dealt by hash into shards of bounded size, and each shard is packed
in one task: best fit in order of falling length first, then a local search.
The search takes the emptiest sequence and moves a piece, exchanges one piece
for one, or two for one, with another underfull sequence.  Every step raises
the sum of squared fills, so it ends; a sequence that gives away its last
piece is saved.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes behind one shard, about 10,000 documents; bounds a task's memory.
SHARD_BYTES = 32 << 20


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """``[id, piece, start, length, ids]``: every whole text as token ids plus
    ``end_id``, cut into pieces of ``capacity`` ids if it is longer.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or blank text
    is one piece with only ``end_id``.  Repeated rows give repeated pieces.
    ``tokenizer_file`` must be readable on every executor; variables such as
    ``$TOKENIZER_DIR`` in it are filled in there.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("piece int, start long, length long, ids binary")])
    last = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from adlens.llm.word_bpe import WordIds

        encode = WordIds(os.path.expandvars(tokenizer_file)).encode
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                out = []
                for i, text in enumerate(rows.column("text")):
                    ids = encode(text.as_py()) + last
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at:at + 4 * capacity]
                        out.append((i, piece, at // 4, len(held) // 4, held))
                at, *columns = zip(*out)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(at)), *map(pa.array, columns, types)], schema.names)

    return rows.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: longest first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int, passes: int = 20) -> list[list[int]]:
    """Local search over the underfull bins until no more can be emptied.

    A pass lets each underfull bin, the emptiest first, give pieces to fuller
    ones.  The search ends when a pass changes nothing, when as few bins are
    left as the total length needs, or after ``passes``.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins], dtype=np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    under = np.flatnonzero(fill < capacity)
    items = np.array([i for b in under for i in bins[b]], dtype=np.int64)
    where = np.array([b for b in under for _ in bins[b]], dtype=np.int64)  # bin of each item
    size = lengths[items].astype(np.int64)

    def give(donor: int) -> bool:
        """One step that takes length from ``donor``; false if there is none."""
        own = np.flatnonzero(where == donor)
        room = np.where((fill >= fill[donor]) & (fill > 0), capacity - fill, 0)
        room[donor] = 0
        for k in own[np.argsort(-size[own], kind="stable")]:  # move one to the fullest bin that takes it
            able = under[room[under] >= size[k]]
            if len(able):
                return swap([k], able[np.argmin(room[able])], [])
        best, step = 0, None
        pairs = [[j, k] for a, j in enumerate(own[:8]) for k in own[a + 1:8]]
        for given in [[k] for k in own] + pairs:  # exchange one or two for one
            gain = size[given].sum() - size
            gain[gain > room[where]] = 0
            t = int(gain.argmax())
            if gain[t] > best:
                best, step = gain[t], (given, where[t], [t])
        return bool(step) and swap(*step)

    def swap(given: list[int], target: int, taken: list[int]) -> bool:
        donor, moved = where[given[0]], size[given].sum() - size[taken].sum()
        where[given], where[taken] = target, donor
        fill[target] += moved
        fill[donor] -= moved
        return True

    for _ in range(passes):
        changed = False
        for donor in under[np.argsort(fill[under], kind="stable")]:
            while 0 < fill[donor] < capacity and np.count_nonzero(fill) > fewest and give(donor):
                changed = True
        if not changed:
            break
    order = np.argsort(where, kind="stable")
    groups = np.split(items[order], np.flatnonzero(np.diff(where[order])) + 1)
    return [b for b in bins if lengths[b].sum() >= capacity] + [g.tolist() for g in groups if len(g)]


def pack(pieces: DataFrame, shards: int, capacity: int = 2048, keys: tuple[str, ...] = ("id", "piece"),
         length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` (long) and ``offset`` (long, place in the sequence).

    Each length must be from 1 to ``capacity``.  Rows are dealt to ``shards``
    by ``keys``; a sequence never spans two shards, so each shard can leave a
    few sequences underfull.  The columns of ``pieces`` may have any other
    names.  An empty table gives an empty result.
    """
    shard = F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("long")
    rows = pieces.select(F.struct(*pieces.columns).alias("row"), F.col(length_col).cast("long").alias("n"), shard.alias("shard"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("sequence_id long, offset long")])

    def place(table: pa.Table) -> pa.Table:
        lengths = table.column("n").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = table.column("shard")[0].as_py() << 32
        for number, held in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
            sequence[held] = first + number
            offset[held] = np.cumsum(lengths[held]) - lengths[held]
        return pa.table([table.column("row"), pa.array(sequence), pa.array(offset)], schema.names)

    return rows.groupBy("shard").applyInArrow(place, schema).select("row.*", "sequence_id", "offset")


def shards_for(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> int:
    """As many shards as keep each at about ``shard_bytes`` of text; use fewer
    bytes if the pieces carry their ids."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0
    return max(1, -(-total // shard_bytes))
