"""Language-model scores from Brown's class-based bigrams.

Exchange clustering puts words into classes so that classes predict each other
well; a word's probability is that of its class after the last word's class
times that of the word within its class.

Texts are first encoded in chunks: each chunk lists its different words once and
holds the texts as positions in that list.  All later steps read these numbers, and only
the word lists are exchanged between tasks, dealt by a hash of the word.

1. *Seeds*: the most frequent words, and all others grouped by their last letters, are
   clustered by exchange.  Their pair counts have a fixed size, so this happens in one place.
2. *All words* seen ``min_count`` times or more, however many the corpus has, are then
   exchanged one by one, in tasks: each goes to the class that best predicts it and its
   neighbours, from the counts of the classes before and after it.  Rarer words keep the class of
   their ending.
3. Every chunk gets the final class and count of its words, and texts are scored.

Within a class, words seen in training share ``1 - u`` by their counts, and ``u`` goes to
unseen words; ``u`` is the share of words seen once (Good-Turing).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.plans.workspace import materialize

#: Position 0 of every word list, written as an empty word, ends each text.
END = 0
#: Tokens after which a chunk is closed, at the next end of a text.
CHUNK_TOKENS = 500_000
#: Entries of word lists that meet in one task.
BUCKET_WORDS = 1_000_000
#: Words whose fit to every class is worked out at once.
BLOCK_WORDS = 10_000


def _single(columns: dict[str, object], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array([c]) for c in columns.values()], schema.names)


def encode_texts(rows: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """``[chunk, ids, held_out, lengths, tokens, words, listed]`` from ``[id, held_out, text]`` (binary).

    ``words`` lists the ``listed`` different lower-case words of a chunk in order of their
    hash, joined by spaces;
    ``tokens`` are 32-bit positions in it, one end before the first text and one after each.
    """
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
                           *T.StructType.fromDDL("held_out array<boolean>, lengths array<int>, tokens binary, words string, listed int")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        taken, lengths, tokens, known = [], [], array("i", [END]), {b"": END}

        def chunk() -> pa.RecordBatch:
            texts = pa.Table.from_batches(taken).combine_chunks()
            listed = lambda values: pa.ListArray.from_arrays([0, len(lengths)], values)
            held = lambda c: listed(pa.concat_arrays(texts.column(c).chunks))
            words = list(known)
            order = np.argsort([-1, *map(crc32, words[1:])], kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            return _single({"chunk": number, "ids": held("id"), "held_out": held("held_out"),
                            "lengths": listed(pa.array(lengths, pa.int32())), "tokens": rank[np.array(tokens)].tobytes(),
                            "words": b" ".join([words[i] for i in order]).decode(),
                            "listed": pa.array([len(words)], pa.int32())}, schema)

        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column("text")):
                words = text.as_py().lower().split()
                tokens.extend([known.setdefault(w, len(known)) for w in words])
                tokens.append(END)
                lengths.append(len(words) + 1)
                if len(tokens) > chunk_tokens:
                    taken.append(batch.slice(start, i + 1 - start).select(["id", "held_out"]))
                    yield chunk()
                    number, start = number + 1, i + 1
                    taken, lengths, tokens, known = [], [], array("i", [END]), {b"": END}
            if start < batch.num_rows:
                taken.append(batch.slice(start).select(["id", "held_out"]))
        if lengths:
            yield chunk()

    return rows.mapInArrow(encode, schema)


class Chunk:
    """One row of encoded texts."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int):
        value = lambda c: batch.column(c)[row]
        self.tokens = np.frombuffer(value("tokens").as_py(), np.int32)
        self.lengths = value("lengths").values.to_numpy()
        self.trained = np.repeat(~value("held_out").values.to_numpy(zero_copy_only=False).astype(bool), self.lengths)
        self._words = value("words") if "words" in batch.schema.names else None

    @cached_property
    def words(self) -> list[str]:
        return self._words.as_py().split(" ")

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every training token with the one before it."""
        return self.tokens[:-1][self.trained], self.tokens[1:][self.trained]


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    return (Chunk(batch, row) for batch in batches for row in range(batch.num_rows))


def frequent_words(chunks: DataFrame, count: int) -> list[str]:
    """The ``count`` most frequent training words; of equally frequent ones, the first by bytes.

    Few words need to be counted everywhere.  If the most frequent words of the single chunks
    add up to ``t`` for the last place, a word in the result has ``t`` divided by the number of
    chunks in at least one of them.  Their sums raise ``t``, and words that cannot reach it
    even with the most they may have in the other chunks are dropped.
    """
    def totals(wanted) -> DataFrame:
        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for c in chunks_of(batches):
                n = np.bincount(c.pairs()[1], minlength=len(c.words))
                n[END] = 0
                at = np.flatnonzero(wanted(c.words, n) & (n > 0))
                yield pa.RecordBatch.from_arrays([pa.array([c.words[i] for i in at], pa.string()), pa.array(n[at])], ["word", "n"])

        return (chunks.select("held_out", "lengths", "tokens", "words").mapInArrow(report, "word string, n long")
                .groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("chunks")).orderBy(F.desc("n"), "word"))

    first = totals(lambda _, n: n >= np.partition(n, -count)[-count] if len(n) > count else n > 0).limit(count).collect()
    number, possible = max(1, chunks.count()), None
    least = first[-1]["n"] / number if len(first) == count else 0
    if least > 1:
        reported = materialize(totals(lambda _, n: n >= least), "frequent-words")
        enough = reported.orderBy(F.desc("n")).limit(count).agg(F.min("n")).first()[0]
        possible = {r["word"] for r in reported.where(F.col("n") + least * (number - F.col("chunks")) >= enough).collect()}
    found = totals(lambda words, n: np.array([w in possible for w in words]) if possible is not None else n > 0)
    return [r["word"] for r in found.limit(count).collect()]


class Units:
    """Numbers for the words clustered first: frequent words have their own, others that of their ending."""

    def __init__(self, frequent: Sequence[str], endings: int):
        self.own = {"": END} | {w: i + 1 for i, w in enumerate(frequent)}
        self.endings, self.size = endings, len(self.own) + endings

    def of(self, words: list[str]) -> np.ndarray:
        first = len(self.own)
        return np.array([self.own[w] if w in self.own else first + crc32(w.encode()[-3:]) % self.endings for w in words], np.int64)


def count_pairs(chunks: DataFrame, size: int, numbers) -> DataFrame:
    """``[pair, n]``: how often each number follows each other one; a pair is ``before * size + after``.

    ``numbers`` gives one below ``size`` to every word of a chunk.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                c = Chunk(batch, row)
                of = numbers(c, batch, row).astype(np.int64)
                before, after = c.pairs()
                np.add.at(pairs, of[before] * size + of[after], 1)
        held = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(pairs[held])], ["pair", "n"])

    return chunks.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def pair_matrix(counted: pa.Table, size: int) -> np.ndarray:
    """Pair counts as a square matrix."""
    out = np.zeros(size * size)
    out[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    return out.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, passes: int = 6) -> np.ndarray:
    """The class of each unit: units move to the class that predicts best until none wants to.

    The end of a text keeps class 0 to itself.  What is maximised is the
    mutual information of neighbouring classes.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    size = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    order = order[order != END]
    of = np.zeros(size, np.int64)
    of[order] = 1 + np.arange(size - 1) % (classes - 1)
    table = np.zeros((classes, classes))
    np.add.at(table, (of[:, None], of[None, :]), pairs)
    for _ in range(passes):
        moved = 0
        for u in order:
            old, own = of[u], pairs[u, u]
            after = np.bincount(of, pairs[u], classes)
            before = np.bincount(of, pairs[:, u], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            now, rows, columns = f(table), table.sum(1), table.sum(0)
            right, left = f(table + after) - now, f(table + before[:, None]) - now
            both = f(table.diagonal() + after + before + own) - now.diagonal()
            gain = (right.sum(1) - right.diagonal() + left.sum(0) - left.diagonal() + both
                    - f(rows + after.sum() + own) + f(rows) - f(columns + before.sum() + own) + f(columns))
            new = 1 + int(gain[1:].argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


def transitions(table: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each other one, from their pair counts."""
    share = (table.sum(0) + 0.5) / (table.sum() + 0.5 * len(table))
    return np.log10((table + len(table) * share) / (table.sum(1, keepdims=True) + len(table)))


@dataclass(frozen=True)
class Seeds:
    """Classes of frequent words and endings, and the pair counts of the classes."""

    units: Units
    class_of: np.ndarray
    table: np.ndarray

    def classes(self, words: list[str]) -> np.ndarray:
        return self.class_of[self.units.of(words)]


def cluster_seeds(chunks: DataFrame, words: int, endings: int, classes: int) -> Seeds:
    units = Units(frequent_words(chunks, words), endings)
    pairs = count_pairs(chunks.select("held_out", "lengths", "tokens", "words"), units.size, lambda c, *_: units.of(c.words))

    def cluster(counted: pa.Table) -> pa.Table:
        pairs = pair_matrix(counted, units.size)
        of, table = exchange(pairs, classes), np.zeros((classes, classes))
        np.add.at(table, (of[:, None], of[None, :]), pairs)
        return pa.table({"class_of": pa.array([of.tolist()], pa.list_(pa.int64())), "pairs": pa.array([table.ravel().tolist()])})

    # There are at most units.size ** 2 pairs, whatever the corpus, so one task can hold them.
    found = pairs.groupBy().applyInArrow(cluster, "class_of array<long>, pairs array<double>").first()
    if found is None:
        return Seeds(units, np.minimum(np.arange(units.size), 1), np.zeros((classes, classes)))
    return Seeds(units, np.array(found["class_of"]), np.reshape(found["pairs"], (classes, classes)))


def classify_words(chunks: DataFrame, seeds: Seeds, min_count: int) -> DataFrame:
    """``[chunk, start, counts, classes]``: for the listed words of each chunk from ``start``
    on the training count (64 bits) and the class (8 bits).  In rows without a chunk,
    ``sizes``, ``once`` and ``words`` add up tokens, words seen once and different words by class.

    Words seen ``min_count`` times or more are exchanged: with the classes of all
    neighbours held fixed, each goes where it makes the corpus most likely.
    """
    k = len(seeds.table)
    buckets = -(-(chunks.agg(F.sum("listed")).first()[0] or 1) // BUCKET_WORDS)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's words by bucket, each with its count and, one byte each, the classes
        after (0 to k - 1) and before it (from k) at every use."""
        for batch in batches:
            for row in range(batch.num_rows):
                c = Chunk(batch, row)
                of, (before, after) = seeds.classes(c.words), c.pairs()
                # Words are listed by hash, so each bucket is a stretch of the list.
                bucket = np.array([0, *[crc32(w.encode()) * buckets >> 32 for w in c.words[1:]]])
                n = np.bincount(after, minlength=len(of)).astype(np.int32)
                free = np.array([w not in seeds.units.own for w in c.words])
                owner, around = np.concatenate([before, after]), np.concatenate([of[after], k + of[before]]).astype(np.uint8)
                owner, around = owner[free[owner]], around[free[owner]]
                around = around[np.argsort(owner, kind="stable")]
                edges = np.searchsorted(bucket, np.arange(buckets + 1))
                uses = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(of)))])[edges]
                rows = [(b, batch.column("chunk")[row].as_py(), int(i), " ".join(c.words[i:j]),
                         n[i:j].tobytes(), around[uses[b]:uses[b + 1]].tobytes())
                        for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
                    zip(names, (pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.binary()))))

    names = ["bucket", "chunk", "start", "words", "n", "around"]
    follows, size = transitions(seeds.table) * np.log(10), np.log(seeds.table.sum(0) + 1)

    def assign(rows: pa.Table) -> pa.Table:
        entry = pc.list_flatten(pc.split_pattern(rows.column("words"), " ")).combine_chunks().dictionary_encode()
        of_entry, words = entry.indices.to_numpy(), entry.dictionary.to_pylist()
        counts = [np.frombuffer(x.as_py(), np.int32) for x in rows.column("n")]
        ends = np.cumsum([len(x) for x in counts])[:-1]
        total = np.bincount(of_entry, np.concatenate(counts), len(words)).astype(np.int64)
        classes, free = seeds.classes(words), np.array([w not in seeds.units.own for w in words])
        moving = np.flatnonzero(free & (total >= min_count))
        place = np.full(len(words), -1)
        place[moving] = np.arange(len(moving))
        # Uses are added up chunk by chunk and words judged in blocks: both need much more room than the rows.
        seen = np.zeros((len(moving), 2 * k), np.int32)
        for here, n, around in zip(np.split(of_entry, ends), counts, rows.column("around")):
            owner = np.repeat(place[here], np.where(free[here], 2 * n, 0))
            used = owner >= 0
            np.add.at(seen, (owner[used], np.frombuffer(around.as_py(), np.uint8)[used]), 1)
        for start in range(0, len(moving), BLOCK_WORDS):
            block = moving[start:start + BLOCK_WORDS]
            after, before = np.hsplit(seen[start:start + BLOCK_WORDS], 2)
            fit = after @ follows.T + before @ follows - total[block, None] * size
            classes[block] = 1 + fit[:, 1:].argmax(1)

        answers = [[x.tobytes() for x in np.split(values, ends)] for values in (total[of_entry], classes[of_entry].astype(np.uint8))]
        by_class = [np.bincount(classes[total > 0], w[total > 0], k).astype(np.int64).tolist() for w in (total, total == 1, total > 0)]
        return pa.table({"chunk": pa.array([*rows.column("chunk").to_pylist(), None], pa.int64()),
                         "start": pa.array([*rows.column("start").to_pylist(), None], pa.int32()),
                         **{c: pa.array([*a, None], pa.binary()) for c, a in zip(("counts", "classes"), answers)},
                         **{c: pa.array([None] * rows.num_rows + [v], pa.list_(pa.int64()))
                            for c, v in zip(("sizes", "once", "words"), by_class)}})

    return (chunks.select("chunk", "held_out", "lengths", "tokens", "words")
            .mapInArrow(neighbours, "bucket int, chunk long, start int, words string, n binary, around binary")
            .groupBy("bucket").applyInArrow(assign, "chunk long, start int, counts binary, classes binary, "
                                            "sizes array<long>, once array<long>, words array<long>"))


def _with_word_data(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """``chunks`` with the count and class of each listed word, in place of the words."""
    texts = chunks.select("chunk", "ids", "held_out", "lengths", "tokens")
    schema = T.StructType([f for f in texts.schema if f.name != "chunk"] + list(
        T.StructType.fromDDL("counts binary, classes binary")))
    found = answers.where("chunk IS NOT NULL").select(F.col("chunk").alias("of_chunk"), "start", "counts", "classes")

    def attach(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("start")
        columns = [pa.array([b"".join(found.column(c).to_pylist())], pa.binary()) for c in ("counts", "classes")]
        return pa.table([*[texts.column(c) for c in schema.names[:-2]], *columns], schema.names)

    return texts.groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInArrow(attach, schema)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                words: int = 1000, endings: int = 400, classes: int = 40, min_count: int = 3,
                chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """``[id, held_out, n_tokens, n_known, train_tokens, base_score, score]`` for every row.

    The model learns from the rows where ``held_out`` is not true.  Tokens are
    the words in lower case (A-Z only) and one end for each text, so a null text
    has one token.  There are at most 128 classes.  ``n_known`` counts tokens that training holds.  ``score`` is the model's
    log10 probability of the text; ``base_score`` is that of single words with
    0.5 added to every count.  Repeated rows are scored alike.
    """
    chunks = materialize(encode_texts(docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), chunk_tokens), "encoded-texts")
    seeds = cluster_seeds(chunks, words, endings, classes)
    answers = materialize(classify_words(chunks, seeds, min_count), "word-classes")
    texts = materialize(_with_word_data(chunks, answers), "classed-texts")

    of = lambda batch, row, c, kind: np.frombuffer(batch.column(c)[row].as_py(), kind)
    follows = transitions(pair_matrix(count_pairs(texts.select("held_out", "lengths", "tokens", "classes"), classes,
                                                  lambda _, batch, row: of(batch, row, "classes", np.uint8)).toArrow(), classes))
    by_class = answers.where("chunk IS NULL").select(F.posexplode(F.arrays_zip("sizes", "once", "words")).alias("class", "s")).groupBy(
        "class").agg(F.sum("s.sizes"), F.sum("s.once"), F.sum("s.words")).orderBy("class").collect()
    _, sizes, once, different = np.array(by_class or [[0] * 4] * classes, float).T
    unseen = np.clip(once / np.maximum(sizes, 1), 0.001, 0.99)
    unseen[END] = 0  # ends have a class of their own
    total = int(sizes.sum())
    all_words = float(np.log10(total + 0.5 * (different.sum() + 1)))
    share = np.log10((1 - unseen) / np.maximum(sizes, 1))
    new = np.log10(np.maximum(unseen, 1e-3))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c, counts, kinds = Chunk(batch, row), of(batch, row, "counts", np.int64), of(batch, row, "classes", np.uint8)
                before, here = c.tokens[:-1], c.tokens[1:]
                emitted = np.where(counts > 0, np.log10(np.maximum(counts, 1)) + share[kinds], new[kinds])
                per_text = lambda values: np.add.reduceat(values, np.cumsum(c.lengths) - c.lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[row].values, batch.column("held_out")[row].values, pa.array(c.lengths.astype(np.int64)),
                    pa.array(per_text((counts > 0).astype(np.int64)[here])), pa.array(np.full(len(c.lengths), total)),
                    pa.array(per_text(np.log10(counts + 0.5)[here]) - c.lengths * all_words),
                    pa.array(per_text(follows[kinds[before], kinds[here]] + emitted[here]))], schema.names)

    return texts.mapInArrow(score, schema)
