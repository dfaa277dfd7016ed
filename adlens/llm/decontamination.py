"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ``window`` words in a row of a test
item.  Every window is represented by the smallest hash of the ``gram``-word
sequences in it.  Equal windows have equal minima, so training and test texts that
share a window also share a fingerprint, and a join of the two small sets of
fingerprints misses none.  The shared fingerprints are then extended: only the
windows that they stand for are compared as a whole.

Test items shorter than a window have no full window.  They are looked up by
their longest word and compared as a whole too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import fold_ascii, let
from adlens.plans.workspace import materialize

#: Everything in ASCII but letters and digits, for texts in lower case.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are told apart by these hashes, so that copies are compared once.
TEXT_KEY = ["text_key", "text_check"]
WINDOW_KEY = ["window_key", "window_check"]


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return F.filter(F.split(fold_ascii(F.coalesce(text, F.lit(""))), NO_WORD), lambda w: w != "")


def fingerprints(tokens: Column, window: int, gram: int) -> Column:
    """``array<struct<at, gram>>``: the smallest gram hash of each window of ``tokens``.

    ``at`` is the first window with this minimum.  The minimum is noted again every
    ``window - gram + 1`` windows, so an entry speaks for no more windows than that.
    """
    run = window - gram + 1
    grams = lambda t: F.transform(t, lambda w, i: F.xxhash64(w, *[F.get(t, i + j) for j in range(1, gram)]))
    smallest = lambda g: g if run == 1 else F.transform(
        g, lambda h, i: F.least(h, *[F.get(g, i + j) for j in range(1, run)]))
    full = lambda t: F.slice(let(grams(t), smallest), F.lit(1), F.greatest(F.size(t) - window + 1, F.lit(0)))
    noted = lambda m: F.filter(
        F.transform(m, lambda h, i: F.when((i % run == 0) | (h != F.get(m, i - 1)), F.struct(i.alias("at"), h.alias("gram")))),
        lambda entry: entry.isNotNull())
    return let(tokens, lambda t: let(full(t), noted))


def _text_keys(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(TEXT_KEY[0]), F.hash(text).alias(TEXT_KEY[1])]


def _compared(tokens: Column, windows: Column) -> Column:
    """Each of ``windows`` (``array<struct<start, size>>``) with hashes of its words."""
    return F.transform(windows, lambda w: let(F.slice(tokens, w["start"] + 1, w["size"]), lambda part: F.struct(
        w["start"].alias("start"), w["size"].alias("size"),
        F.xxhash64(part).alias(WINDOW_KEY[0]), F.hash(part).alias(WINDOW_KEY[1]))))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``[item, size, window_key, window_check]``: every window of every item."""
    size = F.least(F.size("t"), F.lit(window))
    starts = F.transform(F.sequence(F.lit(0), F.size("t") - size), lambda s: F.struct(s.alias("start"), size.alias("size")))
    return items.select("item", F.inline(_compared(F.col("t"), starts))).drop("start").distinct()


def _short_item_starts(docs: DataFrame, items: DataFrame, text_col: str, window: int) -> DataFrame:
    """Where items of fewer than ``window`` words may occur: around each use of their longest word."""
    lengths = F.transform("t", lambda w: F.char_length(w))
    at = (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    anchors = materialize(items.where(F.size("t") < window).select(at.alias("offset"), F.get("t", at).alias("word"),
                                                                   F.size("t").alias("size")).distinct(), "short-items")
    if anchors.isEmpty():
        return anchors.select(*[F.lit(0).cast(t).alias(c) for c, t in zip(TEXT_KEY, ("long", "int"))],
                              F.lit(0).alias("at"), F.lit(1).alias("windows"), "size")
    words = docs.select(*_text_keys(F.col(text_col)), F.posexplode(plain_words(F.col(text_col))).alias("pos", "word"))
    return words.join(anchors, "word").select(*TEXT_KEY, (F.col("pos") - F.col("offset")).alias("at"),
                                              F.lit(1).alias("windows"), "size").where("at >= 0")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       columns: Sequence[str] | None = None) -> DataFrame:
    """``[row, n_words, n_hit, spans, items]``: what each document shares with test items.

    ``row`` holds the document's ``columns`` (all by default), so their names
    cannot clash with the others.  ``spans`` are the hit runs of words as
    ``[start, end)``, ``n_hit`` is their total length and ``items`` the ids of the test
    items that they come from, sorted as text.  An item with fewer words than a
    window counts where it occurs whole.

    Null and wordless texts have no words and hit nothing.  Repeated documents all come back.
    Repeated items count once; items without an id hit words but are not listed.
    """
    run = window - gram + 1
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), plain_words(F.col(item_text_col)).alias("t")).where(
        F.size("t") > 0)
    item_windows = materialize(_item_windows(items, window), "item-windows")
    item_prints = materialize(items.select(F.inline(fingerprints(F.col("t"), window, gram))).select("gram").distinct(),
                              "item-fingerprints")
    measured = let(plain_words(F.col(text_col)), lambda t: F.struct(
        F.size(t).cast("long").alias("n_words"), fingerprints(t, window, gram).alias("prints")))
    printed = materialize(docs.select(F.struct(*(columns or docs.columns)).alias("row"), *_text_keys(F.col(text_col)),
                                      F.inline(F.array(measured))), "fingerprints")

    shared = printed.select(*TEXT_KEY, F.inline("prints")).join(item_prints, "gram").select(
        *TEXT_KEY, "at", F.lit(run).alias("windows"), F.lit(window).alias("size"))
    to_compare = shared.unionByName(_short_item_starts(docs, items, text_col, window)).groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("at", "windows", "size")).alias("near"))
    windows = F.array_distinct(F.flatten(F.transform("near", lambda c: F.transform(
        F.sequence(c["at"], c["at"] + c["windows"] - 1), lambda s: F.struct(s.alias("start"), c["size"].alias("size"))))))
    inside = lambda t: F.filter(windows, lambda w: w["start"] + w["size"] <= F.size(t))
    texts = docs.select(*_text_keys(F.col(text_col)), F.col(text_col).alias("text")).join(to_compare, TEXT_KEY)
    found = materialize(
        texts.select(*TEXT_KEY, F.inline(let(plain_words(F.col("text")), lambda t: _compared(t, inside(t)))))
        .join(item_windows.select("size", *WINDOW_KEY).distinct(), ["size", *WINDOW_KEY]).distinct(), "found-windows")

    words_hit = F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)))))
    first = lambda p: F.filter(p, lambda x, i: (i == 0) | (F.get(p, i - 1) != x - 1))
    last = lambda p: F.filter(p, lambda x, i: (i == F.size(p) - 1) | (F.get(p, i + 1) != x + 1))
    hits = found.groupBy(*TEXT_KEY).agg(words_hit.alias("p")).select(
        *TEXT_KEY, F.size("p").cast("long").alias("hit"),
        F.zip_with(first(F.col("p")), last(F.col("p")), lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))).alias("runs"))
    sources = (found.select(*TEXT_KEY, "size", *WINDOW_KEY).distinct().join(item_windows, ["size", *WINDOW_KEY])
               .groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_set("item")).alias("from_items")))
    return printed.drop("prints").join(hits.join(sources, TEXT_KEY), TEXT_KEY, "left").select(
        "row", "n_words", F.coalesce("hit", F.lit(0)).alias("n_hit"),
        F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("from_items", F.array().cast("array<string>")).alias("items"))
