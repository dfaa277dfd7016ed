"""Token counts by section: encode a text once, then say which section each token belongs to.

The text is encoded as a whole, because tokens run across section ends and
encoding sections apart would give other tokens.  A byte-level vocabulary
covers a text without gaps, so token lengths give every token's span; spans and
sections then meet in an interval join on sorted positions.

Tokens that cross a section's end are dealt by an explicit rule:

* ``"first"``: a token belongs where its first character lies;
* ``"share"``: each section gets the part of the token's bytes that it holds.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary's makers split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern needs stack space for every blank, so runs of this length are cut out first.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoder(rank_file: str):
    """An encoder, one that never splits text, and the byte length of each token."""
    import tiktoken

    with open(os.path.expandvars(rank_file), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    encoders = [tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                for pattern in (SPLIT_PATTERN, r"(?s:.+)")]
    return *encoders, lengths


def encode(text: str, encoder, unsplit) -> list[int]:
    """Token ids of ``text``, however long its runs of white space are.

    Like the pattern, this leaves the last blank before a word to what follows.
    """
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[done:run.start()])
        ids += unsplit.encode_ordinary(text[run.start():end])
        done = end
    return ids + encoder.encode_ordinary(text[done:])


def line_sections(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the lines of a text, each with its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends]), np.concatenate([ends, [len(text)]])


def count_in_sections(token_lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; sections may leave gaps or overlap."""
    bounds = np.concatenate([[0], np.cumsum(token_lengths)])
    if rule == "share":
        at = np.arange(len(bounds), dtype=float)
        return np.interp(ends, bounds, at) - np.interp(starts, bounds, at)
    return (np.searchsorted(bounds[:-1], ends) - np.searchsorted(bounds[:-1], starts)).astype(float)


def section_tokens(docs: DataFrame, rank_file: str, rule: str = "first", id_col: str = "doc_id",
                   text_col: str = "text", sections_col: str | None = None) -> DataFrame:
    """``[id, section, start, end, tokens]``, one row per section of every whole text.

    ``sections_col`` holds ``array<struct<start, end>>`` in characters; without
    it every line with its line feed is a section.  ``start`` and ``end`` come back in
    characters, ``section`` counts from 0.  A null or empty text has one empty
    line; null or empty ``sections_col`` gives no row.  Repeated rows come back as often as they are.
    """
    if rule not in ("first", "share"):
        raise ValueError(f"unknown rule {rule!r}")
    spans = F.col(sections_col).cast("array<struct<start: long, end: long>>") if sections_col else F.lit(None)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       spans.alias("spans"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("section int, start long, end long, tokens double")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *encoders, lengths = _encoder(rank_file)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                held = batch.slice(part, 1000)
                parts = []
                for i, value in enumerate(held.column("text")):
                    text = value.as_py()
                    ids = np.array(encode(text.decode(), *encoders), np.int64)
                    # characters start at the bytes that do not continue one
                    chars = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                    if sections_col:
                        given = held.column("spans")[i].as_py() or []
                        edges = np.clip(np.array([[s["start"], s["end"]] for s in given], np.int64).reshape(-1, 2),
                                        0, len(chars)).T
                        starts, ends = np.concatenate([chars, [len(text)]])[edges]
                    else:
                        starts, ends = line_sections(text)
                        edges = np.searchsorted(chars, [starts, ends])
                    parts.append((np.full(len(starts), i), np.arange(len(starts)), *edges,
                                  count_in_sections(lengths[ids], starts, ends, rule)))
                at, section, *rest = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([held.column("id").take(pa.array(at)), pa.array(section.astype(np.int32)),
                                                  *map(pa.array, rest)], schema.names)

    return rows.mapInArrow(count, schema)
