"""Mixing sources to target weights with soft domain membership.

1. A softmax regression on hashed words is fitted to labelled documents.  It
   gives every document a probability for each domain, not one hard label.
2. Each document gets a nonnegative rate: how often it should appear.  The
   rates are found by projected-gradient least squares, so that the expected
   tokens of each domain (rate x tokens x probability, summed) match the
   targets.  All rates start at one, so documents change only as far as the
   targets ask.

Documents are classified once and staged with their probabilities.  Every
gradient step is one aggregation over those numbers, and a rate follows from the
steps and the document's own numbers, so rates are never stored or joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.once import with_computed_once
from adlens.plans.workspace import materialize

SLOTS = 1 << 16
#: ASCII marks end words and are features of their own.
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UNMARK = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def word_slots(text: str | None) -> np.ndarray:
    """The hashed slots of the different words and marks of a text; A-Z count as lower case."""
    body = (text or "").encode().lower()
    held = set(body.translate(_UNMARK).split())
    held.update(bytes([b]) for b in set(body).intersection(_MARKS))
    return np.unique(np.fromiter(map(crc32, held), np.int64, len(held)) % SLOTS)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression over word presence: a weight per slot and domain,
    and in the last row the intercepts."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        z = self.weights[word_slots(text)].sum(0) + self.weights[-1]
        e = np.exp(z - z.max())
        return e / e.sum()


def telling_slots(slot: np.ndarray, row: np.ndarray, y: np.ndarray, least_docs: int = 5,
                  least_gain: float = 20.0) -> np.ndarray:
    """Which slots say something about the domain, as one flag each.

    The measure is the log-likelihood ratio between a slot's share of each
    domain and its share of all documents.  It finds rare words that nearly
    always mean one domain as well as frequent ones that lean to it; chance
    alone reaches 20 for about one in 20,000 words with three domains.
    """
    held = np.stack([np.bincount(slot, of[row], SLOTS) for of in y.T], axis=1)
    n, share = held.sum(1, keepdims=True), y.mean(0)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))
    gain = 2 * (part(held, n * share) + part(y.sum(0) - held, (len(y) - n) * share)).sum(1)
    return (n[:, 0] >= least_docs) & (gain >= least_gain)


def train(domains: Sequence[str], slots: Sequence[np.ndarray], steps: int = 300,
          rate: float = 0.05, decay: float = 1e-4) -> DomainModel:
    """Gradient descent on the log loss with a small weight decay.  Each weight
    has its own step size (Adagrad), so rare telling words are learnt too.
    Only :func:`telling_slots` get a weight."""
    names = tuple(sorted(set(domains)))
    sizes = np.array([len(s) for s in slots])
    slot = np.concatenate([np.asarray(s, np.int64) for s in slots])
    row = np.repeat(np.arange(len(slots)), sizes)
    y = np.equal.outer(np.array(domains), np.array(names)).astype(float)
    telling = telling_slots(slot, row, y)[slot]
    slot, row = slot[telling], row[telling]
    w, past = np.zeros((SLOTS + 1, len(names))), np.full((SLOTS + 1, len(names)), 1e-12)
    for _ in range(steps):
        z = np.stack([np.bincount(row, v[slot], len(y)) for v in w.T], axis=1) + w[-1]
        p = np.exp(z - z.max(1, keepdims=True))
        off = p / p.sum(1, keepdims=True) - y
        slope = np.stack([np.bincount(slot, e[row], SLOTS + 1) for e in off.T], axis=1)
        slope[-1] = off.sum(0)
        slope = slope / len(y) + decay * w
        past += slope * slope
        w -= rate * slope / np.sqrt(past)
    return DomainModel(names, w)


def fit_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                domain_col: str = "domain", max_rows: int = 4096) -> DomainModel:
    """Fit the classifier on ``max_rows`` labelled documents at most.

    Those with the smallest id hashes are taken, so the choice is repeatable.
    Only this bounded sample is gathered.  Labels with a null id or domain
    are left out; without any label there is a single domain named ``""``.
    """
    order = F.xxhash64(id_col)
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain"), order.alias("h"))
              .orderBy("h", "id", "domain").limit(max_rows))

    @F.pandas_udf("array<long>")
    def slots(texts: pd.Series) -> pd.Series:
        return texts.map(word_slots)

    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
              .select("domain", slots("text").alias("slots")).toPandas())
    if sample.empty:
        return DomainModel(("",), np.zeros((SLOTS + 1, 1)))
    return train(sample["domain"].tolist(), sample["slots"].tolist())


def membership(text: Column, model: DomainModel) -> Column:
    """``struct<tokens: double, p: array<double>>``: words of a text and its
    probability for each domain.  A null text has no words."""

    @F.pandas_udf("tokens double, p array<double>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [float(len((t or "").split())) for t in texts],
                             "p": [model.probabilities(t) for t in texts]})

    return compute(text)


def rate(m: Column, steps: Sequence[Sequence[float]]) -> Column:
    """The rate after ``steps``: from one, moved by the document's own
    probabilities and never below zero."""
    value = F.lit(1.0)
    for step in steps:
        value = F.greatest(F.lit(0.0), sum((m["p"][d] * float(s) for d, s in enumerate(step)), value))
    return value


def fit_rates(members: DataFrame, model: DomainModel, targets: Mapping[str, float],
              tolerance: float = 1e-4, max_steps: int = 20) -> list[list[float]]:
    """Steps for :func:`rate` that bring the domains of ``members[m]`` to ``targets``.

    The targets are shares of all tokens; the total stays as it is.  Domains
    unknown to the model are ignored and the other targets scaled up.

    Changes of a rate count by the document's tokens, so long and short
    documents of one kind get the same rate.  The misfit is weighted by the
    inverse of the token-weighted products of the domains, taken over the
    documents whose rates can still move; that makes a gradient step of length
    one fit, and a handful of steps enough.
    """
    m, n = F.col("m"), len(model.domains)

    def totals(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and the products over rates above zero."""
        tokens = [F.sum(F.col("r") * m["tokens"] * m["p"][d]) for d in range(n)]
        products = [F.sum(F.when(F.col("r") > 0, m["tokens"] * m["p"][i] * m["p"][j]))
                    for i in range(n) for j in range(n)]
        row = with_computed_once(members.select("m"), {"r": rate(m, steps)}).agg(*tokens, *products).first()
        return np.array([x or 0.0 for x in row[:n]]), np.array([x or 0.0 for x in row[n:]]).reshape(n, n)

    sums, products = totals([])
    share = np.array([max(0.0, float(targets.get(d, 0.0))) for d in model.domains])
    if not share.sum() or not sums.sum():
        return []
    wanted = share / share.sum() * sums.sum()
    steps: list[list[float]] = []
    while np.abs(wanted - sums).max() > tolerance * wanted.sum() and len(steps) < max_steps:
        steps.append((np.linalg.pinv(products) @ (wanted - sums)).tolist())
        sums, products = totals(steps)
    return steps


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
        text_col: str = "text", domain_col: str = "domain", keep: str | None = None,
        columns: Sequence[str] | None = None) -> tuple[DataFrame, DomainModel]:
    """``[row, m, rate, copies]`` for every row of ``docs``, and the fitted model.

    ``row`` holds ``columns``, or all columns of ``docs`` if none are named.
    ``m`` holds the row's tokens and its probabilities in the order of
    ``model.domains``.  ``copies`` is the rate rounded up or down by a hash of
    the id, so its expectation is the rate and a rerun agrees; a rate of one
    or more never drops a document.  Documents that most likely belong to the
    domain ``keep`` appear at least once.  A null text counts as empty.
    """
    model = fit_domains(docs, labels, id_col, text_col, domain_col)
    even = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    members = materialize(docs.select(F.struct(*(columns or docs.columns)).alias("row"), even.alias("u"),
                                      membership(F.col(text_col), model).alias("m")), "members")
    rated = members.withColumn("rate", rate(F.col("m"), fit_rates(members, model, targets)))
    copies = F.floor(F.col("rate") + F.col("u")).cast("int")
    if keep in model.domains:
        copies = F.greatest(copies, (F.col("m")["p"][model.domains.index(keep)] >= 0.5).cast("int"))
    return rated.select("row", "m", "rate", copies.alias("copies")), model
