"""Quality rules: reject documents that do not look like running text.

Two kinds of checks, all built from Spark expressions:

* *counts*: too few words, or too many words inside eight-word windows that
  the same text repeats;
* *distribution divergence*: the shares of character classes and of common
  words are compared with references for each language by Jensen-Shannon
  distance.  A document is judged by its nearest reference, so a wrong or
  missing language label does no harm.  Texts below a minimum length have no
  stable shares and are not judged by them.  Shares of common words vary less
  the longer a text is, so their limit falls with its length.

The references are the mean shares over all long enough documents of a
language, so they follow the corpus.  They hold a few dozen numbers per
language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import SPACE_CHARS, let, lines, words
from adlens.plans.workspace import materialize

WINDOW = 8

#: Very common words by language.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf",
           "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with",
           "be", "by", "on", "not", "he", "are", "this"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por",
           "con", "no", "una", "su", "para", "es", "al"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour",
           "qui", "dans", "a", "par", "plus", "pas", "au"),
}

#: Character classes counted by pattern; white space and all other characters
#: are the two remaining classes.
CHAR_CLASSES = {
    "digit": r"[0-9]",
    "stop": r"[.,;:!?'\"()\-]",
    "symbol": r"[#*$%&|<>]",
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``max_char_distance`` and those of ``max_word_distance`` are Jensen-Shannon
    distances (square root of the divergence in bits, 0 to 1).

    ``max_word_distance`` holds pairs of a number of words and the limit from
    there on; texts shorter than the first are not judged by common words, and
    longer ones without any common word are rejected.  References are taken
    from texts of ``min_reference_words`` or more.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars_for_classes: int = 300
    min_reference_words: int = 150
    max_char_distance: float = 0.25
    max_word_distance: Sequence[tuple[int, float]] = ((50, 0.334), (100, 0.32), (150, 0.24), (300, 0.2))
    common_words: Mapping[str, Sequence[str]] = field(default_factory=lambda: COMMON_WORDS)

    @property
    def vocabulary(self) -> list[str]:
        return sorted({w for ws in self.common_words.values() for w in ws})


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in an eight-word window that occurs twice or more.

    Windows are compared by 64-bit hashes.  Texts without a repeat, nearly
    all, need one hash set; only the others sort their windows.
    """
    def wider(hs: Column, by: int) -> Column:
        """Hashes of spans twice as long: each span with the one ``by`` words on."""
        n = F.size(hs) - by
        return F.zip_with(F.slice(hs, F.lit(1), n), F.slice(hs, F.lit(by + 1), n),
                          lambda a, b: F.xxhash64(a, b))

    def covered(win: Column) -> Column:
        ordered = F.sort_array(F.transform(win, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(ordered, lambda o: F.filter(o, lambda p, j: (
            F.coalesce(F.get(o, j - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(o, j + 1)["h"] == p["h"], F.lit(False)))))
        spans = F.transform(repeats, lambda p: F.sequence(p["i"], p["i"] + WINDOW - 1))
        return F.size(F.array_distinct(F.flatten(spans)))

    one = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = let(let(let(one, lambda h: wider(h, 1)), lambda h: wider(h, 2)), lambda h: wider(h, 4))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(windows, lambda win: F.when(
        F.size(F.array_distinct(win)) == F.size(win), 0).otherwise(covered(win))))


def _repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    filled = F.filter(lines(text), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != "")
    return let(filled, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def _measures(text: Column, rules: QualityRules, repeats: bool) -> Column:
    """One struct per text with all counts that the rules read; those of
    repeats, which cost most, only if asked for."""
    text = F.coalesce(text, F.lit(""))
    classes = [F.regexp_count(text, F.lit(p)).cast("double").alias(n) for n, p in CHAR_CLASSES.items()]
    vocabulary = rules.vocabulary
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.char_length(text).cast("long").alias("chars"),
        (_repeated_lines(text) if repeats else F.lit(0)).cast("long").alias("n_dup_lines"),
        (repeated_window_words(ws) if repeats else F.lit(0)).cast("long").alias("n_repeat_words"),
        F.struct(*classes).alias("classes"),
        let(F.filter(F.transform(ws, lambda w: F.lower(w)), lambda w: w.isin(vocabulary)),
            lambda common: F.transform(F.array_distinct(common), lambda w: F.struct(
                w.alias("word"),
                (F.size(common) - F.size(F.array_remove(common, w))).cast("double").alias("n")))
            ).alias("common")))


def _once(measures: Column) -> Column:
    """``measures`` as column ``m``, computed once however often it is read."""
    return F.inline(F.array(F.struct(measures.alias("m"))))


def _base_failed(rules: QualityRules) -> Column:
    m = F.col("m")
    return (m["n_words"] < rules.min_words) | (
        100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])


def _class_shares(m: Column) -> dict[str, Column]:
    counted = {n: m["classes"][n] for n in CHAR_CLASSES}
    space = (m["chars"] - m["word_chars"]).cast("double")
    rest = m["chars"] - space
    for n in counted.values():
        rest = rest - n
    total = F.greatest(m["chars"], F.lit(1)).cast("double")
    return {n: c / total for n, c in {**counted, "space": space, "rest": rest}.items()}


def language_references(docs: DataFrame, rules: QualityRules = QualityRules(),
                        text_col: str = "text", lang_col: str = "lang") -> dict[str, dict[str, dict[str, float]]]:
    """Mean shares per language: ``{lang: {"classes": {...}, "common": {...}}}``.

    Only the languages of ``rules.common_words`` are read, so the answer has a
    fixed size.  Documents too short to have stable shares are left out; a
    language with no other document gets no reference.
    """
    return _references(_measured(docs, rules, text_col, lang_col, [], repeats=False), rules)


def _measured(docs: DataFrame, rules: QualityRules, text_col: str, lang_col: str, columns: Sequence[str],
              repeats: bool = True) -> DataFrame:
    """``[row, lang, m]``: the wanted columns, the language and all measures of each document."""
    row = F.struct(*columns) if columns else F.lit(None)
    return docs.select(row.alias("row"), F.col(lang_col).alias("lang"), _once(_measures(F.col(text_col), rules, repeats)))


def _references(measured: DataFrame, rules: QualityRules) -> dict[str, dict[str, dict[str, float]]]:
    m = F.col("m")
    fit = measured.where(F.col("lang").isin(list(rules.common_words)) & (m["chars"] >= rules.min_chars_for_classes)
                         & (m["n_words"] >= rules.min_reference_words))
    shares = [F.avg(c).alias(n) for n, c in _class_shares(m).items()]
    counts = F.map_from_entries(m["common"])
    common = [F.avg(F.coalesce(F.try_element_at(counts, F.lit(w)), F.lit(0.0)) / m["n_words"]).alias(f"w_{i}")
              for i, w in enumerate(rules.vocabulary)]
    out = {}
    for r in fit.groupBy("lang").agg(*shares, *common).collect():
        used = {w: r[f"w_{i}"] for i, w in enumerate(rules.vocabulary)}
        out[r["lang"]] = {"classes": {n: r[n] for n in (*CHAR_CLASSES, "space", "rest")}, "common": used}
    return out


def _term(p: Column, q: Column) -> Column:
    """What one bin adds to twice the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _distance(twice: Column) -> Column:
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def _char_distance(m: Column, reference: Mapping[str, float]) -> Column:
    total = F.lit(0.0)
    for name, share in _class_shares(m).items():
        total = total + _term(share, F.lit(float(reference[name])))
    return _distance(total)


def _word_distance(m: Column, reference: Mapping[str, float]) -> Column:
    """Over the common words and one bin for all other words.

    Bins that the document lacks add exactly their reference share.
    """
    expected = F.create_map(*[F.lit(x) for w, s in sorted(reference.items()) if s > 0 for x in (w, float(s))])
    n = F.greatest(m["n_words"], F.lit(1)).cast("double")
    binned = F.transform(m["common"], lambda x: F.struct(
        (x["n"] / n).alias("p"), F.coalesce(F.try_element_at(expected, x["word"]), F.lit(0.0)).alias("q")))
    start = F.struct(*[F.lit(0.0).alias(k) for k in ("d", "p", "q")])
    total = sum(s for s in reference.values())
    return let(F.aggregate(binned, start, lambda a, x: F.struct(
        (a["d"] + _term(x["p"], x["q"])).alias("d"), (a["p"] + x["p"]).alias("p"), (a["q"] + x["q"]).alias("q"))),
        lambda a: _distance(a["d"] + F.greatest(total - a["q"], F.lit(0.0))
                            + _term(F.greatest(1 - a["p"], F.lit(0.0)), F.lit(max(0.0, 1 - total)))))


def judge_quality(docs: DataFrame, references: Mapping[str, Mapping[str, Mapping[str, float]]],
                  rules: QualityRules = QualityRules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``[row, n_words, ..., base_failed, char_distance, word_distance, kept]``.

    ``row`` is the whole input row, so its column names can't clash.  A null
    text counts as empty and fails for having too few words.  A distance is
    null where the text is too short for it or no reference exists, and then
    decides nothing.  Repeated rows are judged alike.
    """
    return _judged(_measured(docs, rules, text_col, lang_col, docs.columns), references, rules)


def _judged(measured: DataFrame, references: Mapping[str, Mapping[str, Mapping[str, float]]], rules: QualityRules) -> DataFrame:
    m = F.col("m")

    def nearest(distance, share: str, long_enough: Column) -> Column:
        each = [distance(m, ref[share]) for _, ref in sorted(references.items())]
        if not each:
            return F.lit(None).cast("double")
        return F.when(long_enough, F.array_min(F.array(*each)))

    limit = F.lit(None).cast("double")
    for least, most in sorted(rules.max_word_distance):
        limit = F.when(F.col("n_words") >= least, F.lit(float(most))).otherwise(limit)
    judged = measured.select(
        "row", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["classes"]["symbol"].cast("long").alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        _base_failed(rules).alias("base_failed"),
        nearest(_char_distance, "classes", m["chars"] >= rules.min_chars_for_classes).alias("char_distance"),
        nearest(_word_distance, "common", F.col("lang").isin(list(references))
                & (m["n_words"] >= min((n for n, _ in rules.max_word_distance), default=1 << 62))).alias("word_distance"),
        (F.size(m["common"]) > 0).alias("has_common"))
    near = lambda c, most: F.coalesce(F.col(c) <= most, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near("char_distance", rules.max_char_distance)
                             & near("word_distance", limit)
                             & (F.col("has_common") | F.col("word_distance").isNull())).drop("has_common")


def quality_rules(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text",
                  lang_col: str = "lang", columns: Sequence[str] | None = None) -> DataFrame:
    """Fit the references on ``docs`` and judge every one of its rows by them.

    Texts are measured once; references and verdicts both come from the stored measures.
    ``row`` holds only ``columns``, if given.
    """
    measured = materialize(_measured(docs, rules, text_col, lang_col, columns or docs.columns), "text-measures")
    return _judged(measured, _references(measured, rules), rules)
