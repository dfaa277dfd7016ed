"""Each pipeline stage on rows with nulls, repeats and columns that clash with its own names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, _copy int, row string, m int"
BASE = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    word = lambda: "".join(rng.choice("aeiounrstl") for _ in range(rng.randint(4, 9)))
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.45 else word() for _ in range(n))
    # Made-up documents: prose with a shared line, copies, junk, null and empty texts.
    texts = [f"{prose(60)}\nAll rights reserved\n{prose(60)}" for _ in range(30)]
    texts += [texts[0], texts[0] + "!", None, "", "short", "%%% " * 50]
    rows = [(i, t, "en", "web", len(t or ""), "k", 7, "r", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(1, *rows[1][1:]), (None, *rows[2][1:]), (50, texts[3], None, None, None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(33, 0, 0), (34, 0, 1), (None, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_stage(spark, docs, folder):
    kept = pipeline.reject_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert bag(kept, *docs.columns) == bag(docs.where("length(text) > 300"), *docs.columns)


def test_line_stage(spark, docs, folder):
    kept = pipeline.remove_common_lines(spark, docs, folder)
    assert kept.columns == docs.columns
    wanted = Counter((r.doc_id, (r.text or "").replace("\nAll rights reserved\n", "\n"), r.kept_text, r._copy) for r in docs.collect())
    assert bag(kept, "doc_id", "text", "kept_text", "_copy") == wanted
    assert all(r.n_chars == len(r.text) for r in kept.collect())


def test_near_duplicate_stage(spark, docs, folder):
    given = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    kept = pipeline.drop_near_duplicates(spark, given, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(30)) <= ids and not ids & {30, 31, 50}


def test_mixing_stage(spark, docs, folder):
    mixed = pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert set(bag(mixed, *docs.columns)) <= set(bag(docs, *docs.columns))
    assert set(range(20)) <= {r.doc_id for r in mixed.collect()}  # labelled as clean


def test_packing_stage(spark, docs, folder):
    packed = pipeline.pack_sequences(spark, docs, folder)
    assert bag(packed, "doc_id").keys() == bag(docs, "doc_id").keys()
    used = Counter()
    for r in packed.collect():
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048


def test_all_stages(spark, docs, folder):
    docs.select(*BASE).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert set(range(20)) <= packed <= set(range(30))


def test_empty_table(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
