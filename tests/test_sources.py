"""Inputs given as plain text files read the same as their Parquet tables."""

from __future__ import annotations

import json

from adlens.operators import responses
from adlens.sources import read_app_dict, read_geo_responses, read_raw_log, read_stopwords
from tests.conftest import bag


def test_text_dictionary_and_stop_list(spark, sf001, tmp_path):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/app_dict_lines.parquet").collect()]
    text = tmp_path / "dict.txt"
    text.write_text("\n".join(lines) + "\n", encoding="utf-8")
    from_text = read_app_dict(spark, str(text))
    from_table = read_app_dict(spark, f"{sf001}/app_dict_lines.parquet")
    assert bag(from_text.collect()) == bag(from_table.collect())

    words = [r.line for r in spark.read.parquet(f"{sf001}/stopword_lines.parquet").collect()]
    stop = tmp_path / "stop.txt"
    stop.write_text("\n".join(words) + "\n", encoding="utf-8")
    assert bag(read_stopwords(spark, str(stop)).collect()) == bag(
        read_stopwords(spark, f"{sf001}/stopword_lines.parquet").collect())


def test_raw_log_text(spark, tmp_path):
    path = tmp_path / "raw.txt"
    path.write_text("a,b\nc,d,e\n", encoding="utf-8")
    assert [r.line for r in read_raw_log(spark, str(path)).collect()] == ["a,b", "c,d,e"]


def test_json_lines_answers(spark, tmp_path):
    # Made-up geocoder answers for the test, one per line, the second malformed.
    docs = [json.dumps({"status": "1", "regeocode": {"pois": [{"businessarea": "X", "type": "a"}]}}),
            '{"status": "1", "regeocode": {',
            json.dumps({"status": "1", "regeocode": {"pois": [{"businessarea": "Y", "type": "b"}]}})]
    path = tmp_path / "answers.json"
    path.write_text("\n".join(docs) + "\n", encoding="utf-8")
    answers = read_geo_responses(spark, str(path))
    ids = [r.doc_id for r in answers.orderBy("doc_id").collect()]
    assert len(set(ids)) == 3
    pois = responses.flatten_pois(answers).orderBy("doc_id").collect()
    assert [r.businessarea for r in pois] == ["X", "Y"]
