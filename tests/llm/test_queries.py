"""Every query over small tables, against a plain Python version of its result."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash

from adlens.llm import queries

BLANKS = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def make_texts() -> dict[int, str | None]:
    """Made-up documents: prose, copies, shared lines and passages, and odd texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeiounrstlé") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    texts = [f"{prose(30)}\n {'Terms OF use' if i % 2 else 'terms of USE'}\t\n{prose(rng.randint(1, 40))}" for i in range(12)]
    texts += [f"{prose(5)} {passage} {prose(5)}", f"{passage}\n{passage}", passage.upper(), texts[3], texts[3] + " end", texts[4] + "\n"]
    texts += [None, "", "   \n\n ", "a", "É é\u00a0x\u2003y", "a b", "a\nb\na\n\n\nA\na ", "#*$%&|<> " * 30, "to be or not " * 20, "😀" * 120, prose(1500)]
    return {7 * i + 1: t for i, t in enumerate(texts)}


TEXTS = make_texts()
ITEMS = {1: " ".join(TEXTS[1].split()[3:20]), 2: "a, B!", 10: TEXTS[85].upper(), 3: None, 4: "...", 5: " ".join(TEXTS[8].split()[:9]) + " zzz", 20: "to be or not to be or not to be or", 21: "OR not!"}
URLS = ["http://A.Example.NET/en/x?y#z", "https://example.net/EN/", "http://notnet", "http://b.net", "http://example.com/de/1", "ftp://www.example.com/de/",
        "http://example.com/d", "http://x.org/fr/#a", "x.org/fr/", "", None, "http://net/a://b"]


def vectors(size: int) -> dict[int, list[float] | None]:
    rng = random.Random(size)
    rows = {i: [struct.unpack("f", struct.pack("f", rng.gauss(0, 1)))[0] for _ in range(size)] for i in range(90)}
    rows[41] = rows[40]
    rows[60] = None
    rows[61] = [float("nan")] + rows[1][1:]
    rows[62] = [None] + rows[1][1:]
    rows[80] = [float("-inf")] + rows[1][1:]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    save("documents", [(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars long")
    save("benchmark", list(ITEMS.items()), "item_id long, text string")
    save("embeddings", list(vectors(64).items()), "vec_id long, embedding array<float>")
    save("pages", [(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string")
    return path


def rows_of(df, key: str) -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def check(df, key: str, wanted: dict[int, dict]) -> None:
    found = rows_of(df, key)
    assert found.keys() == wanted.keys()
    for i, values in wanted.items():
        assert {c: found[i][c] for c in values} == values, i


def test_nearest_vectors(spark, folder):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors(64).items() if v and all(x is not None and math.isfinite(x) for x in v)}
    wanted = set()
    for q in (i for i in kept if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
        wanted |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:20])}
    got = [tuple(r) for r in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_embedding_clusters(spark, folder):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors(64).items() if v and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"2:{i}"))[:40]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: {i: min((apart(v, c), j) for j, c in enumerate(centroids)) for i, v in kept.items()}
    for _ in range(5):
        nearest = assign()
        for j in {j for _, j in nearest.values()}:
            members = [kept[i] for i in kept if nearest[i][1] == j]
            centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    last = assign()
    inertia = Counter()
    for distance, j in last.values():
        inertia[j] += distance
    check(queries.embedding_clusters(spark, folder), "vec_id", {
        i: {"cluster": j, "distance": d, "cluster_inertia": inertia[j], "inertia": sum(inertia.values()),
            "centroid_sha256": sha(",".join(map(str, centroids[j])))} for i, (d, j) in last.items()})


def test_common_line_removal(spark, folder):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    lines = {i: (t or "").split("\n") for i, t in TEXTS.items()}
    seen = Counter(k for ls in lines.values() for k in {key(line) for line in ls} if k)
    assert seen["terms of use"] >= 10
    kept = {i: [line for line in ls if seen[key(line)] < 10] for i, ls in lines.items()}
    check(queries.common_line_removal(spark, folder), "doc_id", {
        i: {"n_lines": len(lines[i]), "n_dropped": len(lines[i]) - len(k), "kept_sha256": sha("\n".join(k))} for i, k in kept.items()})


def test_language_model_scores(spark, folder):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in TEXTS.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    assert len(set(held_out.values())) == 2
    seen = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = sum(seen.values())
    found = rows_of(queries.language_model_scores(spark, folder), "doc_id")
    assert found.keys() == TEXTS.keys()
    for i, ws in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(ws), sum(seen[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws))
        assert r.score < 0 and math.isfinite(r.score)


def test_document_quality(spark, folder):
    def counts(text: str) -> dict:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = text.split("\n")
        return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(repeated),
                "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}

    judged = queries.document_quality(spark, folder)
    check(judged, "doc_id", {i: counts(t or "") for i, t in TEXTS.items()})
    assert judged.where("base_failed AND kept").isEmpty()


def test_near_duplicate_documents(spark, folder):
    def fingerprint(text: str) -> int:
        words = WORD.findall(text.translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t or "") for i, t in TEXTS.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert len(set(group.values())) < len(group) - 3
    check(queries.near_duplicate_documents(spark, folder), "doc_id", {
        i: {"fingerprint": f"{p:016x}", "component_id": group[i]} for i, p in prints.items()})


def test_page_verdicts(spark, folder):
    net, en, de, fr = "net/", "example.net/en/", "example.com/de/", "org/fr/"
    wanted = [("a.example.net", "/en/x", en), ("example.net", "/EN/", net), ("notnet", "", None), ("b.net", "", None), ("example.com", "/de/1", de),
              ("www.example.com", "/de/", de), ("example.com", "/d", None), ("x.org", "/fr/", fr), *[("", "", None)] * 3, ("net", "/a://b", net)]
    judged = queries.page_verdicts(spark, folder)
    check(judged, "page_id", {i: {"host": h, "path": p, "rule": r, **({"verdict": "allow" if r in (en, fr) else "block"} if r else {})}
                              for i, (h, p, r) in enumerate(wanted)})
    assert {r.verdict for r in judged.where("host = ''").collect()} == {"allow"}


def test_repeated_string_removal(spark, folder):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    seen = Counter(b[j:j + 200] for b in data.values() for j in range(len(b) - 199))
    wanted = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if seen[b[j:j + 200]] > 1:
                gone[j:j + 200] = b"\1" * 200
        wanted[i] = {"n_bytes": len(b), "n_removed": sum(gone), "n_spans": len(re.findall(b"\1+", gone)),
                     "kept_sha256": sha(bytes(x for x, g in zip(b, gone) if not g))}
    assert sum(w["n_spans"] for w in wanted.values()) > 5
    check(queries.repeated_string_removal(spark, folder), "doc_id", wanted)


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.expandvars(queries.TOKENIZER))
    wanted = {}
    for i, text in TEXTS.items():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        for n, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            wanted[i, n] = (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    rows = queries.packed_sequences(spark, folder).collect()
    assert len(rows) == len(wanted) and {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == wanted
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) == math.ceil(sum(ends.values()) / 2048)


def test_benchmark_contamination(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = lambda ws, n: [tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)]
    items = {i: set(windows(ws, min(10, len(ws)))) for i, t in ITEMS.items() if (ws := split(t))}
    wanted = {}
    for i, text in TEXTS.items():
        words, hit, found = split(text), set(), set()
        for item, grams in items.items():
            size = len(next(iter(grams)))
            at = [j for j, w in enumerate(windows(words, size)) if w in grams]
            hit |= {j + k for j in at for k in range(size)}
            found |= {str(item)} if at else set()
        wanted[i] = {"n_words": len(words), "n_hit": len(hit), "n_items": len(found), "items_sha256": sha(",".join(sorted(found))), "contaminated": bool(hit)}
    assert max(w["n_items"] for w in wanted.values()) > 1
    check(queries.benchmark_contamination(spark, folder), "doc_id", wanted)


def test_tokens_by_line(spark, folder):
    """Each text's tokens are shared out among its lines without loss."""
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    counted = queries.tokens_by_line(spark, folder).groupBy("doc_id").agg({"tokens": "sum", "line": "count"}).collect()
    assert {r.doc_id for r in counted} <= TEXTS.keys()
    assert {r.doc_id: r["count(line)"] for r in counted if TEXTS[r.doc_id]} == {i: t.count("\n") + 1 for i, t in TEXTS.items() if t}
    ranks = load_tiktoken_bpe(os.path.expandvars(queries.BYTE_RANKS))
    split = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("plain", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    assert {r.doc_id: r["sum(tokens)"] for r in counted if TEXTS[r.doc_id]} == {i: len(encoder.encode_ordinary(t)) for i, t in TEXTS.items() if t}
