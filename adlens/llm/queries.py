"""Every operator of this package applied to whole tables.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
table per input: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.attribution import section_tokens
from adlens.llm.class_lm import score_texts
from adlens.llm.decontamination import find_contamination
from adlens.llm.line_dedup import drop_common_lines
from adlens.llm.mixing import mix
from adlens.llm.packing import pack, shards_for, token_pieces
from adlens.llm.quality import quality_rules
from adlens.llm.repeats import drop_repeats
from adlens.llm.simhash import near_duplicates
from adlens.llm.top_k import top_k
from adlens.llm.url_filter import UrlRule, filter_urls
from adlens.llm.vector_clusters import cluster_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < float("inf"))


TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
BYTE_RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)

#: Wanted share of tokens by kind of document.
MIX_TARGETS = {"clean": 0.95, "low": 0.02, "toxic": 0.03}


def label_domains(labels: DataFrame) -> DataFrame:
    """``[doc_id, domain]``: toxic, low (quality) or clean; unlabelled rows have none."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low")
              .when(F.col("quality") == 1, "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and number of copies of every document."""
    mixed, model = mix(_table(spark, data_dir, "documents").select("doc_id", "text"),
                       label_domains(_table(spark, data_dir, "labels")), MIX_TARGETS, keep="clean", columns=["doc_id"])
    return mixed.select(F.col("row.doc_id").alias("doc_id"), F.col("m.tokens").cast("long").alias("tokens"),
                        *[F.col("m.p")[i].alias(f"p_{d}") for i, d in enumerate(model.domains)], "rate", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, TOKENIZER).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, shards_for(docs), keys=("doc_id", "piece"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules(_table(spark, data_dir, "documents"), columns=["doc_id"])
    return judged.select(F.col("row.doc_id").alias("doc_id"), *[c for c in judged.columns if c != "row"])


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    cleaned = drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
                          F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"), shingle=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by
    inner product of components rounded down to 64ths."""
    whole = _table(spark, data_dir, "embeddings").where(F.forall("embedding", _finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    found = top_k(whole.where(F.col("vec_id") % 20 == 0), whole, k=20)
    return found.withColumnRenamed("id", "vec_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and, without one, by its host's links."""
    judged = filter_urls(_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select(F.col("row.page_id").alias("page_id"), "host", "path", "rule",
                         F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), "trust", "distrust")


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, each text encoded as a whole."""
    counted = section_tokens(_table(spark, data_dir, "documents"), BYTE_RANKS, rule="first")
    return counted.select(F.col("id").alias("doc_id"), F.col("section").alias("line"), "start", "end",
                          F.col("tokens").cast("long").alias("tokens"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    cleaned = drop_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(_table(spark, data_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with benchmark items, in runs of ten words or more."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all 64-dimensional vectors, with components rounded down to 256ths."""
    whole = _table(spark, data_dir, "embeddings").where((F.size("embedding") == 64) & F.forall("embedding", _finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    assigned, centroids = cluster_vectors(whole, k=40, rounds=5, start_order=order, dimensions=64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    per_cluster = F.broadcast(spread.crossJoin(total))  # one row per centroid and one in all: never more than k
    return assigned.join(per_cluster, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.split(F.lit(" ".join(digests)), " "), F.col("cluster")).alias("centroid_sha256"))
