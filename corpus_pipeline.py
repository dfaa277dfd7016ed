"""From raw documents to packed training sequences, in five stages.

Each stage works on everything the one before it kept, and its result is
written as Parquet before the next one starts, so a failed run can go on from
the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.line_dedup import drop_common_lines
from adlens.llm.mixing import mix
from adlens.llm.packing import pack, shards_for, token_pieces
from adlens.llm.quality import quality_rules
from adlens.llm.queries import MIX_TARGETS, TOKENIZER, label_domains
from adlens.llm.simhash import keep_one_of_each
from adlens.plans.workspace import materialize


# Every stage keeps all columns of its documents, whatever their names, and all rows
# that it does not reject.  Null texts count as empty, repeated rows as documents of
# their own, and an empty table stays empty.

def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules; null and very short texts do not."""
    return quality_rules(docs).where("kept").select("row.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share.

    A text may end up empty; null texts become empty ones.
    """
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return drop_common_lines(docs).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``."""
    return keep_one_of_each(docs, shingle=3, max_bits=3)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights ask, some of them repeated or left out.

    Clean documents are never left out.
    """
    labels = label_domains(spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    mixed, _ = mix(docs, labels, MIX_TARGETS, keep="clean")
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece with its sequence and place in it.

    An empty text is a piece of one token, its end; a repeated document is packed once per copy.
    """
    pieces = token_pieces(docs, TOKENIZER).withColumnRenamed("id", "doc_id")
    return pack(pieces, shards_for(docs, shard_bytes=12 << 20), keys=("doc_id", "piece"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
