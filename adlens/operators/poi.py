"""Point-of-interest counts over reverse-geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, split_literal

TYPE_SEPARATOR = "|"
TYPE_PREFIX = "type_"
EMPTY_AREA = "[]"

# Documents per block of the running totals: each (key, block) is one window
# partition, so a key present in most documents is still split across tasks.
RUNNING_BLOCK_SIZE = 1 << 16


def poi_areas(pois: DataFrame) -> DataFrame:
    """``[doc_id, businessarea]``: points with a real area name (not NULL,
    blank or ``[]``)."""
    area = F.col("businessarea")
    return (pois.filter(area.isNotNull() & not_blank(area) & (area != EMPTY_AREA))
            .select("doc_id", "businessarea"))


def poi_type_labels(pois: DataFrame, sep: str = TYPE_SEPARATOR) -> DataFrame:
    """``[doc_id, type_tag]``: ``type_`` + each non-empty piece of ``type``
    split at the literal ``sep``; repeats are kept."""
    pieces = (pois.filter(F.col("type").isNotNull())
              .select("doc_id", F.explode(split_literal("type", sep)).alias("__piece")))
    return (pieces.filter(F.col("__piece") != "")
            .select("doc_id", F.concat(F.lit(TYPE_PREFIX), F.col("__piece")).alias("type_tag")))


def sort_counts(counts: DataFrame, key: str) -> DataFrame:
    """Smallest counts first; ties ordered by key so the output is stable."""
    return counts.orderBy(F.col("ct").asc(), F.col(key).asc())


def poi_area_counts(pois: DataFrame) -> DataFrame:
    """``[businessarea, ct]``: points per business area, smallest counts first."""
    counts = poi_areas(pois).groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))
    return sort_counts(counts, "businessarea")


def poi_type_counts(pois: DataFrame, sep: str = TYPE_SEPARATOR) -> DataFrame:
    """``[type_tag, ct]``: type labels over all points, smallest counts first."""
    counts = poi_type_labels(pois, sep).groupBy("type_tag").agg(F.count(F.lit(1)).alias("ct"))
    return sort_counts(counts, "type_tag")


def running_counts(items: DataFrame, key: str, order_col: str = "doc_id",
                   block_size: int = RUNNING_BLOCK_SIZE) -> DataFrame:
    """``[order_col, key, running_ct]``: per key, the number of items up to and
    including each ``order_col`` value, one row where the total changes.

    A parallel prefix sum: items are counted per (key, order value), those
    counts are summed per (key, block of order values), the block totals give
    each block its starting offset, and a running sum inside each (key,
    block) adds the rest.  No window partition holds more than one block of a
    key, so a key that appears everywhere does not land in a single task.
    """
    per_value = (items.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("__n"))
                 .withColumn("__block", F.floor(F.col(order_col) / F.lit(block_size))))
    block_totals = per_value.groupBy(key, "__block").agg(F.sum("__n").alias("__block_n"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        key, "__block", F.coalesce(F.sum("__block_n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(key, "__block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_value.join(offsets, [key, "__block"])
            .select(F.col(order_col), F.col(key),
                    (F.sum("__n").over(within) + F.col("__offset")).cast("long").alias("running_ct")))


def running_poi_area_counts(pois: DataFrame, block_size: int = RUNNING_BLOCK_SIZE) -> DataFrame:
    """``[doc_id, businessarea, running_ct]`` as documents are taken in ``doc_id`` order."""
    return running_counts(poi_areas(pois), "businessarea", "doc_id", block_size)


def running_poi_type_counts(pois: DataFrame, sep: str = TYPE_SEPARATOR,
                            block_size: int = RUNNING_BLOCK_SIZE) -> DataFrame:
    """``[doc_id, type_tag, running_ct]`` as documents are taken in ``doc_id`` order."""
    return running_counts(poi_type_labels(pois, sep), "type_tag", "doc_id", block_size)
