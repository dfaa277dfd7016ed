"""Area-cache maintenance and point-of-interest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo, poi, responses
from adlens.plans.workspace import materialize
from adlens.sinks.writers import write_area_cache
from adlens.sources.readers import (
    read_ad_log, read_area_cache, read_geo_responses,
)


def update_area_cache_job(spark: SparkSession, log_path: str, cache_path: str,
                          responses_path: str, new_cache_path: str) -> DataFrame:
    """Resolve the day's uncached cells from the geocoder answers and write
    the grown cache as a new snapshot at ``new_cache_path``.

    The snapshot is written completely before anyone reads it; the old cache
    is left as it was.  Cached cells never change and cells without an answer
    stay absent.  Returns the new cache.
    """
    log = read_ad_log(spark, log_path)
    cache = read_area_cache(spark, cache_path)
    answers = read_geo_responses(spark, responses_path)
    updated = geo.update_area_cache(cache, geo.resolve_missing_cells(log, cache, answers))
    write_area_cache(updated, new_cache_path)
    return read_area_cache(spark, new_cache_path)


def poi_area_counts_job(spark: SparkSession, responses_path: str) -> DataFrame:
    """Points of interest per business area over the answers at
    ``responses_path``, smallest counts first.  Bad documents are skipped."""
    answers = read_geo_responses(spark, responses_path)
    return poi.poi_area_counts(responses.flatten_pois(answers))


def poi_type_counts_job(spark: SparkSession, responses_path: str, sep: str = "|") -> DataFrame:
    """Point-of-interest type labels over the answers at ``responses_path``,
    smallest counts first.  Bad documents are skipped."""
    answers = read_geo_responses(spark, responses_path)
    return poi.poi_type_counts(responses.flatten_pois(answers), sep)


def running_poi_counts_job(spark: SparkSession, responses_path: str, by: str = "area",
                           sep: str = "|") -> DataFrame:
    """Running point totals in ``doc_id`` order, per business area (``by="area"``)
    or per type label (``by="type"``).

    The running totals take two passes over the per-document counts (block
    totals, then offsets), so the answers are parsed and flattened once into
    a staged table that both passes read.
    """
    answers = read_geo_responses(spark, responses_path)
    pois = materialize(responses.flatten_pois(answers), "pois")
    if by == "area":
        return poi.running_poi_area_counts(pois)
    if by == "type":
        return poi.running_poi_type_counts(pois, sep)
    raise ValueError(f"unknown grouping {by!r}; use 'area' or 'type'")
