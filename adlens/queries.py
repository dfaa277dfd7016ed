"""Every job of the package as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet table per input, named
``<table>.parquet``: ``ad_log`` (the typed log), ``raw_ad_lines`` (raw log
lines), ``app_dict_lines`` (dictionary file lines), ``stopword_lines``,
``area_cache``, ``geo_responses`` and ``profile_history``.  Jobs that store
results write them to a fresh folder under the session's shared checkpoint
folder and return the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps, bidding, credit, geo, ingest, nearest, poi, profiles, responses, tags, users
from adlens.plans import geo as geo_jobs
from adlens.plans import ingest as ingest_jobs
from adlens.plans import reports
from adlens.plans.history import seed_profile_store
from adlens.plans.profiles import DEFAULT_DAY
from adlens.plans.profiles import build_user_profiles as build_profiles_job
from adlens.plans.workspace import fresh_dir, materialize
from adlens.sinks.writers import upsert_profiles as upsert_job
from adlens.sinks.writers import write_short_lines
from adlens.sources.readers import (
    read_ad_log, read_app_dict, read_area_cache, read_geo_responses, read_lines,
    read_profile_history, read_profile_store, read_stopwords,
)


def table(data_dir: str, name: str) -> str:
    """The location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_log(spark, table(data_dir, "ad_log"))


def _dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_app_dict(spark, table(data_dir, "app_dict_lines"))


def _stopwords(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """The stop list; lookups need no de-duplication, the stop-list query does."""
    return read_stopwords(spark, table(data_dir, "stopword_lines"), distinct=distinct)


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_area_cache(spark, table(data_dir, "area_cache"))


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_geo_responses(spark, table(data_dir, "geo_responses"))


def _cell_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.cell_areas(_cache(spark, data_dir), _answers(spark, data_dir))


# Funnel reports -------------------------------------------------------------

def funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per (province, city); NULL where no event contributes."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "region")


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per carrier name."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "carrier")


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per network type name."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "network")


def funnel_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per device type code."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "device_type")


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per operating-system code."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "os")


def funnel_by_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per media type code."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "media_type")


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard funnel per ad platform id."""
    return reports.funnel_report_job(spark, table(data_dir, "ad_log"), "channel")


def daily_funnel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven standard reports as ``[dimension, key1, key2, *measures]``, from one scan."""
    return reports.daily_reports_job(spark, table(data_dir, "ad_log"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (province, city), also stored as JSON in province/city folders."""
    return reports.region_counts_job(spark, table(data_dir, "ad_log"),
                                     fresh_dir(spark, "region_counts"))


def export_region_funnel_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region funnel, also stored as Parquet partitioned by province, then city."""
    return reports.export_region_funnel_parquet(spark, table(data_dir, "ad_log"),
                                                fresh_dir(spark, "region_funnel"))


def funnel_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule app funnel with dictionary fallback, also stored as text lines."""
    return reports.app_report_job(spark, table(data_dir, "app_dict_lines"),
                                  table(data_dir, "ad_log"), fresh_dir(spark, "app_report"))


def funnel_by_app_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-rule app funnel, reconciling with the region and device reports."""
    return reports.app_report_job(spark, table(data_dir, "app_dict_lines"),
                                  table(data_dir, "ad_log"), rules="standard")


def funnel_by_app_raw_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule app funnel grouped by the app name exactly as logged."""
    return apps.funnel_by_app_raw_names(_log(spark, data_dir))


def app_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive-rule app funnel rendered as ``name:v1,...,v9`` lines and stored as text."""
    return reports.app_report_lines_job(spark, table(data_dir, "app_dict_lines"),
                                        table(data_dir, "ad_log"),
                                        fresh_dir(spark, "app_report_lines"))


def approx_users_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per (province, city) from HLL sketches."""
    return apps.approx_users_by_region(_log(spark, data_dir))


def approx_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per resolved app name from HLL sketches."""
    return apps.approx_users_by_app(_log(spark, data_dir), _dict(spark, data_dir))


# Ingest ---------------------------------------------------------------------

def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines typed into the 85-column log and stored; short lines are quarantined."""
    return ingest_jobs.ingest_log(spark, table(data_dir, "raw_ad_lines"),
                                  fresh_dir(spark, "ad_log"), fresh_dir(spark, "short_lines"))


def short_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with fewer than 85 fields and their field count, stored apart."""
    out = fresh_dir(spark, "short_lines")
    lines = read_lines(spark, table(data_dir, "raw_ad_lines"))
    write_short_lines(ingest.short_log_lines(lines), out)
    return spark.read.schema("line string, n_fields int").parquet(out)


def ingest_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column, how many kept raw lines hold a field that is not a valid number."""
    lines = read_lines(spark, table(data_dir, "raw_ad_lines"))
    return ingest.ingest_parse_failures(lines)


def daily_region_report_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines, then report the region funnel from the stored log."""
    return ingest_jobs.daily_region_report_from_raw(
        spark, table(data_dir, "raw_ad_lines"), fresh_dir(spark, "ad_log"),
        fresh_dir(spark, "short_lines"))


def read_app_dict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary: one name (the greatest) per app id."""
    return _dict(spark, data_dir)


def read_stopwords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list, one row per distinct line."""
    return _stopwords(spark, data_dir, distinct=True)


# Users and tags ----------------------------------------------------------------

def event_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user id chosen for every event."""
    return users.event_user_ids(_log(spark, data_dir))


def slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot type (``LC``) and slot name (``LN``) tags of every event."""
    return tags.family_tags(_log(spark, data_dir), "slot")


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """App name (``APP``) tag of every event, with dictionary fallback."""
    return tags.family_tags(_log(spark, data_dir), "app",
                            app_dict=_dict(spark, data_dir))


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating system, network and carrier code tags of every event."""
    return tags.family_tags(_log(spark, data_dir), "device")


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad platform (``CN``) tag of every event."""
    return tags.family_tags(_log(spark, data_dir), "channel")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword (``K``) tags: 3 to 8 code points, stop words removed."""
    return tags.family_tags(_log(spark, data_dir), "keyword",
                            stopwords=_stopwords(spark, data_dir))


def location_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province (``ZP``) and city (``ZC``) tags of every event."""
    return tags.family_tags(_log(spark, data_dir), "location")


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags of in-box events from the cache, else from geocoder answers."""
    return tags.family_tags(_log(spark, data_dir), "area",
                            areas_by_cell=_cell_areas(spark, data_dir))


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every event with its rule family."""
    return tags.event_tags(_log(spark, data_dir), _dict(spark, data_dir),
                           _stopwords(spark, data_dir), _cell_areas(spark, data_dir))


def apply_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule runner with the rules that need no side table."""
    rules = {"slot": tags.slot_rule(), "device": tags.device_rule(),
             "channel": tags.channel_rule(), "location": tags.location_rule()}
    return tags.apply_tag_rules(_log(spark, data_dir), rules)


def user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights summed per (user, tag) over the whole log."""
    return profiles.user_tag_weights(_log(spark, data_dir), _dict(spark, data_dir),
                                     _stopwords(spark, data_dir), _cell_areas(spark, data_dir))


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and total weight per tag."""
    return profiles.tag_audience_sizes(user_tag_weights(spark, data_dir))


# Profiles -----------------------------------------------------------------------

def _seeded_store(spark: SparkSession, data_dir: str) -> str:
    store = fresh_dir(spark, "profile_store")
    history = read_profile_history(spark, table(data_dir, "profile_history"))
    seed_profile_store(spark, history, store)
    return store


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily profile job on a store seeded from the history; the day's profiles."""
    store = _seeded_store(spark, data_dir)
    return build_profiles_job(
        spark, table(data_dir, "ad_log"), table(data_dir, "app_dict_lines"),
        table(data_dir, "stopword_lines"), table(data_dir, "area_cache"),
        table(data_dir, "geo_responses"), store, DEFAULT_DAY,
        new_cache_path=fresh_dir(spark, "area_cache"))


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile store after merging the day's new profiles into the stored history."""
    store = _seeded_store(spark, data_dir)
    weights = user_tag_weights(spark, data_dir)
    new_rows = profiles.format_profiles(weights, DEFAULT_DAY)
    upsert_job(spark, new_rows, store, DEFAULT_DAY)
    return read_profile_store(spark, store)


def channel_click_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit for clicks, shared among the channels whose impressions came before them."""
    return credit.channel_click_credit(_log(spark, data_dir))


def win_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance to win an auction at each bid price, per channel."""
    return bidding.win_rate_curve(_log(spark, data_dir))


def predict_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clicks per impression for every app, channel, slot, system, network and province."""
    return bidding.predict_click_rates(_log(spark, data_dir))


def parse_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile text read back as one row per (user, day, tag)."""
    return profiles.parse_profiles(read_profile_history(spark, table(data_dir, "profile_history")))


def profile_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profiles as one row per user and one column per stored day."""
    history = read_profile_history(spark, table(data_dir, "profile_history"))
    return profiles.profiles_wide(history, profiles.stored_days(history))


# Geo and points of interest ----------------------------------------------------

def read_area_cache_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area cache: non-blank area names per cached cell."""
    return _cache(spark, data_dir)


def valid_geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder answers that are JSON objects with a non-zero status and a regeocode object."""
    return responses.valid_geo_responses(_answers(spark, data_dir))


def response_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered business-area names of every geocoder answer."""
    return responses.response_business_areas(_answers(spark, data_dir))


def event_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box events with their coordinates and precision-6 geohash."""
    return geo.event_geo_cells(_log(spark, data_dir))


def events_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box events with their cell's cached areas (NULL when not cached)."""
    return geo.events_with_areas(_log(spark, data_dir), _cache(spark, data_dir))


def nearest_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box events with the areas of the nearest point the geocoder named some for."""
    return nearest.nearest_business_areas(_log(spark, data_dir), _answers(spark, data_dir))


def resolve_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncached event cells with the areas of their lowest-``doc_id`` answer, else NULL."""
    return geo.resolve_missing_cells(_log(spark, data_dir), _cache(spark, data_dir),
                                     _answers(spark, data_dir))


def update_area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache grown by newly resolved cells, stored as a new snapshot."""
    return geo_jobs.update_area_cache_job(
        spark, table(data_dir, "ad_log"), table(data_dir, "area_cache"),
        table(data_dir, "geo_responses"), fresh_dir(spark, "area_cache"))


def cell_cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the cache and the answers cover the day's in-box events and cells."""
    return geo.cell_cache_coverage(_log(spark, data_dir), _cache(spark, data_dir),
                                   _answers(spark, data_dir))


def flatten_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point-of-interest object of every usable answer."""
    return responses.flatten_pois(_answers(spark, data_dir))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of interest per business area, smallest counts first."""
    return geo_jobs.poi_area_counts_job(spark, table(data_dir, "geo_responses"))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-interest type labels, smallest counts first."""
    return geo_jobs.poi_type_counts_job(spark, table(data_dir, "geo_responses"))


def running_poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running point totals per business area in ``doc_id`` order."""
    return geo_jobs.running_poi_counts_job(spark, table(data_dir, "geo_responses"), "area")


def running_poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running type-label totals in ``doc_id`` order."""
    return geo_jobs.running_poi_counts_job(spark, table(data_dir, "geo_responses"), "type")


# Streaming -------------------------------------------------------------------

def _run_stream(start, spark: SparkSession, data_dir: str, name: str, **kwargs) -> str:
    out = fresh_dir(spark, f"{name}-result")
    # A pattern, not a path: a stream then takes one file as well as a folder of part files.
    query = start(spark, f"{data_dir.rstrip('/')}/ad_log.parque[t]", out,
                  fresh_dir(spark, f"{name}-progress"), available_now=True, **kwargs)
    query.awaitTermination()
    return out
