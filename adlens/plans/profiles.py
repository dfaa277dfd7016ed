"""The daily user-profile job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import geo, profiles
from adlens.plans.workspace import materialize
from adlens.sinks.writers import upsert_profiles, write_area_cache
from adlens.sources.readers import (
    read_ad_log, read_app_dict, read_area_cache, read_geo_responses, read_stopwords,
)

DEFAULT_DAY = "2026-03-14"


def build_user_profiles(spark: SparkSession, log_path: str, dict_path: str,
                        stopwords_path: str, cache_path: str, responses_path: str,
                        store_path: str, day: str = DEFAULT_DAY,
                        new_cache_path: str | None = None) -> DataFrame:
    """Tag every event of the log, sum the tags per user and store one
    profile per user for ``day`` in the profile store at ``store_path``.

    ``day`` labels the output and filters nothing.  The log is scanned once:
    its tags are summed per user into a staged table, from which both the
    profiles and the day's cells for the cache update are derived.  Only
    ``day``'s rows of the users present are replaced; every other stored row
    is kept, and a rerun gives the same store.  When ``new_cache_path`` is
    given, cells newly resolved from the geocoder answers are added to the
    area cache as a new snapshot there.  Returns the day's profiles
    ``[user_id, day, tags_text]``, read from the staged merge.
    """
    log = read_ad_log(spark, log_path)
    cache = read_area_cache(spark, cache_path)
    answers = read_geo_responses(spark, responses_path)
    answered = materialize(geo.responses_by_cell(answers), "answered_cells")
    entries = materialize(profiles.tag_entries(log), "tag_entries")
    stopwords = read_stopwords(spark, stopwords_path, distinct=False)
    weights = profiles.resolve_tag_entries(
        entries, read_app_dict(spark, dict_path), stopwords,
        geo.cell_areas_from_answers(cache, answered))
    staged = upsert_profiles(spark, profiles.format_profiles(weights, day), store_path, day)
    day_profiles = staged.filter(F.col("is_new")).select("user_id", "day", "tags_text")
    if new_cache_path is not None:
        resolved = geo.resolve_cells(profiles.entry_cells(entries), cache, answered)
        write_area_cache(geo.update_area_cache(cache, resolved), new_cache_path)
    return day_profiles
