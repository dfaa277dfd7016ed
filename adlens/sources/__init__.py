"""Readers for the log and its side inputs."""

from adlens.sources.readers import (
    read_ad_log,
    read_app_dict,
    read_area_cache,
    read_geo_responses,
    read_lines,
    read_profile_history,
    read_profile_store,
    read_raw_log,
    read_stopwords,
    register_ad_log,
)

__all__ = [
    "read_ad_log", "read_app_dict", "read_area_cache", "read_geo_responses",
    "read_lines", "read_profile_history", "read_profile_store", "read_raw_log", "read_stopwords",
    "register_ad_log",
]
