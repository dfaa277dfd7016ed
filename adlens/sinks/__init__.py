"""Writers for the typed log, reports, the area cache and the profile store."""

from adlens.sinks.writers import (
    upsert_profiles,
    write_area_cache,
    write_log,
    write_region_json,
    write_region_parquet,
    write_report_jdbc,
    write_report_lines,
    write_short_lines,
)

__all__ = [
    "upsert_profiles", "write_area_cache", "write_log", "write_region_json",
    "write_region_parquet", "write_report_jdbc", "write_report_lines", "write_short_lines",
]
