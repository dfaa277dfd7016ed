"""adlens: Spark-native analytics for mobile ad-serving logs.

The package turns raw comma-separated ad events into typed Parquet, reports
the request/bid/impression/click/spend funnel by region, device, carrier,
channel, media type and app, builds weighted tag profiles per user, resolves
geohash cells to business areas, and counts points of interest in
reverse-geocoder answers.  Every job is a DataFrame plan: Spark plans the
scans, shuffles and joins, and nothing is gathered on the driver.
"""

__version__ = "0.1.0"
