"""casegrid: Spark jobs for epidemic time series that arrive as wide tables.

The package turns wide location-by-day tables (one column per day) into a long
"trusted" table, derives country-level smoothed series and weekly growth ratios,
checks data quality against the sources, and merges late revisions, batch or
streaming. Every operator is a DataFrame-to-DataFrame function built from Spark
built-ins; only storage helpers in :mod:`casegrid.sources` touch files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
