"""ebbtide: repository-activity analytics on Spark.

Turns archived and live public-repository events into filtered event tables,
weekly per-repository activity features, a deduplicated live event table,
dashboard reports, and an abandonment-risk model built on those features.
Every job is a composition of DataFrame -> DataFrame functions.
"""

__version__ = "0.1.0"
