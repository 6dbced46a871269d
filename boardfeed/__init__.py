"""boardfeed: a PySpark library that turns timestamped captures of a live score
board into a clean change feed, links changed games to external forecasts by
longest-common-subsequence similarity, validates and scores the links, splits
them into report sections and applies retention.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; Python runs only inside Arrow batches (page parsing, string
similarity, per-game streaming state).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
