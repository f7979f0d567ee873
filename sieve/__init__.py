"""sieve: a Spark-native intake and quality-check engine for institutional
data submissions (buildings, rooms, courses, person records)."""

__version__ = "0.1.0"
