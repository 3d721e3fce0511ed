"""Short-term rental market analytics on Spark.

Raw listing, calendar and review snapshots go through cleaning, rule-based
validation with quarantine, enrichment and a star schema; market analyses,
exploratory tables and rank-based tests run on top as Spark jobs.
"""
