"""offerlens: job-offer analytics on Spark.

Collected job offers arrive as nested records (or as landed search-response pages). The
library deduplicates them, derives salary ranges, skills, remote-work flags, locations and
ISO calendar weeks from their free text with built-in Spark expressions, models them as an
offer table and an offer-by-skill table, and computes labour-market indicators from those.

Every public function takes and returns DataFrames (or Columns); only ``sources`` and the
stage jobs in ``plans`` touch storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
