"""starforge: a Spark-native warehouse of international arrivals.

The package turns raw arrival records, their codebook, stored code-list pages,
city temperatures, city demographics and airport lists into a checked star
schema (one fact, ten dimensions), and runs the analyses, profiles, quality
checks and incremental loads that go with it.  Every job is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  -- column expressions (code conversions, dates, text).
* ``sources``    -- readers for the raw tables, codebooks and stored pages.
* ``operators``  -- reusable DataFrame operators (dense keys, lookups,
  latest-version selection, quality checks, profiles, graph linkage).
* ``plans``      -- the warehouse builders and the analyses over them.
* ``streaming``  -- incremental loads over landed files.
* ``jobs``       -- one ``(spark, data_dir)`` entry point per job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
