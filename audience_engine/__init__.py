"""Ad-log analytics and audience profiles on Spark.

The package turns a mobile-advertising log into regional reports, a geohash
keyed business-area dictionary, per-record tags and per-person audience
profiles.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.

Subpackages:

* ``functions``  column expressions (geohash, blank test, ids, tags, JSON areas)
* ``sources``    table access: schema checks, keyed tables, dated reports
* ``operators``  reports, geo enrichment, tagging, identity graph, profiles,
                 history, quality reports and sketches
* ``plans``      runnable jobs over a folder of Parquet tables
* ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

from audience_engine.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
