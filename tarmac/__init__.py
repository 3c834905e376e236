"""tarmac: airline on-time analytics on Spark.

Raw flight files are read by column name, cast, cleaned, deduplicated and
enriched into a curated fact stored as Parquet partitioned by year and month.
From that fact the library builds a star schema (one fact, three dimensions),
four KPI tables and the datasets behind the executive, delay-cause and
operations dashboards, plus data-quality checks on the raw feed.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so Catalyst can prune, push down
and fuse the whole plan.  I/O lives at the edges in ``tarmac.sources`` and
``tarmac.plans``.
"""

__version__ = "0.1.0"
