"""What a scan opened and read, taken from Spark's event log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.plans import scan_cost


def test_scans_are_measured_from_the_event_log(spark, scratch_dir):
    rows = spark.range(200_000).select((F.col("id") % 2).alias("part"), "id", F.uuid().alias("name"))
    rows.coalesce(1).write.partitionBy("part").parquet(scratch_dir + "/t")
    files = [os.path.join(d, f) for d, _, names in os.walk(scratch_dir + "/t/part=1") for f in names if f.endswith(".parquet")]
    found = []
    for column in ("id", "name"):
        with scan_cost.logged_events(spark) as log:
            spark.read.parquet(scratch_dir + "/t").where("part = 1").agg(F.max(column)).collect()
        found.append(scan_cost.scan_metrics(spark, log).first())
    narrow, wide = found
    assert narrow.files == wide.files == len(files)
    assert narrow.file_bytes == wide.file_bytes == sum(map(os.path.getsize, files))
    assert 0 < narrow.read_bytes < wide.read_bytes / 2 and wide.read_bytes <= wide.file_bytes * 1.1
