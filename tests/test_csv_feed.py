"""CSV files with different column orders are read by their own headers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.plans import etl
from tarmac.sources.csv_feed import file_layouts, read_csv_feed, scan_files
from tarmac.sources.raw import MissingColumnsError

COLUMNS = ("origin", "dest", "arrdelay")


def test_files_are_matched_by_their_own_headers(spark, scratch_dir):
    folder = Path(scratch_dir, "year=2023")
    folder.mkdir()
    Path(folder, "a.csv").write_text('Origin, DEST ,ArrDelay\nJFK,"L""A,\\X\nZürich", 5 \n,"",1\n', "utf-8")
    Path(scratch_dir, "b.csv").write_text("dest,origin\nSFO,ORD\n")
    rows = [tuple(r) for r in read_csv_feed(spark, scratch_dir, COLUMNS).collect()]
    assert sorted(rows, key=str) == sorted(
        [("JFK", 'L"A,\\X\nZürich', " 5 "), (None, "", "1"), ("ORD", "SFO", None)], key=str
    )
    with pytest.raises(MissingColumnsError, match="diverted"):
        read_csv_feed(spark, scratch_dir, (*COLUMNS, "diverted"))


def test_curating_csv_files_equals_curating_the_tables(spark, small, scratch_dir):
    for table in ("flight_records", "flight_archive"):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        rows.write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(f"{scratch_dir}/feed/{table}")
    etl.curate_csv_files(spark, f"{scratch_dir}/feed", f"{scratch_dir}/fact")
    got, want = etl.lake.read_curated(spark, f"{scratch_dir}/fact"), etl.curated_fact(spark, small)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_only_files_with_line_breaks_in_values_are_read_by_one_task(spark, scratch_dir):
    body = "".join(f'O{i},"D ""{i}"", x",{i}\n' for i in range(3000))
    Path(scratch_dir, "plain.csv").write_text("origin,dest,arrdelay\n\n" + body)
    Path(scratch_dir, "broken.csv").write_text("origin,dest,arrdelay\n" + body + '"last\none",,\n')
    want = [(f"O{i}", f'D "{i}", x', str(i)) for i in range(3000)]
    setting, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(setting, "10000")
    try:
        found = {layout.multiline: layout.files for layout in file_layouts(spark, scratch_dir)}
        assert {k: [Path(f).name for f in v] for k, v in found.items()} == {False: ["plain.csv"], True: ["broken.csv"]}
        feed = read_csv_feed(spark, scratch_dir, COLUMNS).withColumn("task", F.spark_partition_id())
        rows = feed.withColumn("file", F.element_at(F.split(F.input_file_name(), "/"), -1)).collect()
    finally:
        spark.conf.set(setting, before)
    held = {name: [r for r in rows if r.file == name] for name in ("plain.csv", "broken.csv")}
    assert sorted(tuple(r)[:3] for r in held["plain.csv"]) == sorted(want)
    assert sorted((tuple(r)[:3] for r in held["broken.csv"]), key=str) == sorted([*want, ("last\none", None, None)], key=str)
    assert len({r.task for r in held["plain.csv"]}) > 5 and len({r.task for r in held["broken.csv"]}) == 1


def test_finding_the_headers_sorts_no_lines_and_counts_them(spark, scratch_dir):
    Path(scratch_dir, "a.csv").write_text("origin,dest\n" + "A,B\n" * 5)
    Path(scratch_dir, "b.csv").write_text("origin,dest\nC,D\n")
    plan = scan_files(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "Sort" not in plan
    assert [layout.lines for layout in file_layouts(spark, scratch_dir)] == [8]
