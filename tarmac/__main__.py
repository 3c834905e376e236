"""Command line: run the ETL, the warehouse build or any query as a Spark job.

    python -m tarmac curate DATA_DIR OUTPUT [--csv]
    python -m tarmac warehouse DATA_DIR CURATED [--database analytics] [--location PATH]
    python -m tarmac query NAME DATA_DIR [--output PATH] [--show N]

(or ``spark-submit tarmac/__main__.py ...`` with the package on the Python path).

DATA_DIR holds the raw tables (flight_records, flight_archive) and carrier_names
as Parquet datasets.  ``query`` writes the result as Parquet when --output is given.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from tarmac.plans import etl, jobs, warehouse
from tarmac.sources import raw as raw_source


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("curate", help="raw layouts -> curated Parquet partitioned by year and month")
    c.add_argument("data_dir")
    c.add_argument("output")
    c.add_argument("--csv", action="store_true", help="DATA_DIR holds raw CSV files with header lines")
    w = sub.add_parser("warehouse", help="star schema, dimensions and KPI tables from curated Parquet")
    w.add_argument("data_dir")
    w.add_argument("curated")
    w.add_argument("--database", default="analytics")
    w.add_argument("--location", default=None)
    q = sub.add_parser("query", help="run one query: " + ", ".join(job_names()))
    q.add_argument("name", choices=job_names())
    q.add_argument("data_dir")
    q.add_argument("--output", default=None)
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    if args.command == "curate":
        curate = etl.curate_csv_files if args.csv else etl.run_curation_job
        report = curate(spark, args.data_dir, args.output)
        print(json.dumps(report.as_dict()))
    elif args.command == "warehouse":
        curated = spark.read.parquet(args.curated)
        names = raw_source.read_carrier_names(spark, args.data_dir)
        warehouse.build_warehouse(spark, curated, names, args.database, args.location).show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.data_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
