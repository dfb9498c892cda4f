"""Command line.

    python -m reelhouse jobs
    python -m reelhouse run JOB TABLES_DIR [--output PATH] [--show N]
    python -m reelhouse load TABLES_DIR WAREHOUSE_ROOT --batch-id ID [--seed]

``run`` executes one job over a folder of landed tables and writes its result as
Parquet (or shows the first rows).  ``load`` appends the folder's documents to a
warehouse as one batch; ``--seed`` first creates the warehouse from the stored
``wh_*`` tables.  The session comes from ``spark-submit`` or a local default.
"""

from __future__ import annotations

import argparse
import sys

from reelhouse.jobs import all_jobs
from reelhouse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    load = sub.add_parser("load", help="append a batch to a warehouse folder")
    load.add_argument("tables_dir", help="folder of input tables, or with --raw a landing folder of JSON files")
    load.add_argument("warehouse_root")
    load.add_argument("--batch-id", required=True)
    load.add_argument("--seed", action="store_true")
    load.add_argument("--raw", action="store_true", help="load the documents of a landing folder")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "jobs":
        print("\n".join(jobs))
        return 0
    spark = build_session()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see `python -m reelhouse jobs`")
        result = jobs[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    from reelhouse.plans import star_schema
    from reelhouse.plans.raw_intake import load_raw_zone
    from reelhouse.sources.raw_zone import read_landing_folder
    from reelhouse.sources.tables import movie_docs
    from reelhouse.sources.warehouse import ParquetWarehouse
    if args.seed:
        warehouse = star_schema.seeded_warehouse(spark, args.tables_dir, root=args.warehouse_root)
    else:
        warehouse = ParquetWarehouse(spark, args.warehouse_root)
    if args.raw:
        load_raw_zone(spark, read_landing_folder(spark, args.tables_dir), warehouse, args.batch_id).show(truncate=False)
        return 0
    report = star_schema.run_star_schema(warehouse, movie_docs(spark, args.tables_dir), args.batch_id)
    for table, status, inserted, rejected in report:
        print(f"{table:28s} {status:8s} inserted={inserted:<10d} rejected={rejected}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
