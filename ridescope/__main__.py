"""Command line: clean feeds or write a report.

    python -m ridescope clean  LAYOUT FEED_PATH OUT_DIR --places PATH | --zones PATH
                               [--delivery NAME] [--partitions N]
    python -m ridescope build  TABLES_DIR OUT_DIR
    python -m ridescope import TRIPS_PATH SERVICE OUT_DIR
    python -m ridescope report NAME TABLES_DIR OUT_PATH [--format parquet|csv] [--overwrite] [--single-file]
    python -m ridescope publish STORED_DIR OUT_DIR [--overwrite]

``build`` stores clean tables in OUT_DIR; ``report`` takes such a folder as well as one with raw tables.
"""

from __future__ import annotations

import argparse

from ridescope.plans import analyses, charts, cleaning, exports, jobs
from ridescope.session import get_session


def _report(name: str):
    for module in (analyses, charts, cleaning, exports):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ridescope")
    sub = parser.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("clean")
    c.add_argument("layout")
    c.add_argument("feed_path")
    c.add_argument("out_dir")
    c.add_argument("--places")
    c.add_argument("--zones")
    c.add_argument("--format", default="parquet")
    c.add_argument("--delivery", help="replace only this delivery of the feed")
    c.add_argument("--partitions", type=int, help="spread files that cannot be split over so many tasks")
    i = sub.add_parser("import")
    i.add_argument("trips_path")
    i.add_argument("service")
    i.add_argument("out_dir")
    p = sub.add_parser("publish")
    p.add_argument("stored_dir")
    p.add_argument("out_dir")
    p.add_argument("--overwrite", action="store_true", help="replace existing report tables")
    b = sub.add_parser("build")
    b.add_argument("tables_dir")
    b.add_argument("out_dir")
    b.add_argument("--overwrite", action="store_true", help="replace stored weather")
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("tables_dir")
    r.add_argument("out_path")
    r.add_argument("--format", default="parquet")
    r.add_argument("--overwrite", action="store_true", help="replace an existing output path")
    r.add_argument("--single-file", action="store_true", help="write a small result as one file")
    args = parser.parse_args(argv)
    spark = get_session()
    mode = "overwrite" if getattr(args, "overwrite", False) else "errorifexists"
    if args.cmd == "clean":
        jobs.clean_feed_job(spark, args.layout, args.feed_path, args.out_dir,
                            places_path=args.places, zones_path=args.zones, fmt=args.format,
                            delivery=args.delivery, partitions=args.partitions).show()
    elif args.cmd == "build":
        jobs.store_tables(spark, args.tables_dir, args.out_dir, mode)
    elif args.cmd == "import":
        jobs.import_trips_job(spark, args.trips_path, args.service, args.out_dir)
    elif args.cmd == "publish":
        jobs.publish_reports(spark, args.stored_dir, args.out_dir, mode)
    else:
        jobs.write_report(spark, _report(args.name), args.tables_dir, args.out_path, args.format,
                          mode=mode, single_file=args.single_file)


if __name__ == "__main__":
    main()
