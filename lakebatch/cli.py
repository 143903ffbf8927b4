"""Command-line entry point (``spark-submit -m``-style: ``python -m lakebatch <command> ...``).

Commands:

* ``ingest``   load landed days into the raw zone (``--gated`` checks completeness first,
  ``--reload`` replaces the days instead of appending).
* ``scheduled-load`` load every complete day that is not loaded yet; fails after loading the others
  when a day is not complete.
* ``readiness`` print whether days are complete, from a listing table or the landing folder.
* ``reconcile`` compare landed lines with raw-zone rows per day.
* ``revenue``  write the daily product revenue report under a storage root.

Settings may also come from the environment: ENVIRON (DEV or PROD), SRC_DIR, SRC_FILE_FORMAT,
TGT_DIR, TGT_FILE_FORMAT, SRC_FILE_PATTERN (a day or month prefix) and DAY_COLUMN.
"""

from __future__ import annotations

import argparse
import os
import sys

from lakebatch.plans import ingest as ing
from lakebatch.plans import revenue_report, schedule
from lakebatch.session import get_spark_session
from lakebatch.sources import landing


def _env(name: str, default: str | None = None) -> str | None:
    value = os.environ.get(name, default)
    return value if value else default


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakebatch")
    p.add_argument("--env", default=_env("ENVIRON", "PROD"), help="DEV (local) or PROD (submitted master)")
    sub = p.add_subparsers(dest="command", required=True)

    i = sub.add_parser("ingest", help="load landed days into the raw zone")
    i.add_argument("--src", default=_env("SRC_DIR"))
    i.add_argument("--tgt", default=_env("TGT_DIR"))
    i.add_argument("--src-format", default=_env("SRC_FILE_FORMAT", "json"))
    i.add_argument("--tgt-format", default=_env("TGT_FILE_FORMAT", "parquet"))
    i.add_argument("--days", nargs="*", default=[d for d in [_env("SRC_FILE_PATTERN")] if d])
    i.add_argument("--gated", action="store_true", help="load only days with exactly 24 landing objects")
    i.add_argument("--reload", action="store_true", help="replace the days' partitions instead of appending")
    i.add_argument("--date-index", help="folder of the table that tells reloads which landed files hold which dates")
    i.add_argument("--day-column", default=_env("DAY_COLUMN", "dayofmonth"), help="name of the day-of-month partition column")

    s = sub.add_parser("scheduled-load", help="load every complete day that is not loaded yet")
    s.add_argument("--src", default=_env("SRC_DIR"))
    s.add_argument("--tgt", default=_env("TGT_DIR"))
    s.add_argument("--quarantine", required=True, help="folder for lines that are not JSON objects")
    s.add_argument("--log", required=True, help="folder of the load log table")
    s.add_argument("--listing", help="Parquet listing with object_key (default: list --src)")
    s.add_argument("--day-column", default=_env("DAY_COLUMN", "dayofmonth"), help="name of the day-of-month partition column")

    r = sub.add_parser("readiness", help="report whether days are complete")
    r.add_argument("--src", default=_env("SRC_DIR"))
    r.add_argument("--listing", help="Parquet listing with object_key and size_bytes (default: list --src)")
    r.add_argument("--days", nargs="+", required=True)

    c = sub.add_parser("reconcile", help="compare landed lines and raw-zone rows per day")
    c.add_argument("--src", default=_env("SRC_DIR"))
    c.add_argument("--tgt", default=_env("TGT_DIR"))

    v = sub.add_parser("revenue", help="write the daily product revenue report")
    v.add_argument("--root", required=True, help="storage root holding retail_db_json/")
    return p


def _listing(spark, args):
    if getattr(args, "listing", None):
        return spark.read.parquet(args.listing)
    files = landing.file_listing(spark, args.src)
    return files.select(files.file_name.alias("object_key"), files.bytes.alias("size_bytes"))


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = get_spark_session(args.env, f"lakebatch-{args.command}")
    if args.command == "ingest":
        if not args.days:
            raise SystemExit("no day given (--days or SRC_FILE_PATTERN)")
        cfg = ing.IngestConfig(src_dir=args.src, tgt_dir=args.tgt, src_format=args.src_format,
                               tgt_format=args.tgt_format, day_column=args.day_column, date_index=args.date_index)
        if args.gated:
            listing = _listing(spark, args)
            failed = False
            for day in args.days:
                try:
                    print(ing.ingest_gated(spark, cfg, day, listing))
                except ing.DayNotReady as not_ready:
                    print(not_ready.report)
                    print(f"not loaded: {not_ready}", file=sys.stderr)
                    failed = True
            if failed:
                return 1
        elif args.reload:
            print({"rows_written": ing.reload_days(spark, cfg, args.days)})
        else:
            print({"rows_written": ing.ingest(spark, cfg, args.days)})
    elif args.command == "scheduled-load":
        cfg = ing.IngestConfig(src_dir=args.src, tgt_dir=args.tgt, day_column=args.day_column)
        listing, not_ready = _listing(spark, args), None
        try:
            schedule.scheduled_load(spark, cfg, args.quarantine, args.log, listing)
        except schedule.DaysNotReady as error:
            not_ready = error
        schedule.load_report(spark, cfg, args.quarantine, args.log, listing).orderBy("day").show(1000, truncate=False)
        if not_ready:
            print(not_ready, file=sys.stderr)
            return 1
    elif args.command == "readiness":
        ing.readiness(_listing(spark, args), args.days).show(len(args.days), truncate=False)
    elif args.command == "reconcile":
        lines = landing.read_landing(spark, args.src, f"created_at string, {landing.CORRUPT_COLUMN} string")
        ing.reconcile(lines, spark.read.parquet(args.tgt)).orderBy("day").show(1000, truncate=False)
    elif args.command == "revenue":
        revenue_report.daily_product_revenue_for_root(spark, args.root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
