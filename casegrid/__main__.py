"""Command line: run the daily load, or one job, with the session spark-submit provides.

    spark-submit casegrid/__main__.py daily --source /data/raw --lake /data/lake [--threshold 250] [--format csv] [--audit Brazil:quantidade_mortes]
    spark-submit casegrid/__main__.py job country_daily_totals --source /data/export --out /data/reports/daily
    python -m casegrid daily ...   (local session)
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from casegrid.operators.series import COUNTS
from casegrid.plans import analysis, checks, epidemics, lake, published, revisions, updates


def _is_job(fn) -> bool:
    """A job takes (spark, data_dir, ...) and is defined in its plan module."""
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "data_dir"]


def _jobs() -> dict:
    modules = (lake, published, analysis, epidemics, checks, revisions, updates)
    return {
        name: fn
        for m in modules
        for name, fn in vars(m).items()
        if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == m.__name__ and _is_job(fn)
    }


def _audit_pair(text: str) -> tuple[str, str]:
    country, _, measure = text.rpartition(":")
    if measure not in COUNTS:
        raise argparse.ArgumentTypeError(f"{text!r} does not end in one of {', '.join(COUNTS)}")
    return country, measure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casegrid")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="gate, then build and audit trusted, refined and research_r0")
    daily.add_argument("--source", required=True, help="folder holding confirmed, deaths and recovered")
    daily.add_argument("--lake", required=True, help="folder the lake tables are written to")
    daily.add_argument("--threshold", type=int, default=lake.DEFAULT_GATE_THRESHOLD)
    daily.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    daily.add_argument(
        "--audit", action="append", type=_audit_pair, metavar="COUNTRY:COLUMN", help="monthly totals to audit; may be repeated"
    )
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--source", required=True, help="folder holding the job's input tables")
    job.add_argument("--out", required=True, help="folder the result is written to")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"casegrid-{args.command}").getOrCreate()
    if args.command == "daily":
        written = lake.run_daily(spark, args.source, args.lake, args.threshold, args.audit or lake.DEFAULT_AUDIT_PAIRS, args.format)
        for row in written.collect():
            logging.info("wrote %s: %d rows", row["table_name"], row["row_count"])
        return
    jobs = _jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}")
    jobs[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
