"""Run a job over a tables folder and save its result, or run the lasting feed.

    python -m stationflow JOB TABLES_DIR OUTPUT [--as-of 2025-04-01T00:00:00] [--format json|parquet]
    python -m stationflow --list

    python -m stationflow land LANDING (--brokers HOST:PORT | --topic-folder DIR) [--follow SECONDS]
    python -m stationflow refresh LANDING RESULTS [--as-of 2025-04-01T00:00:00]
    python -m stationflow report RESULTS DATASET OUTPUT

``land`` puts what is new in the topic into LANDING/raw and ends, or stays and looks again
every so many seconds. ``refresh`` replaces the result tables by those of the last 24 hours. ``report``
saves one of the dashboard's datasets from the stored tables.

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, checkpoint folder, memory) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import UTC, datetime

from stationflow import jobs
from stationflow.plans import refresh, report
from stationflow.sources.results import save_result
from stationflow.sources.topic import Topic, stream_topic
from stationflow.streaming.landing import landed_text, start_landing
from stationflow.streaming.sinks import run_available


def available() -> dict[str, object]:
    """Every job: public functions of ``stationflow.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def session(name: str):
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName(f"stationflow-{name}").getOrCreate()


def land(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationflow land")
    parser.add_argument("landing")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers")
    source.add_argument("--topic-folder")
    parser.add_argument("--follow", type=int, metavar="SECONDS")
    args = parser.parse_args(argv)
    spark, root = session("land"), args.landing
    messages = stream_topic(spark, Topic(bootstrap_servers=args.brokers, path=args.topic_folder))
    query = start_landing(spark, messages, f"{root}/raw", f"{root}/quarantine", f"{root}/checkpoint", available_now=not args.follow,
                          processing_time=f"{args.follow} seconds", progress_root=f"{root}/progress")
    run_available(query)
    return 0


def refresh_results(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationflow refresh")
    parser.add_argument("landing")
    parser.add_argument("results")
    parser.add_argument("--as-of", default=None, help="an instant; now by default")
    args = parser.parse_args(argv)
    spark = session("refresh")
    done = refresh.run_refresh(spark, landed_text(spark, f"{args.landing}/raw"), args.results, args.as_of or datetime.now(UTC))
    print(f"{done.input_rows} rows" if done.wrote else "no rows; stored tables left as they were")
    return 0


def report_dataset(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationflow report")
    parser.add_argument("results")
    parser.add_argument("dataset", choices=report.STORED_DATASETS)
    parser.add_argument("output")
    args = parser.parse_args(argv)
    stored = refresh.read_results(session("report"), args.results)
    save_result(report.stored_datasets(stored)[args.dataset], args.output, mode="errorifexists")
    return 0


COMMANDS = {"land": land, "refresh": refresh_results, "report": report_dataset}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return COMMANDS[argv[0]](argv[1:])
    parser = argparse.ArgumentParser(prog="python -m stationflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--format", default="json", choices=["json", "parquet"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list:
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job}; see --list")
    spark = session(args.job)
    fn = found[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
