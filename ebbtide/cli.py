"""Command-line entry point for the production jobs.

    spark-submit --py-files ebbtide.zip ebbtide/cli.py batch  --archive 's3a://b/archive/*.json.gz' \\
        --watchlist s3a://b/curated_repos.txt --out s3a://b/ebbtide
    spark-submit ebbtide/cli.py ingest --source <topic or folder> --format kafka \\
        --option kafka.bootstrap.servers=host:9092 --table s3a://b/live \\
        --checkpoint s3a://b/checkpoints/ingest --rejects s3a://b/live_rejects
    spark-submit ebbtide/cli.py relay  --pages s3a://b/poll_pages --watchlist ... \\
        --out s3a://b/relay --checkpoint s3a://b/checkpoints/relay \\
        --publish-to <topic> --publish-option kafka.bootstrap.servers=host:9092

`batch` runs once.  `ingest` and `relay` run until stopped, or process what
is available and stop with `--available-now`.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ebbtide.functions.schemas import POLL_PAGES
from ebbtide.plans.batch_job import run_batch_job
from ebbtide.session import use_utc
from ebbtide.sources import stream as st
from ebbtide.sources import watchlist as wl
from ebbtide.streaming import ingest as si
from ebbtide.streaming import relay as sr


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ebbtide")
    jobs = parser.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("batch", help="archive -> bronze -> gold weekly features")
    batch.add_argument("--archive", nargs="+", required=True, help="files, folders or globs")
    batch.add_argument("--archive-format", default="json", choices=["json", "parquet"])
    batch.add_argument("--watchlist", required=True)
    batch.add_argument("--watchlist-format", default="text", choices=["text", "parquet"])
    batch.add_argument("--out", required=True)
    batch.add_argument("--keep-duplicates", action="store_true")
    batch.add_argument("--bronze-by-date", action="store_true")
    batch.add_argument("--jdbc-url")
    batch.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE")

    ingest = jobs.add_parser("ingest", help="event messages -> live event table")
    ingest.add_argument("--source", required=True, help="topic name or message folder")
    ingest.add_argument("--format", default="parquet")
    ingest.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--seed", help="Parquet rows to create the live table from, if new")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--rejects", required=True)
    ingest.add_argument("--available-now", action="store_true")
    ingest.add_argument("--trigger", help="processing-time trigger such as '1 minute'")

    relay = jobs.add_parser("relay", help="polled pages -> event topic")
    relay.add_argument("--pages", required=True, help="folder of poll-page files")
    relay.add_argument("--watchlist", required=True)
    relay.add_argument("--watchlist-format", default="text", choices=["text", "parquet"])
    relay.add_argument("--out", required=True, help="folder for topic, seen ids and reports")
    relay.add_argument("--checkpoint", required=True)
    relay.add_argument("--available-now", action="store_true")
    relay.add_argument("--publish-to", help="topic or folder that published events are also sent to")
    relay.add_argument("--publish-format", default="kafka")
    relay.add_argument("--publish-option", action="append", default=[], metavar="KEY=VALUE")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ebbtide-{args.job}").getOrCreate()
    use_utc(spark)

    if args.job == "batch":
        result = run_batch_job(
            spark,
            args.archive,
            args.watchlist,
            args.out,
            archive_format=args.archive_format,
            watchlist_format=args.watchlist_format,
            keep_duplicates=args.keep_duplicates,
            bronze_by_date=args.bronze_by_date,
            jdbc_url=args.jdbc_url,
            jdbc_properties=_options(args.jdbc_option),
        )
        print(json.dumps({"layer_counts": result.layer_counts, "gold": result.gold_path}))
        return 0

    if args.job == "ingest":
        if args.seed and not _exists(spark, args.table):
            si.seed_live_table(spark.read.parquet(args.seed), args.table)
        messages = st.read_event_stream(spark, args.source, args.format, _options(args.option))
        query = si.start_ingest(
            messages,
            args.table,
            args.checkpoint,
            args.rejects,
            available_now=args.available_now,
            processing_time=args.trigger,
        )
        query.awaitTermination()
        return 0

    out = args.out.rstrip("/")
    seen, topic, failures = f"{out}/seen_ids", f"{out}/topic", f"{out}/failures"
    if not _exists(spark, seen):
        sr.init_relay_tables(spark, seen, topic, failures)
    names = wl.watched_names(wl.read_watchlist(spark, args.watchlist, args.watchlist_format))
    pages = st.read_stream(spark, args.pages, POLL_PAGES)
    query = sr.start_relay(
        pages,
        names,
        seen,
        topic,
        failures,
        args.checkpoint,
        available_now=args.available_now,
        metrics_path=f"{out}/metrics",
    )
    if args.available_now or not args.publish_to:
        query.awaitTermination()
    if args.publish_to:
        sent = st.publish_events(
            st.read_event_stream(spark, topic),
            args.publish_to,
            f"{args.checkpoint.rstrip('/')}-publish",
            args.publish_format,
            _options(args.publish_option),
            args.available_now,
        )
        if args.available_now:
            sent.awaitTermination()
        else:
            # Either stream ending ends the job.
            spark.streams.awaitAnyTermination()
    return 0


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception:
        return False


if __name__ == "__main__":
    sys.exit(main())
