"""Command-line entry points for the scheduled and long-running jobs.

Run with ``spark-submit`` (or ``python -m tickflow.cli``), for example::

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ck tickflow/cli.py \\
        daily-load --lake hdfs:///lake --export hdfs:///exports --store hdfs:///serving/stock_px \\
        --day 20260303 --as-of "2026-03-03 01:30:00"

Streaming commands run until stopped, or with ``--once`` process what has
arrived and stop (for scheduled catch-up runs); their checkpoints make each
run resume where the previous one left off.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):  # started as a file, as spark-submit does
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
    sys.path.remove(str(Path(__file__).resolve().parent))

from tickflow.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickflow")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily-load", help="bars of one trade day: export as TSV and load into the serving table")
    b = sub.add_parser("backfill", help="the daily load for every trade day in the lake, in order")
    for s in (d, b):
        s.add_argument("--lake", required=True, help="tick lake root")
        s.add_argument("--lake-format", default="parquet", choices=["parquet", "csv", "json"])
        s.add_argument("--export", required=True, help="root of the TSV bar exports")
        where = s.add_mutually_exclusive_group(required=True)
        where.add_argument("--store", help="Parquet serving table")
        where.add_argument("--jdbc-url", help="database of a relational serving table")
        s.add_argument("--jdbc-table", default="stock_px")
        s.add_argument("--jdbc-driver", default="org.postgresql.Driver")
        s.add_argument("--policy", default="catch_up", choices=["catch_up", "latest", "repair", "initial"],
                       help="which bars are added; repair fills gaps, as after a failed load")
        s.add_argument("--as-of", required=True, help="only bars whose minute ended by then are loaded (UTC)")
    d.add_argument("--day", required=True, help="trade day, yyyyMMdd")

    c = sub.add_parser("capture", help="stream the tick topic into the lake")
    c.add_argument("--topic-path", help="file-backed topic log")
    c.add_argument("--bootstrap-servers", help="Kafka servers (instead of a topic log)")
    c.add_argument("--lake", required=True)
    c.add_argument("--lake-format", default="parquet", choices=["parquet", "csv", "json"])
    c.add_argument("--quarantine", required=True, help="folder for rejected messages")
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--starting", default="earliest", choices=["earliest", "latest"],
                   help="where a first start begins on Kafka; later ones go on from the checkpoint")
    c.add_argument("--max-per-batch", type=int, help="most Kafka offsets, or files of a topic log, in a micro-batch")
    c.add_argument("--once", action="store_true", help="process what is available, then stop")

    w = sub.add_parser("live-wages", help="stream 60-second wage averages into a sink table")
    w.add_argument("--topic-path")
    w.add_argument("--bootstrap-servers")
    where = w.add_mutually_exclusive_group(required=True)
    where.add_argument("--sink", help="Parquet sink table")
    where.add_argument("--jdbc-url", help="database of a relational sink table")
    w.add_argument("--jdbc-table", default="wage_windows")
    w.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    w.add_argument("--partitions", type=int, required=True,
                   help="partitions of the topic; a window closes when all have passed it")
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--once", action="store_true",
                   help="process what is available, then stop; windows still open close in a later run")

    t = sub.add_parser("publish-ticks", help="publish landed trade frames as tick messages")
    t.add_argument("--frames", required=True, help="Parquet table of landed frames")
    t.add_argument("--watchlist", required=True, help="Parquet table of subscribed symbols")
    t.add_argument("--topic-path")
    t.add_argument("--bootstrap-servers")
    t.add_argument("--checkpoint", help="publish frames as they land, from where this checkpoint has got to")
    t.add_argument("--quarantine", help="folder for unreadable frames; needed with --checkpoint")
    t.add_argument("--once", action="store_true", help="with --checkpoint: publish what has landed, then stop")

    v = sub.add_parser("publish-visas", help="flatten landed visa responses and publish one message per record")
    v.add_argument("--responses", required=True, help="Parquet table of landed responses")
    v.add_argument("--topic-path")
    v.add_argument("--bootstrap-servers")
    v.add_argument("--empty-report", help="folder for responses without records")
    v.add_argument("--quarantine", help="folder for bodies that are not JSON")

    k = sub.add_parser("word-count", help="count words of a folder of text files")
    k.add_argument("--input", required=True)
    k.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "publish-ticks" and args.checkpoint and not args.quarantine:
        parser.error("--checkpoint needs --quarantine")
    spark = build_session(app_name=f"tickflow-{args.command}")

    if args.command in ("daily-load", "backfill"):
        from tickflow.plans import daily
        from tickflow.sources.jdbc import BarTable
        from tickflow.sources.lake import read_lake

        store = args.store or BarTable(args.jdbc_url, args.jdbc_table, {"driver": args.jdbc_driver})
        ticks = read_lake(spark, args.lake, args.lake_format)
        if args.command == "daily-load":
            daily.daily_bars_load(spark, ticks, args.day, args.export, store, args.as_of, args.policy)
        else:
            daily.bars_backfill(spark, ticks, args.export, store, args.as_of, policy=args.policy)

    elif args.command == "capture":
        from tickflow.sources.topic import read_topic_stream
        from tickflow.streaming.capture import start_capture

        records = read_topic_stream(spark, "ticks.trade", args.topic_path, args.bootstrap_servers, args.starting,
                                    args.max_per_batch, args.max_per_batch)
        trigger = {"availableNow": True} if args.once else None
        start_capture(records, args.lake, args.quarantine, args.checkpoint, args.lake_format, trigger).awaitTermination()

    elif args.command == "live-wages":
        from tickflow.sources.topic import read_topic_stream
        from tickflow.streaming import wages

        sink = (wages.parquet_sink(args.sink) if args.sink
                else wages.jdbc_sink(args.jdbc_url, args.jdbc_table, {"driver": args.jdbc_driver}))
        records = read_topic_stream(spark, "visa.applications", args.topic_path, args.bootstrap_servers)
        trigger = {"availableNow": True} if args.once else None
        wages.start_wage_stream(records, args.checkpoint, sink, args.partitions, trigger).awaitTermination()

    elif args.command == "publish-ticks":
        from tickflow.plans.publish import start_tick_publisher, tick_publish
        from tickflow.sources.tables import read_frame_stream

        watchlist = spark.read.parquet(args.watchlist)
        if args.checkpoint:
            start_tick_publisher(read_frame_stream(spark, args.frames), watchlist, args.topic_path, args.checkpoint,
                                 args.quarantine, bootstrap_servers=args.bootstrap_servers,
                                 trigger={"availableNow": True} if args.once else None).awaitTermination()
        else:
            tick_publish(spark.read.parquet(args.frames), watchlist, args.topic_path,
                         bootstrap_servers=args.bootstrap_servers, quarantine_path=args.quarantine)

    elif args.command == "publish-visas":
        from tickflow.plans.publish import visa_publish

        visa_publish(spark.read.parquet(args.responses), args.topic_path, args.empty_report, args.quarantine,
                     bootstrap_servers=args.bootstrap_servers)

    elif args.command == "word-count":
        from tickflow.plans.words import word_count_job

        word_count_job(spark, args.input, args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
