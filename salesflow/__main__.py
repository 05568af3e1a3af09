"""Command line: ``spark-submit -m salesflow <command> ...`` or ``python -m salesflow``.

Commands
  batch    ingest the six source tables into the lake and publish both views for a day
  speed    run the speed layer over Kafka topics or an archived record log
  report   run one named report over a folder of source tables and write it as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from salesflow.session import build_session


def _reports():
    from salesflow.plans import (batch_jobs, change_jobs, report_jobs, serving_jobs, stream_jobs,
                                 upload_jobs)
    out = {}
    for module in (batch_jobs, change_jobs, report_jobs, serving_jobs, stream_jobs, upload_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") \
                    == module.__name__ and fn.__code__.co_varnames[:2] in (("spark", "root"),
                                                                          ("spark", "source_root")):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesflow")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch")
    b.add_argument("--source", required=True)
    b.add_argument("--lake", required=True)
    b.add_argument("--serving", required=True)
    b.add_argument("--as-of", default=dt.date.today().isoformat())
    b.add_argument("--day", default=dt.date.today().isoformat())
    s = sub.add_parser("speed")
    s.add_argument("--source", required=True, help="folder with products and inventory")
    s.add_argument("--view", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--kafka", help="bootstrap servers; without it --archive is replayed")
    s.add_argument("--topics", default="cdc.autoshop.Orders,cdc.autoshop.Order_detail")
    s.add_argument("--archive", help="folder of archived records")
    s.add_argument("--trigger", default="5 seconds")
    s.add_argument("--max-gap", help="bound join state: pair records at most this far apart, "
                                     "e.g. '3 days'; without it no match is ever dropped")
    s.add_argument("--once", action="store_true", help="process what is available and stop")
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--source", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "batch":
        from salesflow.plans.batch import run_batch
        run_batch(spark, args.source, args.lake, args.serving, args.as_of, args.day).show()
    elif args.command == "speed":
        from salesflow.operators.facts import product_stock
        from salesflow.sources.changes import read_kafka, read_record_log_stream
        from salesflow.sources.tables import read_table
        from salesflow.streaming.speed import start_speed
        records = (read_kafka(spark, args.kafka, args.topics.split(",")) if args.kafka
                   else read_record_log_stream(spark, args.archive))

        def stock():
            return product_stock(read_table(spark, args.source, "products"),
                                 read_table(spark, args.source, "inventory"))

        query = start_speed(records, stock, args.view, args.checkpoint,
                            available_now=args.once, processing_time=args.trigger,
                            max_gap=args.max_gap)
        query.awaitTermination()
    else:
        _reports()[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
