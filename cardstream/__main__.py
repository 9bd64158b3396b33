"""Command line: run the consumer, the producer, or any named job.

    python -m cardstream consumer --landing DIR --rates DIR --output URI --checkpoint URI
    python -m cardstream consumer --broker HOST:PORT --rates DIR --output URI --checkpoint URI
    python -m cardstream producer --landing DIR [--broker HOST:PORT] [--topic-path URI] --checkpoint URI
    python -m cardstream job NAME DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
import sys

from cardstream.session import build_session


def _jobs():
    from cardstream.plans import landing, messages, models, rates, reconcile, reports, signals, sketches
    found = {}
    for module in (messages, rates, reports, landing, reconcile, signals, sketches, models):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="cardstream")
    sub = p.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("consumer", help="enrich the topic into CSV, monitor and statistics")
    c.add_argument("--broker")
    c.add_argument("--topic", default="card_txn")
    c.add_argument("--landing", help="folder of landed envelope parquet files")
    c.add_argument("--rates", required=True, help="folder holding the rate tables")
    c.add_argument("--output", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--no-monitor", action="store_true")
    c.add_argument("--max-messages", type=int, default=5_000_000, help="messages of a micro-batch from the broker")
    c.add_argument("--max-files", type=int, default=64, help="landed files of a micro-batch")
    pr = sub.add_parser("producer", help="publish landed CSV files as keyed messages")
    pr.add_argument("--landing", required=True, help="folder the CSV files land in")
    pr.add_argument("--broker")
    pr.add_argument("--topic", default="card_txn")
    pr.add_argument("--topic-path", help="land the envelopes as parquet here")
    pr.add_argument("--checkpoint", required=True)
    j = sub.add_parser("job", help="run a named batch job and write its result as parquet")
    j.add_argument("name")
    j.add_argument("data_dir")
    j.add_argument("output")
    args = p.parse_args(argv)

    spark = build_session()
    if args.cmd == "consumer":
        from cardstream.sources.tables import table_path
        from cardstream.streaming import consumer, refresh, sources
        envelopes = (sources.kafka_topic(spark, args.broker, args.topic, max_offsets_per_trigger=args.max_messages)
                     if args.broker else sources.landed_topic(spark, args.landing, args.max_files))
        rates = refresh.current_rates(spark, table_path(args.rates, "rate_xml_fetches"),
                                      table_path(args.rates, "rate_html_pages"))
        consumer.run_consumer(spark, envelopes, rates, args.output, args.checkpoint,
                              monitor=not args.no_monitor)
    elif args.cmd == "producer":
        if not (args.broker or args.topic_path):
            p.error("producer needs --broker, --topic-path or both")
        from cardstream.streaming import producer
        lines = producer.landed_csv_stream(spark, args.landing)
        producer.start_publish(lines, args.topic_path, args.checkpoint, args.broker,
                               args.topic, trigger="30 seconds").awaitTermination()
    else:
        jobs = _jobs()
        if args.name not in jobs:
            print(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        jobs[args.name](spark, args.data_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
