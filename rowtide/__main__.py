"""Command-line entry for ``spark-submit`` or ``python -m rowtide``.

    python -m rowtide query orders_aggregated --data /landed/tables --out /shared/results
    python -m rowtide view --topics /landed/topics --state /shared/view --trigger "2 seconds"
    python -m rowtide view --kafka broker:9092 --subscribe erp.APP.CUSTOMERS,erp.APP.ORDERS,erp.APP.ORDER_ITEMS \\
        --state /shared/view

``query`` runs one named batch query over a folder of landed tables and writes
its result as Parquet. ``view`` keeps the enriched orders view up to date from
the capture topics, continuously or until the available input is processed.
"""

from __future__ import annotations

import argparse
import os

from rowtide.plans import capture_queries, delivery_queries, enriched_orders, journal_queries, stream_queries, \
    table_queries, topic_queries
from rowtide.session import build_session
from rowtide.sources.topics import read_topics_stream
from rowtide.streaming.pipelines import EnrichedOrdersView, run_foreach_batch

MODULES = (enriched_orders, topic_queries, capture_queries, journal_queries, table_queries, delivery_queries,
           stream_queries)


def query_functions() -> dict:
    """Every ``<name>_query(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_query") and not attr.startswith("_"):
                found[attr[: -len("_query")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowtide")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one named batch query")
    q.add_argument("name", choices=sorted(query_functions()))
    q.add_argument("--data", required=True, help="folder of landed tables (<name>.parquet)")
    q.add_argument("--out", required=True, help="folder to write the result to (must not exist)")

    v = sub.add_parser("view", help="maintain the enriched orders view from the capture topics")
    v.add_argument("--topics", help="folder of landed topic files (Parquet topic frames)")
    v.add_argument("--kafka", help="Kafka bootstrap servers")
    v.add_argument("--subscribe", help="comma-separated Kafka topics")
    v.add_argument("--state", required=True, help="shared folder for view state and checkpoint")
    v.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '2 seconds'; "
                                                   "omit to process what is available and stop")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "query":
        df = query_functions()[args.name](spark, args.data)
        df.write.mode("errorifexists").parquet(args.out)
        return
    if args.kafka:
        stream = read_topics_stream(spark, "", fmt="kafka", **{"kafka.bootstrap.servers": args.kafka,
                                                               "subscribe": args.subscribe or ""})
    else:
        stream = read_topics_stream(spark, args.topics)
    view = EnrichedOrdersView(spark, os.path.join(args.state, "state"))
    query = run_foreach_batch(stream, view, os.path.join(args.state, "checkpoint"),
                              available_now=args.trigger is None, processing_time=args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
