"""Command line for the jobs: ``python -m posada <command> ...``.

On a cluster: ``spark-submit --py-files posada.zip posada/cli.py <command> ...``
with the package zipped, so the driver and the executors can import it.

Commands:

* ``query NAME --tables DIR --out PATH [--format parquet|csv|json]``: run one query
  over a table folder and write its result;
* ``reports --tables DIR --out DIR``: publish the monthly report folders;
* ``apply OPERATION --tables DIR --out DIR``: run a maintenance operation and write
  its new snapshots and rejected requests;
* ``stream --input DIR --output DIR --checkpoint DIR [--continuous]``: run the
  charge stream, by default over what is present and then stop;
* ``list``: print the query and operation names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posada.plans import maintenance, operations, reports, snapshots, streaming
from posada.session import build_session
from posada.streaming.charges import run_charge_stream

_NOT_QUERIES = {"publish_reports", "dashboard_from_reports", "apply_operation",
                "publish_store_sales", "sql_over_tables", "replay_charges",
                "publish_latest_windows", "snapshot_tables", "snapshot_from_database"}


def query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``(spark, tables_dir)`` query of the plan modules, by name."""
    found = {}
    for mod in (reports, operations, maintenance, streaming, snapshots):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and name not in _NOT_QUERIES:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="posada", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    r = sub.add_parser("reports")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    a = sub.add_parser("apply")
    a.add_argument("operation", choices=sorted(maintenance.OPERATIONS))
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    s = sub.add_parser("stream")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(query_registry())))
        return 0
    spark = build_session(master=args.master)
    if args.command == "query":
        df = query_registry()[args.name](spark, args.tables)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    elif args.command == "reports":
        reports.publish_reports(spark, args.tables, args.out)
    elif args.command == "apply":
        maintenance.apply_operation(spark, args.operation, args.tables, args.out)
    elif args.command == "stream":
        run_charge_stream(spark, args.input, args.output, args.checkpoint,
                          available_now=not args.continuous)
        if args.continuous:
            spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
