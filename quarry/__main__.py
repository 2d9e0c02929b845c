"""Run one query from the command line.

    python -m quarry flights.airline_report /data/tables            # print the first rows
    python -m quarry corpus.tfidf_scores /data/tables --out /data/out/tfidf

The query is ``<module>.<function>`` from ``quarry.plans``; ``--out`` writes the whole result
as Parquet instead of printing a preview.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[1])
    parser.add_argument("query", help="module.function in quarry.plans, e.g. flights.airline_report")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"quarry.plans.{module_name}"), function_name)
    spark = build_session(master=args.master)
    result = query(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
