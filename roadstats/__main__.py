"""Command line: ``spark-submit -m roadstats`` style entry for the batch jobs.

    python -m roadstats report SOURCE DESTINATION [--format csv|parquet]
        [--input-format parquet|csv] [--analysis NAME[:key=value,...]] ...
    python -m roadstats ingest SOURCE DESTINATION [--input-format parquet|csv]

``report`` runs the chosen analyses (all ten by default) over the extracts in
SOURCE and writes one folder per result under DESTINATION; ``ingest`` loads
the six extracts into curated Parquet tables.  Requests are validated before
anything is written.
"""

from __future__ import annotations

import argparse
import sys

from roadstats.plans.report import plan_report, run_report
from roadstats.session import build_session
from roadstats.sources.ingest import ingest_extracts
from roadstats.sources.tables import read_tables


def parse_analysis(text: str) -> tuple[str, dict[str, int]]:
    """``name`` or ``name:key=value,key=value`` with integer values."""
    name, _, rest = text.partition(":")
    params: dict[str, int] = {}
    for item in filter(None, rest.split(",")):
        key, sep, value = item.partition("=")
        if not sep:
            raise ValueError(f"parameter {item!r} must look like key=value")
        try:
            params[key.strip()] = int(value)
        except ValueError:
            raise ValueError(f"{name}: parameter {key} must be an integer, got {value!r}") from None
    return name.strip(), params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstats")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run crash analyses and write each result")
    rep.add_argument("source")
    rep.add_argument("destination")
    rep.add_argument("--format", default="csv")
    rep.add_argument("--input-format", default="parquet")
    rep.add_argument("--analysis", action="append", default=[])
    ing = sub.add_parser("ingest", help="load the extracts into curated Parquet tables")
    ing.add_argument("source")
    ing.add_argument("destination")
    ing.add_argument("--input-format", default="parquet")
    args = parser.parse_args(argv)

    if args.command == "report":
        request = dict(parse_analysis(a) for a in args.analysis) or None
        plan_report(request, args.format)
        spark = build_session("roadstats-report")
        result = run_report(spark, read_tables(spark, args.source, args.input_format), args.destination,
                            args.format, request)
    else:
        spark = build_session("roadstats-ingest")
        result = ingest_extracts(spark, args.source, args.destination, args.input_format)
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
