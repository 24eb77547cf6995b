"""Command line: run one job over a folder of source tables.

    spark-submit --py-files pleito.zip pleito/__main__.py run kpi_outcome_rates \
        /data/legal/extracts --output /data/out/taxas
    python -m pleito list

``run`` writes the job's result as a new version of the layer at
``--output`` (Parquet by default, or CSV), or shows the first rows when no
output is given.  ``--as-of``, ``--closing``, ``--root`` and ``--database`` go to
jobs that take them; with a lasting root and database, a monthly closing is

    python -m pleito run monthly_close /data/legal/extracts --closing 2024-05-31 \
        --root /data/legal/store --database juridico
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, source folder), by name."""
    from pleito.plans import history_jobs, layers, model_jobs, reports
    from pleito.streaming import jobs as streams
    from pleito.streaming import sketch

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (reports, layers, model_jobs, history_jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and _takes_source(fn):
                found[name] = fn
    found["approx_busiest_cases"] = sketch.approx_busiest_cases
    return dict(sorted(found.items()))


def _takes_source(fn) -> bool:
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "source_dir"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pleito")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source", help="folder holding processos.parquet, andamentos.parquet, ...")
    run.add_argument("--output", help="layer root to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--as-of", help="reporting date, yyyy-mm-dd, of jobs that have one")
    run.add_argument("--closing", help="the one month end, yyyy-mm-dd, that monthly_close closes")
    run.add_argument("--root", help="folder in which jobs that publish tables keep their layers")
    run.add_argument("--database", help="catalog database of the tables that a job publishes")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `pleito list`")
    options = {k: v for k in ("as_of", "closing", "root", "database") if (v := getattr(args, k)) is not None}
    unknown = options.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no option {', '.join('--' + k.replace('_', '-') for k in sorted(unknown))}")
    spark = SparkSession.builder.appName(f"pleito-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source, **options)
    if args.output:
        from pleito.sources import storage

        if args.format == "csv":
            path = storage.export_csv(result, args.output)
        else:
            path = storage.write_layer(result, args.output)
        print(path)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
