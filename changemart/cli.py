r"""Run one named job from the command line.

    spark-submit --py-files changemart.zip changemart/cli.py JOB DATA_DIR [--out PATH] [--show N]
    python -m changemart.cli metrics_by_name DATA_DIR --metrics order_count,cancellation_rate \
        --group-by customer__country_name,metric_time__month --decimals 3
    python -m changemart.cli --list

A job is any public function of the job modules taking (spark, data_dir).
With --out the result is written as Parquet to a new path; otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from types import ModuleType
from typing import Callable

from changemart.plans import arrival_jobs, bronze_jobs, capture_jobs, customer_jobs, event_time, jobs, merge_jobs, monitoring
from changemart.plans import refresh, reports, snapshot_jobs, wide_merge
from changemart.streaming import jobs as stream_jobs

JOB_MODULES: tuple[ModuleType, ...] = (
    jobs, reports, refresh, snapshot_jobs, merge_jobs, event_time, arrival_jobs, bronze_jobs, capture_jobs, stream_jobs,
    customer_jobs, monitoring, wide_merge,
)


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules whose first two parameters are (spark, data_dir)."""
    found: dict[str, Callable] = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changemart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    names = lambda text: tuple(filter(None, text.split(",")))
    parser.add_argument("--metrics", type=names, help="for metrics_by_name: declared metrics, joined by commas")
    parser.add_argument("--group-by", type=names, help="for metrics_by_name: declared dimensions, joined by commas")
    parser.add_argument("--decimals", type=int, help="for metrics_by_name: decimal places of the results")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"give a job and a data folder; jobs: {', '.join(sorted(registry))}")
    request = {k: v for k in ("metrics", "group_by", "decimals") if (v := getattr(args, k)) is not None}
    if unused := request.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unused))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"changemart-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **request)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
