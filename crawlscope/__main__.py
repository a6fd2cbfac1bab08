"""Run one crawlscope job from the command line.

    python -m crawlscope top_clients /data/landed --show 20
    python -m crawlscope watchlist_hits /data/landed --out /data/reports/hits

On a cluster, zip the package for ``spark-submit --py-files`` and submit
this file as the application.

A job is any function of (spark, data_dir) in ``crawlscope.plans.jobs``,
``crawlscope.plans.store_jobs`` or ``crawlscope.streaming.jobs``.  The result
is shown, or written as Parquet to a new folder with ``--out`` (an existing
folder is refused, never replaced).
"""

from __future__ import annotations

import argparse
import inspect

from crawlscope.config import build_session
from crawlscope.plans import jobs, store_jobs
from crawlscope.streaming import jobs as stream_jobs

_MODULES = [jobs, store_jobs, stream_jobs]


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="crawlscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
