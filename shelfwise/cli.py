"""Run any job by name: `python -m shelfwise.cli <job> <root> [--out PATH] [--param k=v ...]`.

Without `--out` the first rows are printed; with it, the result is written as Parquet (or JSON
with `--format json`, keeping null fields) to that new folder.
"""

from __future__ import annotations

import argparse
import inspect
import json

from shelfwise.plans import jobs
from shelfwise.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a shelfwise job over an inventory export.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for every table")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --param days=365 --param company_id=7")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = result.write
        if args.format == "json":
            writer.option("ignoreNullFields", False).json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
