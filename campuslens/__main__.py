"""Command line: run one job over a folder of campus tables and save its result.

    python -m campuslens list
    python -m campuslens run spend_statistics --data /path/to/tables --out /path/to/result

The session is built with the recommended settings; pass ``--master`` for a
local run, or submit with ``spark-submit -m campuslens`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from campuslens.plans import (clusters, insights, library, loads, payments, quality, reports,
                              rules, streams, students)

JOB_MODULES = (loads, payments, library, clusters, rules, reports, insights, quality, streams,
               students)


def jobs() -> dict:
    """Every public job function: name -> function of (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campuslens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the campus tables")
    run.add_argument("--out", help="where to save the result (default: show 20 rows)")
    run.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m campuslens list'", file=sys.stderr)
        return 2

    from campuslens.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("error").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
