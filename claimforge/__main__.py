"""Run one claimforge job from the command line.

    python -m claimforge gold_cost_by_type --tables /data/claims
    python -m claimforge claims_end_to_end --tables /data/claims --out /shared/run-1
    python -m claimforge list

The job's rows are printed (``--show`` rows, default 20) or written as Parquet
with ``--save PATH``.  Spark settings come from the usual spark-submit / conf
mechanisms; ``--master`` sets one for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from claimforge.plans import history, intake, merge, repair, replay, reports
from claimforge.session import build_session
from claimforge.streaming import corrections, once
from claimforge.streaming import jobs as streams

MODULES = (reports, intake, merge, repair, replay, history, streams, corrections, once)


def jobs() -> dict:
    """Every public job taking (spark, base_dir, ...), by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m claimforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="run folder for jobs that write (default: a new one in the shared folder)")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the job's rows as Parquet to this path instead of printing")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.tables:
        parser.error("--tables is required")
    spark = build_session(f"claimforge-{args.job}", master=args.master)
    fn = available[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.tables, **kwargs)
    if args.save:
        df.write.mode("overwrite").parquet(args.save)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
