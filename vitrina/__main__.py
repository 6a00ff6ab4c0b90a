"""Run one job from the command line.

    python -m vitrina JOB ROOT [--out PATH] [--show N] [--master URL] [--checkpoint-dir PATH]

JOB is a job name from ``vitrina.plans`` (``python -m vitrina --list`` prints
them), ROOT the folder holding ``<table>.parquet`` for each shop table.  The
result is written as Parquet to ``--out`` or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from vitrina.plans import accounts, catalog, checkout, ledger, mail, orders, quality, reports, reviews, streams, traffic

_MODULES = (reports, accounts, catalog, checkout, ledger, mail, orders, reviews, traffic, streams, quality)


def jobs() -> dict[str, object]:
    """Every public job of the plan modules taking (spark, root) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = str(sig.return_annotation) in ("DataFrame", "pyspark.sql.DataFrame")
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrina", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing ROOT; jobs: {', '.join(sorted(available))}")
    from vitrina.session import build_session

    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
