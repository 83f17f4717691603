"""Run one job from the command line.

    python -m tessera list
    python -m tessera run <job> <data_dir> [--show N] [--master local[*]]

``run`` executes the job on the given folder of Parquet tables and prints
the first N rows (the whole result is computed either way).
"""

from __future__ import annotations

import argparse
import inspect

from tessera.jobs import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    table = JOBS
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return
    from tessera.session import local_session

    spark = local_session(cores=args.master.removeprefix("local[").rstrip("]") or "*")
    result = table[args.job](spark, args.data_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
