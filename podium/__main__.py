"""Run one job over a folder of tables: ``python -m podium JOB TABLES_DIR [OUT]``.

Without ``OUT`` the job's rows are shown; with it they are written there as
Parquet. ``python -m podium --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from podium.plans import jobs
from podium.session import builder


def available() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main() -> None:
    known = available()
    parser = argparse.ArgumentParser(prog="podium", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(known))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without OUT")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="initial shuffle partitions")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name}: {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = builder(f"podium-{args.job}", args.shuffle_partitions).getOrCreate()
    df = known[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
