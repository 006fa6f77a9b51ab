"""Run one job from the command line.

    python -m reelbandit <job> <data_dir> [--out PATH] [--show N] [--master local[*]]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m reelbandit --list`` prints the job names.
"""

from __future__ import annotations

import argparse

from reelbandit.jobs import JOBS
from reelbandit.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="reelbandit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
