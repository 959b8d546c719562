"""Run one job from the command line.

    python -m fundbook JOB TABLES_DIR [--out FOLDER] [--show N] [--master URL]

The job reads the shop's tables under TABLES_DIR.  With ``--out`` its
result is written there as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from fundbook.jobs import JOBS
from fundbook.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fundbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
