"""Run one job from the command line.

    python -m posada JOB DATA_DIR [--show N] [--output PATH]
    spark-submit --py-files posada.zip -m posada ...

Without ``--output`` the first ``--show`` rows (20 by default) are printed;
with it the answer is written there as Parquet. An existing output is only
replaced when ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from posada import jobs
from posada.session import build_session


def available_jobs() -> dict:
    """Every public ``job(spark, data_dir)`` function of ``posada.jobs``."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="posada", description="Run one posada job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the answer here as Parquet instead of printing")
    parser.add_argument("--replace", action="store_true", help="replace what --output already holds")
    args = parser.parse_args(argv)
    spark = build_session(f"posada-{args.job}")
    answer = known[args.job](spark, args.data_dir)
    if args.output:
        answer.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
    else:
        answer.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
