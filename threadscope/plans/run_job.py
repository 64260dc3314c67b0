"""Run one job over an archive folder and save its result as Parquet.

    spark-submit threadscope/plans/run_job.py JOB DATA_DIR OUTPUT [--mode errorifexists]

JOB is the name of a function in `threadscope.plans.jobs` (for example
`subreddit_overlap`, `activity_trend` or `event_day_response`); DATA_DIR holds the
archive's Parquet tables. The result is written without collecting anything to the
Spark driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from threadscope.plans import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one archive job and save it as Parquet.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    from threadscope.session import cli_session

    spark = cli_session(f"threadscope-{args.job}")
    getattr(jobs, args.job)(spark, args.data_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
