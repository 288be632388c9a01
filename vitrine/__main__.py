"""Run one vitrine job from the command line.

    python -m vitrine JOB FOLDER [--start DATE] [--end DATE] [--as-of TIME]
                     [--out PATH] [--master URL] [--show N]

JOB is a function of :mod:`vitrine.jobs` (for example ``overview_report``),
FOLDER holds the five exports as ``<table>.parquet``.  Jobs over a range of
purchases take ``--start`` and ``--end``, comparisons of two periods also
``--previous-start`` and ``--previous-end``, RFM jobs ``--as-of``.
``overview_refresh`` reads CSV exports and takes ``--first-month`` and ``--last-month``.  With ``--out`` the
result is written as Parquet (replacing an earlier result at that path);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from vitrine import jobs
from vitrine.session import build_session


def available_jobs() -> list[str]:
    """Names of the jobs that take a session and a folder."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, then write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder")
    parser.add_argument("--start", dest="start_date", help="first purchase date or time (default: the earliest date)")
    parser.add_argument("--end", dest="end_date", help="last purchase time; a date means its midnight (default: the latest date)")
    parser.add_argument("--previous-start", help="first purchase time of the period to compare with")
    parser.add_argument("--previous-end", help="last purchase time of the period to compare with")
    parser.add_argument("--first-month", help="first month to refresh, like 2023-05 (default: that of the earliest purchase)")
    parser.add_argument("--last-month", help="last month to refresh (default: that of the latest purchase)")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="instant from which recency counts (default: today's midnight)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {name: value for name in ("start_date", "end_date", "previous_start", "previous_end", "first_month", "last_month",
                                                  "as_of") if (value := getattr(args, name)) is not None}
    unknown = sorted(given.keys() - inspect.signature(job).parameters.keys())
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    spark = build_session(f"vitrine {args.job}", master=args.master)
    result = job(spark, args.folder, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
