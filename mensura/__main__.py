"""Run one job from the command line.

    python -m mensura JOB DATA_FOLDER [--out PATH] [--show N] [--master URL] [--set NAME=VALUE ...]

JOB is any job of `mensura.jobs` (for example normalize_cells, change_report,
feed_latest_values); DATA_FOLDER holds one `<table>.parquet` per input table.
With --out the result is written as Parquet, otherwise its first rows are
printed. --set passes further settings to the job, such as the database of
export_star_to_database: --set url=jdbc:... --set user=... Under spark-submit the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect

from mensura import jobs
from mensura.session import build_session


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mensura", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_folder")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    args = parser.parse_args(argv)
    settings = dict(pair.split("=", 1) for pair in args.set)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_folder, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
