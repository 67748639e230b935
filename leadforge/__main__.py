"""Command line: ``python -m leadforge JOB DATA_FOLDER [--out PATH] [--format parquet|csv]``.

Runs one job from ``leadforge.jobs`` over the tables in DATA_FOLDER and writes the result to
PATH (replacing it), or prints the first rows when no PATH is given. ``--list`` lists the jobs.

Jobs that deliver a month take ``--deliver FOLDER`` for its files and ``--set NAME=VALUE`` for each
campaign setting to change, such as ``--set month=2022-12 --set budget=2500 --set "topics=Waste Hauling"``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from dataclasses import replace

from leadforge import jobs
from leadforge.params import DEFAULT, Criteria
from leadforge.sources.files import write_csv


def available() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def campaign_settings(settings: list[str]) -> Criteria:
    """The default criteria with each ``NAME=VALUE`` applied; lists are separated by commas."""
    changes = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        default = getattr(DEFAULT, name, None)
        if default is None:
            raise ValueError(f"unknown campaign setting: {name}")
        if isinstance(default, tuple):
            changes[name] = tuple(v.strip() for v in value.split(",") if v.strip())
        elif isinstance(default, dt.date):
            changes[name] = dt.date.fromisoformat(value)
        else:
            changes[name] = type(default)(value)
    return replace(DEFAULT, **changes)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadforge", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--deliver")
    parser.add_argument("--set", action="append", default=[], dest="settings", metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return
    if args.job not in available() or not args.data:
        parser.error(f"unknown job or missing data folder; jobs: {', '.join(available())}")
    options = {}
    if args.deliver:
        options["out_root"] = args.deliver
    if args.settings:
        options["criteria"] = campaign_settings(args.settings)
    if unknown := options.keys() - inspect.signature(getattr(jobs, args.job)).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"leadforge-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data, **options)
    if not args.out:
        df.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.out, single_file=False)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
