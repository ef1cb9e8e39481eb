"""Command line: run one job over a folder of raw tables.

    python -m regiomart <job> <tables_dir> [--state BA] [--out PATH] [--format parquet|csv]
    python -m regiomart --list

Tables under other file names are mapped with ``--names sellers=my_sellers.csv``
(more of them after a space). With ``--stored clean`` or ``--stored fact``,
``tables_dir`` is the work folder of earlier builds, and the job runs from the
clean tables or the national fact stored there.

Without ``--out`` the result is printed; with it the result is written to
PATH, which must not exist yet. Streaming jobs take the landing folder as
``tables_dir`` and the lookup tables with ``--lookups``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from regiomart import jobs, upkeep
from regiomart.sources import read_stored, read_tables
from regiomart.streaming import jobs as streaming_jobs

STREAMING = {name: fn for name, fn in inspect.getmembers(streaming_jobs, inspect.isfunction)
             if name.startswith("streaming_")}


def batch_jobs() -> dict:
    return {name: fn for module in (jobs, upkeep) for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regiomart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--state", default=None, help="focus state (default BA)")
    parser.add_argument("--lookups", default=None, help="raw tables folder for streaming jobs")
    parser.add_argument("--names", nargs="+", default=[], metavar="TABLE=FILE", help="file names of tables")
    parser.add_argument("--stored", choices=["clean", "fact"], help="run from stored tables")
    parser.add_argument("--out", default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = {**batch_jobs(), **STREAMING}
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"regiomart-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if args.state is not None and "state" in inspect.signature(fn).parameters:
        kwargs["state"] = args.state
    if args.job in STREAMING:
        params = list(inspect.signature(fn).parameters)
        call_args = [spark, args.tables_dir] + ([args.lookups] if "tables_dir" in params else [])
        result = fn(*call_args, **kwargs)
    else:
        names = dict(n.split("=", 1) for n in args.names)
        tables = args.tables_dir
        if args.stored == "clean":
            tables = upkeep.read_clean_tables(spark, tables)
        elif args.stored == "fact":
            tables = read_stored(spark, "national_fact", root=tables)
        elif names and "names" in inspect.signature(fn).parameters:
            kwargs["names"] = names
        elif names:
            tables = read_tables(spark, tables, names=names)
        result = fn(spark, tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
