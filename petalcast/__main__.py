"""Run one job: ``python -m petalcast <job> <tables_dir> [--store DIR] [--out DIR] [--param k=v ...]``.

``--out`` writes the job's result as Parquet; ``--param`` passes keyword arguments such as
``run_date=2024-02-01`` or ``month=2024-02``.  ``list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from petalcast import jobs


def _value(text: str):
    """Integers and decimals become numbers; dates and everything else stay text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="petalcast")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--store")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(jobs.names()))
        return 0
    if not args.tables_dir:
        parser.error("tables_dir is required")
    fn = jobs.find(args.job)
    kwargs = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    if args.store:
        if "store_dir" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} writes nothing; --store does not apply")
        kwargs["store_dir"] = args.store
    spark = SparkSession.builder.appName(f"petalcast-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
