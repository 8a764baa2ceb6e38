"""Command line: validate a migrated table against its source.

    python -m parity validate SOURCE TARGET --key ACCT_ID [--key ...]
        [--rule income_to_assets] [--exclude COL ...] [--all-stages] [--compat]
        [--partitions N] [--violations OUT]

SOURCE and TARGET are Parquet paths.  The stage summary is printed; with
``--violations`` every failing key and stage is also written as Parquet
under OUT (one new run folder per call).  Run it with ``spark-submit`` on a
cluster, or with plain ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import sys

from parity.functions.collections import INCOME_TO_ASSETS
from parity.plans.validate import COMPAT, STRICT, validate
from parity.sources.export import write_run
from parity.sources.tables import load_pair

RULES = {"income_to_assets": INCOME_TO_ASSETS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m parity", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="check a target table against its source")
    v.add_argument("source")
    v.add_argument("target")
    v.add_argument("--key", action="append", required=True)
    v.add_argument("--rule", action="append", default=[], choices=sorted(RULES))
    v.add_argument("--exclude", action="append", default=[])
    v.add_argument("--all-stages", action="store_true", help="run every stage even after a failure")
    v.add_argument("--compat", action="store_true", help="give the legacy verdicts")
    v.add_argument("--partitions", type=int, default=0, help="co-partition both tables by key first")
    v.add_argument("--violations", help="write failing keys per stage as Parquet under this folder")
    args = parser.parse_args(argv)
    if args.compat and args.violations:
        parser.error("--violations lists strict violations and cannot go with --compat")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("parity-validate").getOrCreate()
    source, target = load_pair(spark, args.source, args.target)
    rule_list = [RULES[r] for r in args.rule]
    report = validate(
        source,
        target,
        args.key,
        rules=rule_list,
        exclude=args.exclude,
        fail_fast=not args.all_stages,
        num_partitions=args.partitions,
        policy=COMPAT if args.compat else STRICT,
    )
    for s in report.stages:
        print(f"{s.stage:8} {s.status:10} checked={s.n_checked} failed={s.n_failed}")
    print(f"elapsed {report.elapsed_seconds:.1f}s; not compared: {report.ignored_columns}")
    if args.violations:
        written = write_run(report.violations, args.violations)
        print(f"{written.count()} violations written under {args.violations}")
    return 0 if report.passed else 1


if __name__ == "__main__":
    sys.exit(main())
