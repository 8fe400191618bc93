"""Command-line entry point for the register's period jobs.

    spark-submit --py-files bizregister.zip -m bizregister run-period \\
        --inputs /data/register/inputs --period 201809 --output /data/register/out

``--inputs`` holds one ``<table>.parquet`` per input table; the register
is published under ``--output``. ``run-period`` publishes the enterprise export,
``publish-register`` all five register tables, and ``correct-period`` applies late
payroll returns to a period that ran with ``--keep-results``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bizregister.plans.correction import correct_period, keep_results
from bizregister.plans.period import RegisterInputs, publish_register, run_period
from bizregister.sources.inputs import read_paye


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bizregister",
                                     description="Business register jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run-period", help="run one period and publish its enterprises")
    publish = commands.add_parser("publish-register", help="run one period and publish all five register tables")
    correct = commands.add_parser("correct-period", help="apply late payroll returns to a published period")
    for command in (run, publish, correct):
        command.add_argument("--period", required=True, help="run period as yyyyMM")
        command.add_argument("--output", required=True, help="root folder of the published register")
    for command in (run, publish):
        command.add_argument("--inputs", required=True, help="folder with <table>.parquet inputs")
        command.add_argument("--continue-on-missing-paye", action="store_true",
                             help="report unknown PAYE references instead of stopping")
    run.add_argument("--keep-results", action="store_true", help="keep what later corrections need")
    publish.add_argument("--register", help="the register table that the last period's publish-register wrote")
    correct.add_argument("--returns", required=True, help="Parquet table of the late payroll returns")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bizregister {args.command} {args.period}").getOrCreate()
    if args.command == "correct-period":
        changes = correct_period(spark, args.output, args.period, read_paye(spark, args.returns))
        print(f"corrected {changes.count()} enterprise cells of period {args.period}")
        return 0
    missing = "continue" if args.continue_on_missing_paye else "fail"
    if args.command == "publish-register":
        inputs = RegisterInputs(spark, args.inputs, register=args.register)
        cells = publish_register(spark, inputs, args.period, args.output, on_missing_paye=missing)
        print(f"published {cells.count()} register cells for period {args.period}")
        return 0
    export = run_period(spark, RegisterInputs(spark, args.inputs), args.period, args.output, on_missing_paye=missing,
                        keep=keep_results if args.keep_results else None)
    print(f"published {export.count()} enterprise cells for period {args.period}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
