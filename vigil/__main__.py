"""Run one job from the command line.

    python -m vigil transactions.transaction_cleansing_audit /data/raw
    spark-submit --py-files vigil.zip -m vigil evaluation.bootstrap_metrics /data/eval \\
        --output /data/reports/bootstrap

The job's result is written as Parquet to ``--output`` (replacing it when
``--overwrite`` is given) or, without an output, its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from vigil.session import build_session

MODULES = ["transactions", "evaluation", "churn", "fraud_model", "messages", "regression", "jobs"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vigil", description="Run one vigil job.")
    parser.add_argument("job", help="module.function, e.g. transactions.cleanse_transactions")
    parser.add_argument("data_dir", help="folder holding the input tables as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--model", help="stored model to score with, for jobs that take one")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(".")
    if module_name not in MODULES or not func_name:
        parser.error(f"job must be one of {', '.join(MODULES)} followed by '.function'")
    job = getattr(importlib.import_module(f"vigil.plans.{module_name}"), func_name, None)
    if job is None:
        parser.error(f"no job {func_name} in vigil.plans.{module_name}")
    spark = build_session(f"vigil-{func_name}")
    result = job(spark, args.data_dir, **({"model_path": args.model} if args.model else {}))
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
