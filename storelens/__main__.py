"""Run one job from the command line (directly or through spark-submit).

    python -m storelens reports.sales_trends /data/sales --show 20
    spark-submit --master yarn storelens/__main__.py dashboard.dashboard_refresh /data/sales --out /reports/dash

The job is ``<plans module>.<function>``; it receives ``(spark, data_dir)``.
``--out`` writes the result as Parquet (replacing the folder); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from storelens.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, for example reports.sales_trends (got {job!r})")
    module = importlib.import_module(f"storelens.plans.{module_name}")
    function = getattr(module, function_name, None)
    if not callable(function):
        raise SystemExit(f"no job {function_name!r} in storelens.plans.{module_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, for example reports.sales_trends")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(f"storelens {args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
