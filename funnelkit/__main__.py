"""Run one job from the command line.

    python -m funnelkit JOB DATA_DIR [--out DIR] [--marts DIR] [--show N] [--write PATH]

JOB is a job of ``funnelkit.plans.jobs``, ``builds``, ``audit`` or ``repair`` (for
example ``full_build``, ``report_funnel_conversion``, ``quality_check_report``).
``--out`` is the folder builds write their tables to; ``--marts`` is such a folder for
reports to read instead of the raw tables; ``--write`` stores the
job's result as Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from funnelkit.plans import audit, builds, jobs, repair


def available() -> dict:
    out = {}
    for module in (jobs, builds, audit, repair):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    runnable = available()
    parser = argparse.ArgumentParser(prog="python -m funnelkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding loan_products, loan_applications and status_events")
    parser.add_argument("--out", help="folder for the tables a build writes")
    parser.add_argument("--marts", help="folder of stored tables that a report reads")
    parser.add_argument("--write", help="store the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"funnelkit-{args.job}").getOrCreate()
    fn = runnable[args.job]
    given = {"out_dir": args.out, "marts_dir": args.marts}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    result = fn(spark, args.data_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
