"""Run one warehouse job and store its result as Parquet.

    spark-submit --py-files huella.zip huella/__main__.py top_emitters /data/inputs /data/out/top
    python -m huella fact_emissions /data/inputs /data/out/fact --partition-by fuente_datos_codigo anio

The master, resources and ``spark.checkpoint.dir`` come from the cluster's
configuration (spark-submit or spark-defaults), never from this module.
Loads take a warehouse folder instead of an output folder.
"""

from __future__ import annotations

import argparse
import sys

from huella import jobs
from huella.session import build_session

LOADS = ("full_load", "incremental_load")


def job_names() -> list[str]:
    """Jobs taking (spark, input_dir): the functions defined in :mod:`huella.jobs`."""
    helpers = ("emissions_fact", "activity_fact", "forecasts")
    return sorted(n for n in jobs.__all__ if callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                  and n not in helpers)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="huella", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input_dir", help="folder of the seven input tables")
    parser.add_argument("output", help="folder for the result (the warehouse, for loads)")
    parser.add_argument("--partition-by", nargs="*", default=[],
                        help="columns to partition the stored result by")
    parser.add_argument("--load-no", type=int, help="delivery for incremental_load")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"huella-{args.job}")
    if args.job == "full_load":
        jobs.full_load(spark, args.input_dir, args.output)
    elif args.job == "incremental_load":
        jobs.incremental_load(spark, args.input_dir, args.output, args.load_no)
    else:
        result = getattr(jobs, args.job)(spark, args.input_dir)
        writer = result.write.mode("overwrite")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
