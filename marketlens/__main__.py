"""Run one job from the command line and print or save its result.

    python -m marketlens plans.revenue.daily_average_order_revenue_job /data/retail
    python -m marketlens plans.catalog.top_priced_products_job /data/retail --out /data/top
"""

from __future__ import annotations

import argparse
import importlib

from marketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function under marketlens, taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marketlens.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
