"""Run a month-close job from the command line.

    python -m monthclose JOB DATA_FOLDER [--store PATH] [--output PATH] [--show N]

``JOB`` is any job of ``monthclose.plans`` (for example ``close_month_ledger``
or ``summarize_months``). The result is written as Parquet to ``--output``, or
its first ``--show`` rows are printed. Jobs that keep a table keep it in
``--store``, where the next call goes on. Spark settings come from the
environment (``spark-submit --conf ...``); ``spark.checkpoint.dir`` must name a
folder shared by the cluster for jobs that store tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from monthclose.plans import ledgers, orders, propensity, refunds, reserve, restatement, returns, streams, vat

MODULES = (orders, refunds, ledgers, restatement, returns, reserve, propensity, vat, streams)


def jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "data_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m monthclose", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", metavar="JOB", choices=sorted(available), help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("data_dir", help="folder holding json_orders.parquet, shop_orders.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--store", help="folder in which the job keeps its table from call to call")
    args = parser.parse_args(argv)
    if args.store and "store" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} keeps no table")

    spark = SparkSession.builder.appName(f"monthclose {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **({"store": args.store} if args.store else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
