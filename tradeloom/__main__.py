"""Run the whole trade-panel job from the command line.

    python -m tradeloom TABLES_DIR OUT_DIR [--years 2000-2023] [--reporters all]
        [--partners all] [--keep-codes] [--gravity distw_harmonic,contig,comlang_off]
        [--format parquet|csv] [--no-merge]

Run it wherever PySpark can create a session; the master, memory and
checkpoint folder come from the Spark configuration of the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tradeloom.operators.gravity import DEFAULT_GRAVITY_VARIABLES
from tradeloom.plans.options import PanelOptions
from tradeloom.plans.run import run_trade_panel


def _years(text: str | None):
    if text is None:
        return None
    out: list[int] = []
    for part in text.split(","):
        if "-" in part:
            a, b = part.split("-")
            out += list(range(int(a), int(b) + 1))
        else:
            out.append(int(part))
    return tuple(sorted(set(out)))


def _codes(text: str | None):
    if text is None or text == "all":
        return None
    return tuple(c.strip() for c in text.split(",") if c.strip())


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tradeloom", description="Build and report a bilateral trade panel.")
    ap.add_argument("tables_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--years", help="e.g. 2000-2023 or 2015,2016")
    ap.add_argument("--reporters", default="all")
    ap.add_argument("--partners", default="all")
    ap.add_argument("--keep-codes", action="store_true")
    ap.add_argument("--gravity", default=",".join(DEFAULT_GRAVITY_VARIABLES), help="attribute list or 'all'")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    ap.add_argument("--no-merge", action="store_true")
    args = ap.parse_args(argv)
    gravity = "all" if args.gravity == "all" else tuple(args.gravity.split(","))
    options = PanelOptions(
        years=_years(args.years),
        reporters=_codes(args.reporters),
        partners=_codes(args.partners),
        keep_codes=args.keep_codes,
        gravity_variables=gravity,
        merge=not args.no_merge,
    )
    spark = SparkSession.builder.appName("tradeloom").getOrCreate()
    run_trade_panel(spark, args.tables_dir, args.out_dir, options, args.format)


if __name__ == "__main__":
    main()
