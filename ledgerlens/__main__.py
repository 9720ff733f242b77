"""Command line: python -m ledgerlens <command> <tables_dir> [options].

Commands:
  reconcile   run and store a reconciliation; print the summary
  summary     print the latest stored run's summary
  export      write the final findings as quoted CSV to --out
  stream      process newly landed lines from --landing, keeping state in --state
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("command", choices=["reconcile", "reconcile-csv", "summary", "export", "stream"])
    parser.add_argument("tables_dir", help="folder holding landed_files, ledger_lines, bank_lines; for reconcile-csv, CSV files in ledger/ and bank/")
    parser.add_argument("--period", default="2025-01")
    parser.add_argument("--all-types", action="store_true",
                        help="keep unmatched settlements and amount mismatches (primary filter off)")
    parser.add_argument("--out", help="export folder")
    parser.add_argument("--landing", help="landing folder of arriving line files (stream)")
    parser.add_argument("--state", help="state folder of the continuous jobs (stream)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlens-{args.command}").getOrCreate()
    from ledgerlens.plans import jobs

    if args.command == "reconcile":
        findings = jobs.reconcile(spark, args.tables_dir, period=args.period,
                                  primary_only=not args.all_types)
        print(f"{findings.count()} findings stored")
        _print_summary(jobs.saved_run(spark))
    elif args.command == "reconcile-csv":
        findings = jobs.reconcile_csv_files(spark, f"{args.tables_dir}/ledger", f"{args.tables_dir}/bank",
                                            period=args.period, primary_only=not args.all_types)
        print(f"{findings.count()} findings stored")
    elif args.command == "summary":
        _print_summary(jobs.saved_run(spark))
    elif args.command == "export":
        if not args.out:
            parser.error("export needs --out")
        rows = jobs.export_report_csv(spark, args.tables_dir, path=args.out)
        print(f"{rows.count()} findings written to {args.out}")
    else:
        if not (args.landing and args.state):
            parser.error("stream needs --landing and --state")
        from ledgerlens.streaming.runner import run_stream

        live = run_stream(spark, args.landing, f"{args.tables_dir}/landed_files.parquet", args.state)
        print(f"{live.match_status().count()} pairs, {live.duplicate_findings().count()} duplicates, "
              f"{live.orphan_findings().count()} orphan refunds")


def _print_summary(df) -> None:
    row = df.collect()[0].asDict()
    print(json.dumps(row, default=str, indent=2))


if __name__ == "__main__":
    main()
