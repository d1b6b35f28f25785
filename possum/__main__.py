"""Command line for the jobs: ``python -m possum <command> ...``.

    build    DATA_DIR WAREHOUSE [--csv]             nine-step build with run log
    stream   SOURCE_DIR STATE_DIR [--csv] [--glob G] [--exports DIR] [--replay]
    baskets  DATA_DIR OUT_DIR [--csv] [--expected-pairs CSV] [--expected-summary JSON]
                                                    basket pair export job; exit 1 if results differ from expected ones
    report   DATA_DIR MANIFEST_JSON                 every contract check, then exit 1 if any failed
    verify   DATA_DIR WAREHOUSE [--csv] [--expected JSON]
                                                    check what a build published; exit 1 if any check failed

The Spark session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from possum.session import configure


def _build(spark, args) -> int:
    from possum.plans import build

    fmt = "csv" if args.csv else "parquet"
    run_id = build.run_build(spark, args.warehouse, build.raw_inputs(args.data_dir, fmt), fmt=fmt)
    build.step_report(spark, args.warehouse, run_id).orderBy("step_order").show(truncate=False)
    return 0


def _stream(spark, args) -> int:
    from possum.streaming.job import EventStream, export_stream_outputs

    stream = EventStream(spark, args.source_dir, args.state_dir, file_format="csv" if args.csv else "parquet",
                         glob=args.glob)
    stream = stream.replay() if args.replay else stream.run()
    if args.exports:
        export_stream_outputs(stream, args.exports)
    stream.summary().show(truncate=False)
    return 0


def _baskets(spark, args) -> int:
    from possum.plans.basket_job import pair_differences, run_basket_job, summary_differences
    from possum.sources.exports import export_csv
    from possum.sources.tables import scan_csv_strings

    files = run_basket_job(spark, args.data_dir, args.out_dir, "csv" if args.csv else "parquet")
    for name, path in files.items():
        print(f"{name}: {path}")
    failed = False
    if args.expected_pairs:
        found = pair_differences(spark, files, args.expected_pairs)
        path = export_csv(found, f"{files['pairs'].rpartition('/')[0]}/pair_differences.csv", ["item_a", "item_b"])
        count = scan_csv_strings(spark, [path]).count()
        print(f"{count} pairs differ from {args.expected_pairs}: {path}", file=sys.stderr if count else sys.stdout)
        failed |= count > 0
    if args.expected_summary:
        for metric, (expected, actual) in summary_differences(spark, files, args.expected_summary).items():
            print(f"{metric}: expected {expected}, got {actual}", file=sys.stderr)
            failed = True
    return int(failed)


def _report(spark, args) -> int:
    from possum.operators.contracts import ContractViolation, enforce
    from possum.plans.contracts import data_contract_report
    from possum.sources.tables import read_count_manifest

    report = data_contract_report(spark, args.data_dir, read_count_manifest(spark, args.manifest))
    try:
        rows = enforce(report)
    except ContractViolation as failed:
        print(f"FAILED: {failed}", file=sys.stderr)
        return 1
    print(f"{len(rows)} checks passed")
    return 0


def _verify(spark, args) -> int:
    from possum.plans.build import input_counts, raw_inputs
    from possum.plans.verify import verify_build
    from possum.sources.tables import read_count_manifest

    fmt = "csv" if args.csv else "parquet"
    expected = input_counts(spark, raw_inputs(args.data_dir, fmt), fmt)
    if args.expected:
        expected.update((r.table_name, r.expected_rows) for r in read_count_manifest(spark, args.expected).collect())
    rows = verify_build(spark, args.warehouse, expected).collect()
    for r in rows:
        if not r.passed:
            print(f"FAILED {r.check_name}: expected {r.expected}, got {r.actual}", file=sys.stderr)
    print(f"{sum(r.passed for r in rows)} of {len(rows)} checks passed")
    return int(not all(r.passed for r in rows))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="possum")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("build")
    p.add_argument("data_dir")
    p.add_argument("warehouse")
    p.add_argument("--csv", action="store_true")
    p.set_defaults(func=_build)
    p = sub.add_parser("stream")
    p.add_argument("source_dir")
    p.add_argument("state_dir")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--glob")
    p.add_argument("--exports")
    p.add_argument("--replay", action="store_true")
    p.set_defaults(func=_stream)
    p = sub.add_parser("baskets")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--expected-pairs")
    p.add_argument("--expected-summary")
    p.set_defaults(func=_baskets)
    p = sub.add_parser("report")
    p.add_argument("data_dir")
    p.add_argument("manifest")
    p.set_defaults(func=_report)
    p = sub.add_parser("verify")
    p.add_argument("data_dir")
    p.add_argument("warehouse")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--expected")
    p.set_defaults(func=_verify)
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"possum-{args.command}").getOrCreate())
    return args.func(spark, args)


if __name__ == "__main__":
    sys.exit(main())
