"""Command-line entry for the report export, for ``spark-submit``.

    spark-submit --py-files countwise.zip countwise/cli.py export \\
        --input s3a://drop/2019/ --input-format lines \\
        --destination s3a://reports/incidents/2019 --files 4

The input is read in place from any Hadoop URI; the reports are written by
the executors straight to the destination URI.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from countwise.plans.suite import export_landed_lines, export_reports
from countwise.sources.archives import read_archives, zip_fact_rows
from countwise.sources.csv import read_fact_csv
from countwise.sources.lines import read_numbered_lines
from countwise.tables import FACT_COLUMNS

FORMATS = ("parquet", "csv", "lines", "zip")


def _input_format(path: str, given: str | None) -> str:
    if given:
        return given
    lowered = path.rstrip("/").lower()
    for suffix, fmt in ((".zip", "zip"), (".csv", "csv"), (".parquet", "parquet")):
        if lowered.endswith(suffix):
            return fmt
    return "parquet"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countwise", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    export = commands.add_parser("export", help="export every report as CSV and Parquet folders")
    export.add_argument("--input", required=True, help="file, folder or glob; any Hadoop URI")
    export.add_argument("--input-format", choices=FORMATS,
                        help="parquet fact table, standard csv, landed csv lines, or zip archives "
                             "(default: from the path's extension, else parquet)")
    export.add_argument("--name-filter",
                        help="read only files whose names match this glob, e.g. '*.csv' (csv and lines input)")
    export.add_argument("--destination", required=True, help="folder URI for the report folders")
    export.add_argument("--publish-to", help="second folder URI that gets the same reports from the same scan")
    export.add_argument("--files", type=int, default=1, help="CSV files per report (default 1)")
    export.add_argument("--overwrite", action="store_true", help="replace existing report folders")
    export.add_argument("--resume", action="store_true",
                        help="keep folders a previous run completed and redo the rest")
    return parser


def run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fmt = _input_format(args.input, args.input_format)
    if fmt == "lines":
        lines = read_numbered_lines(spark, args.input, args.name_filter)
        return export_landed_lines(
            spark, lines, args.destination, args.files, args.overwrite, resume=args.resume,
            publish_to=args.publish_to,
        )
    if fmt == "zip":
        facts = zip_fact_rows(read_archives(spark, args.input)).select(*FACT_COLUMNS)
    elif fmt == "csv":
        facts = read_fact_csv(spark, args.input, name_filter=args.name_filter)
    else:
        facts = spark.read.parquet(args.input).select(*FACT_COLUMNS)
    return export_reports(
        spark, facts, args.destination, files=args.files, overwrite=args.overwrite, resume=args.resume,
        publish_to=args.publish_to,
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    session = spark or SparkSession.builder.appName("countwise-export").getOrCreate()
    counts = run_export(session, args).orderBy("report", "format")
    for row in counts.collect():
        print(f"{row.report}\t{row.format}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
