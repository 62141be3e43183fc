"""Command-line conversion of a wiki XML dump into the article table.

    python -m wikiframe.cli --inputPath DUMP --outputPath OUT
        [--outputFormat parquet|json] [--lang en] [--types Article,Category] [--test]
        [--onError fail|drop] [--quarantinePath PATH]
        [--s3-timeout-ms 500000] [--s3-max-connections 100]

The session comes from the environment (spark-submit or a local default).
Options are checked before anything is read; an invalid option exits with
status 1 after printing the usage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wikiframe.plans.convert import DEFAULT_SAMPLE, FORMATS, ON_ERROR, convert_dump
from wikiframe.session import RECOMMENDED_CONF
from wikiframe.sources.storage import S3A_MAX_CONNECTIONS, S3A_TIMEOUT_MS, configure_object_store


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wikiframe.cli", description="Convert a wiki XML dump into the article table.")
    p.add_argument("--inputPath", required=True, help="dump file (plain, .bz2, .gz), folder or glob; any Hadoop URI")
    p.add_argument("--outputPath", required=True, help="output folder; must not exist")
    p.add_argument("--outputFormat", default="parquet", choices=FORMATS)
    p.add_argument("--lang", default="en", help="language of the dump (markup keywords)")
    p.add_argument("--types", default="", help="comma-separated namespace labels to keep (default: all)")
    p.add_argument("--test", action="store_true", help=f"convert only the first {DEFAULT_SAMPLE} page records")
    p.add_argument("--onError", default="fail", choices=ON_ERROR)
    p.add_argument("--quarantinePath", default=None)
    p.add_argument("--s3-timeout-ms", type=int, default=S3A_TIMEOUT_MS)
    p.add_argument("--s3-max-connections", type=int, default=S3A_MAX_CONNECTIONS)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    try:
        args = parser().parse_args(argv)
    except SystemExit as e:
        return 1 if e.code else 0
    types = [t for t in args.types.split(",") if t]
    if spark is None:
        builder = SparkSession.builder.appName("wikiframe-convert")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    configure_object_store(spark, args.s3_timeout_ms, args.s3_max_connections)
    convert_dump(
        spark,
        args.inputPath,
        args.outputPath,
        output_format=args.outputFormat,
        lang=args.lang,
        types=types,
        sample=DEFAULT_SAMPLE if args.test else None,
        on_error=args.onError,
        quarantine_path=args.quarantinePath,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
