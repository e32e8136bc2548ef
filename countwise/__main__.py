"""Command line: ``python -m countwise wordcount INPUT OUTPUT [--single-file] [--recursive]``.

Counts the tokens of the text files at INPUT and writes sorted count files to
the new folder OUTPUT.  Works the same under ``spark-submit``.  Any failure
raises, which gives a non-zero exit status.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from countwise.plans.jobs import word_count_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="countwise")
    commands = parser.add_subparsers(dest="command", required=True)
    wc = commands.add_parser("wordcount", help="count the tokens of text files into sorted count files")
    wc.add_argument("input", nargs="+", help="text files, folders or globs")
    wc.add_argument("output", help="new output folder")
    wc.add_argument("--single-file", action="store_true", help="write exactly one part file")
    wc.add_argument("--recursive", action="store_true", help="descend into sub-folders")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("countwise-wordcount").getOrCreate()
    word_count_job(spark, args.input, args.output, single_file=args.single_file, recursive=args.recursive)


if __name__ == "__main__":
    main()
