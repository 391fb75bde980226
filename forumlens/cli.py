"""Command-line entry for the whole jobs over the raw export.

    spark-submit forumlens/cli.py upvote-ranking   TABLES_DIR OUTPUT
    spark-submit forumlens/cli.py tag-month-posts  TABLES_DIR OUTPUT --year 2014 [--files 4]
    spark-submit forumlens/cli.py tag-month-answers TABLES_DIR OUTPUT --year 2014
    spark-submit forumlens/cli.py thank-you        TABLES_DIR OUTPUT [--pattern REGEX]
    spark-submit forumlens/cli.py split-export     TABLES_DIR OUTPUT

TABLES_DIR holds the ``dump_lines`` table, or with ``--raw`` names the raw
JSON-lines export files themselves. Text outputs are
``key<TAB>value`` lines in a new folder; an existing folder is an error. The
year is checked before any Spark work starts.
"""

from __future__ import annotations

import argparse

from forumlens.functions import require_year
from forumlens.functions.text import THANK_YOU


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forumlens")
    parser.add_argument("job", choices=["upvote-ranking", "tag-month-posts", "tag-month-answers", "thank-you", "split-export"])
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--year")
    parser.add_argument("--files", type=int, default=4)
    parser.add_argument("--pattern", default=THANK_YOU)
    parser.add_argument("--raw", action="store_true", help="TABLES_DIR names raw JSON-lines export files")
    args = parser.parse_args(argv)
    year = None
    if args.job in ("tag-month-posts", "tag-month-answers"):
        if args.year is None:
            parser.error("--year is required for this job")
        year = require_year(args.year)

    from pyspark.sql import SparkSession

    from forumlens.plans import dump_jobs as DJ
    from forumlens.session import build_session
    from forumlens.sources.dump import read_export_lines
    from forumlens.sources.tables import read_dump_lines
    from forumlens.sources.text_results import write_results

    started_here = SparkSession.getActiveSession() is None
    spark = build_session()
    lines = read_export_lines(spark, args.tables_dir) if args.raw else read_dump_lines(spark, args.tables_dir)
    if args.job == "upvote-ranking":
        DJ.write_upvote_ranking(DJ.upvote_ranking_from_dump(lines), args.output)
    elif args.job == "tag-month-posts":
        DJ.write_tag_series(DJ.tag_month_posts_from_dump(lines, year), args.output, "n_posts", args.files)
    elif args.job == "tag-month-answers":
        DJ.write_results_ordered(DJ.tag_month_answers_from_dump(lines, year), args.output)
    elif args.job == "thank-you":
        write_results(DJ.thank_you_comments_from_dump(lines, args.pattern), args.output, ["comment_id"], "text")
    else:
        DJ.write_entity_tables(lines, args.output)
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
