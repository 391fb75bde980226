"""The command-line entry refuses bad arguments before starting Spark, and runs a job."""

import pytest

from forumlens import cli


def test_year_is_checked_first():
    with pytest.raises(ValueError):
        cli.main(["tag-month-posts", "/nowhere", "/nowhere/out", "--year", "twenty"])
    with pytest.raises(SystemExit):
        cli.main(["tag-month-answers", "/nowhere", "/nowhere/out"])


def test_upvote_ranking_job(spark, sf001, scratch):
    cli.main(["upvote-ranking", sf001, f"{scratch}/ranking"])
    lines = [r[0] for r in spark.read.text(f"{scratch}/ranking").collect()]
    counts = [int(line.split("\t")[0]) for line in lines]
    assert counts == sorted(counts, reverse=True) and len(lines) > 0


def test_raw_export_files(spark, sf001, scratch):
    # Write the export's lines out as a raw JSON-lines file, then run from it.
    lines = [r.line for r in spark.read.parquet(f"{sf001}/dump_lines.parquet").orderBy("src_file", "line_no").collect()]
    with open(f"{scratch}/export.jsonl", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    cli.main(["upvote-ranking", f"{scratch}/export.jsonl", f"{scratch}/from-raw", "--raw"])
    cli.main(["upvote-ranking", sf001, f"{scratch}/from-table"])
    raw = sorted(r[0] for r in spark.read.text(f"{scratch}/from-raw").collect())
    table = sorted(r[0] for r in spark.read.text(f"{scratch}/from-table").collect())
    assert raw == table and raw
