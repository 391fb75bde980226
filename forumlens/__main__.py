"""``python -m forumlens JOB TABLES_DIR OUTPUT ...``: the command-line entry."""

from forumlens.cli import main

main()
