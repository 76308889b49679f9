"""Runs the daily chain for one processing day: ``python -m mobilog.plans.daily INPUT TABLES yyyy-MM-dd``."""

from __future__ import annotations

import argparse

from mobilog.plans.warehouse import daily_run
from mobilog.session import build_session
from mobilog.sources.tables import parse_day


def main(arguments: list[str] | None = None) -> None:
    """Write the day's tables and print how many rows each holds; exit with an error without a proper day."""
    parser = argparse.ArgumentParser(description="Run the daily chain for one processing day.")
    parser.add_argument("input", help="folder with the raw tables")
    parser.add_argument("tables", help="folder that the chain writes to")
    parser.add_argument("day", type=parse_day, help="processing day, yyyy-MM-dd")
    given = parser.parse_args(arguments)
    daily_run(build_session("mobilog-daily"), given.input, given.tables, given.day).show(truncate=False)


if __name__ == "__main__":
    main()
