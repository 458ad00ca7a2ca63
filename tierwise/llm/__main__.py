"""Run one corpus query on a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierwise.llm.queries import QUERIES
from tierwise.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in `argv`, using the active Spark session or creating a new one."""
    parser = argparse.ArgumentParser("tierwise.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of tables"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="a new folder for the result; else its first rows are shown",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
