"""Run a ready-made corpus query over a folder of Parquet tables and write its result."""

import argparse

from gaugeloom.llm.queries import QUERIES
from gaugeloom.session import build_session

if __name__ == "__main__":
    by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m gaugeloom.llm", description=__doc__
    )
    parser.add_argument("query", choices=by_name)
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    by_name[options.query](build_session(), options.tables).write.parquet(
        options.output
    )
