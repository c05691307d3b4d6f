"""Run one of the corpus queries and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from kerbline.llm.queries import QUERIES
from kerbline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="kerbline.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="folder of Parquet input tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
