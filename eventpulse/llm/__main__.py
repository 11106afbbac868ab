"""Apply one corpus operator to a data folder: ``python -m eventpulse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from eventpulse.llm import queries
from eventpulse.session import build_session, scratch_scope

JOBS = (
    queries.embedding_neighbours,
    queries.document_classes,
    queries.document_licenses,
    queries.document_quality,
    queries.document_toxicity,
    queries.packing_manifest,
    queries.document_secrets,
    queries.shared_passages,
    queries.benchmark_leaks,
    queries.repeated_bytes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="eventpulse.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new folder"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
