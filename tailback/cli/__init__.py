"""Command-line interface. See ``python -m tailback --help``."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tailback.cli import batch, live
from tailback.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tailback", description="Road congestion analytics on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    batch.add_commands(commands)
    stream_parser = commands.add_parser("stream", help="Run a live job.")
    live.add_commands(
        stream_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(build_session(f"tailback {options.command}", options.master), options)
