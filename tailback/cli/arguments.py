"""Argument parsing helpers shared by the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.sources.channels import (
    ConsoleChannel,
    KafkaChannel,
    LinesChannel,
    Sink,
    Source,
    TableChannel,
)

SOURCE_HELP = "table:PATH, lines:PATH or kafka://SERVERS/TOPIC"
SINK_HELP = "lines:PATH, kafka://SERVERS/TOPIC or console"
CHANNEL_HELP = "lines:PATH or kafka://SERVERS/TOPIC"


def add_command(
    commands, name: str, run: Callable[[SparkSession, Namespace], None], **paths: str
) -> ArgumentParser:
    """Add a subcommand with ``run``'s docstring as help text and a required option per path."""
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in paths.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def two_way_channel(address: str) -> LinesChannel | KafkaChannel:
    """Parse an address into a channel that can act as both a source and a sink."""
    scheme, location, options = _parse_address(address)
    servers, _, topic = location.removeprefix("//").partition("/")
    if scheme == "lines" and location:
        return LinesChannel(location, options)
    if scheme == "kafka" and servers and topic:
        return KafkaChannel(servers, topic, options)
    raise ArgumentTypeError(f"not the address of a suitable channel: {address}")


def source(address: str) -> Source:
    scheme, location, options = _parse_address(address)
    return (
        TableChannel(location, options)
        if scheme == "table" and location
        else two_way_channel(address)
    )


def sink(address: str) -> Sink:
    return ConsoleChannel() if address == "console" else two_way_channel(address)


def add_settings_arguments(parser: ArgumentParser, *sections: str) -> None:
    """Add an option such as ``--segment-slow-speed`` per field of these ``Settings`` sections."""
    for section in sections:
        defaults = getattr(DEFAULT_SETTINGS, section)
        group = parser.add_argument_group(
            f"{section} settings", defaults.__doc__.splitlines()[0]
        )
        for field in fields(defaults):
            group.add_argument(
                f"--{section}-{field.name}".replace("_", "-"),
                type=float if field.type is float else int,
                default=getattr(defaults, field.name),
                metavar="N",
                help="default: %(default)s",
            )


def settings_from_options(options: Namespace) -> Settings:
    """Return the default settings, overridden by any settings options the command defines."""
    sections = {}
    for section in fields(DEFAULT_SETTINGS):
        defaults = getattr(DEFAULT_SETTINGS, section.name)
        dests = {
            field.name: f"{section.name}_{field.name}" for field in fields(defaults)
        }
        overrides = {
            name: getattr(options, dest)
            for name, dest in dests.items()
            if dest in options
        }
        sections[section.name] = replace(defaults, **overrides)
    return Settings(**sections)


def _parse_address(address: str) -> tuple[str, str, dict[str, str]]:
    """Parse ``SCHEME:LOCATION[?KEY=VALUE&...]`` into a scheme, location and channel options."""
    scheme, _, rest = address.partition(":")
    location, _, query_string = rest.partition("?")
    return scheme, location, dict(parse_qsl(query_string))
