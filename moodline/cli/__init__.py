"""Command-line interface with one subcommand per job, configured through options or a TOML file."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodline.cli import batch, streams
from moodline.cli.settings import SettingsError, parse_settings
from moodline.session import build_session

COMMANDS = {command.name: command for command in (*streams.COMMANDS, *batch.COMMANDS)}


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame | None:
    """Run a command in an existing Spark session and return its result DataFrame, if any."""
    return _run_command(spark, parse_settings(COMMANDS, argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the settings, then start a Spark session and run the command."""
    settings = parse_settings(COMMANDS, argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    with build_session(f"moodline {settings.command}") as spark:
        try:
            _run_command(spark, settings)
        except (SettingsError, FileNotFoundError) as error:
            raise SystemExit(f"moodline {settings.command}: error: {error}") from error


def _run_command(spark: SparkSession, settings: Namespace) -> DataFrame | None:
    result = COMMANDS[settings.command].run(spark, settings)
    if result is not None and settings.show:
        result.show(settings.show)
    return result
