"""Command declaration and settings parsing.

Precedence, from highest to lowest: command-line options, the command's table in the settings
file, the file's top-level keys, then option defaults. Lists in the file are treated as
comma-separated values.
"""

from __future__ import annotations

import inspect
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

REQUIRED = object()

Action = Callable[[SparkSession, Namespace], DataFrame | None]


class SettingsError(ValueError):
    """Raised when settings are valid individually but not in combination."""


@dataclass(frozen=True)
class Option:
    """A setting: ``--name`` on the command line, ``name`` in a settings file."""

    name: str
    help: str
    default: object = REQUIRED
    type: Callable[[str], object] = str

    def optional(self) -> Option:
        """Return an optional version of this option, defaulting to None if it was required."""
        return replace(self, default=None) if self.default is REQUIRED else self


@dataclass(frozen=True)
class Command:
    """A named subcommand that runs a job. The first line of the action's docstring is its help text."""

    name: str
    run: Action
    options: Sequence[Option]


def command(name: str, *options: Option, show: int = 0) -> Callable[[Action], Command]:
    """Decorate a function as a command that prints ``show`` rows of its result by default.

    If options share a name, the last one takes precedence.
    """
    show_option = Option(
        "show", "how many rows of the job's table to print at the end", show, int
    )
    options_by_name = {option.name: option for option in (*options, show_option)}
    return lambda action: Command(name, action, tuple(options_by_name.values()))


def positive(numeric_type: Callable[[str], float]) -> Callable[[str], float]:
    """Return an argparse type that accepts only numbers greater than zero."""

    def positive_number(text: str) -> float:
        if not (number := numeric_type(text)) > 0:
            raise ValueError(text)
        return number

    return positive_number


def one_of(*choices: str) -> Callable[[str], str]:
    """Return an argparse type that accepts only the given choices."""

    def validate_choice(text: str) -> str:
        if text not in choices:
            raise ArgumentTypeError(f"choose from {', '.join(choices)}")
        return text

    return validate_choice


def parse_settings(
    commands: Mapping[str, Command], argv: Sequence[str] | None
) -> Namespace:
    """Parse the selected ``command`` and its settings. Exit with a usage message if any are missing or invalid."""
    file_parser = ArgumentParser(prog="moodline", add_help=False, allow_abbrev=False)
    file_parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file with values for the options"
    )
    path = file_parser.parse_known_args(argv)[0].settings
    try:
        file_settings = (
            tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        file_parser.error(f"cannot read {path}: {error}")
    if unknown_keys := _find_unknown_keys(file_settings, commands):
        file_parser.error(f"unknown settings in {path}: {', '.join(unknown_keys)}")

    parser = ArgumentParser(
        prog="moodline",
        description="Analytics for streams of short social posts, on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    global_settings = {
        key: value
        for key, value in file_settings.items()
        if not isinstance(value, dict)
    }
    for name, cmd in commands.items():
        doc = inspect.getdoc(cmd.run)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, parents=[file_parser]
        )
        command_settings = global_settings | file_settings.get(name, {})
        for option in cmd.options:
            _add_option(
                subparser, option, command_settings.get(option.name, option.default)
            )
    return parser.parse_args(argv)


def _find_unknown_keys(
    file_settings: Mapping[str, object], commands: Mapping[str, Command]
) -> list[str]:
    keys_by_command = {
        name: {option.name for option in cmd.options} for name, cmd in commands.items()
    }
    unknown_keys = []
    for key, value in file_settings.items():
        if isinstance(value, dict):
            unknown_keys += [
                f"{key}.{name}"
                for name in value
                if name not in keys_by_command.get(key, ())
            ]
        elif not any(key in names for names in keys_by_command.values()):
            unknown_keys.append(key)
    return unknown_keys


def _add_option(parser: ArgumentParser, option: Option, default: object) -> None:
    flag = f"--{option.name}"
    if option.type is bool:
        parser.add_argument(
            flag, help=option.help, action=BooleanOptionalAction, default=default
        )
    elif default is REQUIRED or default is None:
        parser.add_argument(
            flag, help=option.help, type=option.type, required=default is REQUIRED
        )
    else:
        # Pass the default as a string so argparse converts and validates it like a command-line value.
        text = (
            ",".join(map(str, default)) if isinstance(default, list) else str(default)
        )
        parser.add_argument(
            flag,
            help=f"{option.help} (default: %(default)s)",
            type=option.type,
            default=text,
        )
