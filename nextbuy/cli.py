"""CLI that exposes each job in ``nextbuy.plans`` as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import TypeVar

import nextbuy
from nextbuy.config import DEFAULTS, PRODUCTS
from nextbuy.matching.scaling import range_scaler, standard_scaler
from nextbuy.plans import (
    deliverables,
    evaluation,
    exploration,
    feature_reports,
    features,
    loading,
    matching,
    modeling,
    scoring,
    snapshots,
    streams,
    upkeep,
    waits,
)
from nextbuy.session import build_session
from nextbuy.sources.schemas import SCHEMAS
from nextbuy.sources.tables import Inputs

# The flow's configuration, or one of the dataclasses nested in it.
Settings = TypeVar("Settings")

_JOB_MODULES = (
    loading,
    exploration,
    waits,
    snapshots,
    features,
    feature_reports,
    matching,
    modeling,
    evaluation,
    scoring,
    deliverables,
    upkeep,
    streams,
)
_TABLES = (*SCHEMAS, "orders", "scores")
_SCALERS = {"standard": standard_scaler, "range": range_scaler}


def _day(text: str) -> int | datetime.date:
    return (
        int(text) if text.lstrip("-").isdigit() else datetime.date.fromisoformat(text)
    )


def _scaler(text: str) -> Callable:
    if text not in _SCALERS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_SCALERS)}")
    return _SCALERS[text]


# Argparse options for each job parameter other than the flow's configuration.
_JOB_OPTIONS = {
    "output": {"help": "folder that the job writes its files to"},
    "file": {"help": "CSV file that the job writes, replacing an earlier one"},
    "n_buckets": {
        "type": int,
        "help": "buckets per customer table; default: shuffle partitions",
    },
    "model_dir": {"help": "folder that the model is saved to or loaded from"},
    "text_keys": {
        "action": "store_true",
        "help": "read customer numbers in CSV files as text",
    },
    "every": {"help": "keep the stream running at this interval, such as '1 minute'"},
    "cutoffs": {
        "type": _day,
        "nargs": "+",
        "help": "day numbers, or dates for a dated log",
    },
    "delivery": {
        "type": int,
        "help": "take the whole log as the delivery with this number",
    },
    "rewrite": {
        "action": "store_true",
        "help": "recompute cutoffs that are already stored",
    },
    "columns": {"nargs": "+", "help": "numeric columns to compare"},
    "scaler": {"type": _scaler, "help": "standard or range"},
    "k": {"type": int, "help": "controls per target"},
    "n_probes": {"type": int, "help": "cells searched per vector"},
    "tolerance": {
        "type": float,
        "help": "how many times the least distance is near enough",
    },
    "sure_share": {
        "type": float,
        "help": "share of the targets that must be near enough",
    },
    "n_folds": {"type": int, "help": "number of folds"},
    "n_settings": {"type": int, "help": "number of settings to draw"},
    "space": {"type": json.loads, "help": "JSON with a list of values per setting"},
    "key_column": {"help": "column of the scores that holds the customer number"},
    "score_column": {"help": "column that holds the score"},
    "label_column": {"help": "column that holds the outcome, if there is one"},
}


@dataclasses.dataclass(frozen=True)
class CommandLine:
    """CLI with one subcommand per public function in ``modules``.

    ``options`` maps job parameters to argparse options. ``tables`` lists the inputs whose paths
    and column names can be overridden.
    """

    program: str
    description: str
    modules: Sequence[ModuleType]
    options: Mapping[str, dict]
    tables: Sequence[str] = ()

    def jobs(self) -> dict[str, Callable]:
        """Return all job functions, keyed by name."""
        return {
            name: function
            for module in self.modules
            for name, function in vars(module).items()
            if inspect.isfunction(function)
            and function.__module__ == module.__name__
            and not name.startswith("_")
        }

    def build_parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(self.program, description=self.description)
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
        for name, job in self.jobs().items():
            job_doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=job_doc.splitlines()[0], description=job_doc
            )
            self._add_common_options(subparser)
            for param in _get_job_parameters(job):
                if param.name == "config":
                    _add_config_options(
                        subparser.add_argument_group("flow parameters"), DEFAULTS
                    )
                else:
                    option = self.options[param.name]
                    subparser.add_argument(
                        _to_cli_flag(param.name), default=param.default, **option
                    )
        return parser

    def main(self, argv: Sequence[str] | None = None) -> None:
        parser = self.build_parser()
        args = parser.parse_args(argv)
        job = self.jobs()[args.job]
        param_names = [param.name for param in _get_job_parameters(job)]
        if "config" in param_names:
            try:
                args.config = _read_config(args, DEFAULTS)
            except ValueError as error:
                parser.error(str(error))

        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("nextbuy").setLevel(logging.INFO)
        spark = build_session(args.master)
        inputs = self._inputs(args) if self.tables else args.data_dir
        result_df = job(
            spark, inputs, **{name: getattr(args, name) for name in param_names}
        )
        if args.result:
            result_df.write.parquet(args.result)
            result_df = spark.read.parquet(args.result)
        if args.show:
            result_df.show(args.show, truncate=False)

    def _add_common_options(self, parser: argparse.ArgumentParser) -> None:
        parser.add_argument(
            "data_dir", help="folder with the input tables under their names"
        )
        parser.add_argument(
            "--result", help="new folder to store the result in, as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if self.tables:
            help_text = "NAME=PATH: read this input from its own path; may be repeated"
            parser.add_argument(
                "--table", type=self._table_path, action="append", help=help_text
            )
            help_text = "[TABLE.]NAME=OWN: your own name, or position from 0, of a column; repeatable"
            parser.add_argument(
                "--column", type=self._own_column, action="append", help=help_text
            )

    def _inputs(self, args: argparse.Namespace) -> Inputs:
        column_mappings = defaultdict(dict)
        for tables, name, source_column in args.column or []:
            for table in tables:
                column_mappings[table][name] = source_column
        return Inputs(args.data_dir, dict(args.table or []), column_mappings)

    def _own_column(self, text: str) -> tuple[list[str], str, str | int]:
        """Parse a column mapping; an unqualified name applies to every table with that column."""
        column, _, source_column = text.partition("=")
        table, _, name = column.rpartition(".")
        tables = [
            tbl for tbl in SCHEMAS if name in SCHEMAS[tbl].names and table in ("", tbl)
        ]
        if not tables or not source_column:
            raise argparse.ArgumentTypeError(
                f"give [TABLE.]NAME=OWN; no input has {column!r}"
            )
        return (
            tables,
            name,
            int(source_column) if source_column.isdigit() else source_column,
        )

    def _table_path(self, text: str) -> tuple[str, str]:
        name, _, path = text.partition("=")
        if name not in self.tables or not path:
            raise argparse.ArgumentTypeError(
                f"give NAME=PATH for one of {', '.join(self.tables)}"
            )
        return name, path


COMMAND_LINE = CommandLine(
    "nextbuy", nextbuy.__doc__, _JOB_MODULES, _JOB_OPTIONS, _TABLES
)
main = COMMAND_LINE.main


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_config_options(group, defaults: Settings) -> None:
    for field in dataclasses.fields(defaults):
        default = getattr(defaults, field.name)
        if dataclasses.is_dataclass(default):
            _add_config_options(group, default)
        elif isinstance(default, bool):
            group.add_argument(_to_cli_flag(field.name), action="store_true")
        else:
            group.add_argument(
                _to_cli_flag(field.name),
                type=int if default is None else type(default),
                default=default,
                choices=PRODUCTS if field.name == "product" else None,
                help="default: %(default)s",
            )


def _read_config(args: argparse.Namespace, defaults: Settings) -> Settings:
    values = {}
    for field in dataclasses.fields(defaults):
        default = getattr(defaults, field.name)
        if dataclasses.is_dataclass(default):
            values[field.name] = _read_config(args, default)
        else:
            values[field.name] = getattr(args, field.name)
    return dataclasses.replace(defaults, **values)
