"""Command-line interface: one subcommand per named query, with options derived from the query's parameters."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from stayline.models.candidates import MODEL_KINDS
from stayline.operators.attendance import WINDOW_DAYS
from stayline.plans.catalogue import discover_queries
from stayline.schemas import MissingColumnsError
from stayline.session import build_session
from stayline.settings import DEFAULT_SETTINGS, AuditSettings

_SETTINGS = {
    "threshold": "churn probability in percent from which a member is listed",
    "save_rate": "share of the watchlist that the club expects to keep",
    "months": "horizon of the long-term figures",
    "test_size": "share of each class held out of training",
    "seed": "seed of the holdout and the folds",
    "drivers_per_member": "features that explain each member's risk",
    "macro_drivers": "features that are named for the whole club",
}


def _query_options(today: date) -> dict[str, tuple[str, dict]]:
    """Map each supported query parameter to its CLI flag and ``add_argument`` keyword arguments."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    datetime_kwargs = {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "required": True,
    }
    last_labelled_day = today - timedelta(days=WINDOW_DAYS)
    return {
        "data_dir": (
            "--data",
            {
                "required": True,
                "help": "folder with the input tables, or the object store",
            },
        ),
        "output_dir": (
            "--out",
            {"required": True, "help": "folder for the job's tables and files"},
        ),
        "store_dir": (
            "--store",
            {"help": "object store to write into (default: OUT/store)"},
        ),
        "day": (
            "--day",
            {**date_kwargs, "default": today, "help": "run date (default: today)"},
        ),
        "snapshot_day": (
            "--snapshot-day",
            {
                **date_kwargs,
                "default": last_labelled_day,
                "help": "default: 30 days ago",
            },
        ),
        "first_month": (
            "--first-month",
            {**date_kwargs, "required": True, "help": "any day of the first month"},
        ),
        "last_month": (
            "--last-month",
            {
                **date_kwargs,
                "default": last_labelled_day,
                "help": "any day of the last month",
            },
        ),
        "complete_until": (
            "--complete-until",
            {**date_kwargs, "default": None, "help": "all earlier visits have arrived"},
        ),
        "close": (
            "--close",
            {
                "action": "store_true",
                "help": "store the alerts due by --complete-until for good",
            },
        ),
        "started_at": (
            "--started-at",
            {**datetime_kwargs, "help": "when the incident began"},
        ),
        "discovered_at": (
            "--discovered-at",
            {**datetime_kwargs, "help": "when it was discovered and ended"},
        ),
        "places": (
            "--outputs",
            {
                "nargs": "+",
                "required": True,
                "help": "folders that earlier runs wrote to",
            },
        ),
        "client": ("--client", {"help": "the one client to audit"}),
        "filename": (
            "--file",
            {"help": "name of the upload to audit (default: the newest)"},
        ),
        "model_name": (
            "--model",
            {
                "choices": list(MODEL_KINDS),
                "help": "kind of stored model (default: logistic)",
            },
        ),
        "full_grid": (
            "--full-grid",
            {
                "action": "store_true",
                "help": "tune trees over 81 settings instead of 8",
            },
        ),
        "files_per_batch": (
            "--files-per-batch",
            {"type": int, "help": "work off a backlog in steps of this size"},
        ),
        "every": (
            "--every",
            {
                "metavar": "INTERVAL",
                "help": "keep running, for example every '5 minutes'",
            },
        ),
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="stayline", description="Churn analytics for membership businesses."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    options = _query_options(date.today())
    for name, query in discover_queries().items():
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(query).parameters)[1:]:
            if parameter == "settings":
                _add_settings_arguments(subparser)
            else:
                flag, kwargs = options[parameter]
                subparser.add_argument(flag, dest=parameter, **kwargs)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _add_settings_arguments(subparser: argparse.ArgumentParser) -> None:
    for name, help_text in _SETTINGS.items():
        default = getattr(DEFAULT_SETTINGS, name)
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            help=f"{help_text} (default: {default})",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and either print its first rows or save the full result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    query = discover_queries()[args.pop("query")]
    save_path = args.pop("save", None)
    num_rows = args.pop("show")
    if overrides := {name: args.pop(name) for name in _SETTINGS if name in args}:
        try:
            args["settings"] = AuditSettings(**overrides)
        except ValueError as error:
            parser.error(str(error))
    try:
        result = query(build_session(), **args)
    except (MissingColumnsError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"stayline: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
