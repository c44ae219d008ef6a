"""CLI for the corpus operators: ``python -m stayline.llm QUERY --data FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from stayline.llm import queries
from stayline.session import build_session

_OPTIONS = {
    "data_dir": (
        "--data",
        {
            "required": True,
            "help": "folder with documents.parquet and the other corpus tables",
        },
    ),
    "tokenizer_file": (
        "--tokenizer",
        {"help": "byte-level BPE file (default: $TOKENIZER_DIR/byte_bpe_50k.json)"},
    ),
    "ledger_dir": (
        "--ledger",
        {"help": "ledger to keep between runs (default: a new one, so all is scanned)"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stayline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("``", "")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--save", required=True, help="new folder for the result"
            )
            for parameter in list(inspect.signature(query).parameters)[1:]:
                flag, option_kwargs = _OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **option_kwargs)
    arguments = vars(parser.parse_args(argv))
    query = arguments.pop("query")
    output_dir = arguments.pop("save")
    query(build_session(), **arguments).write.parquet(output_dir)


if __name__ == "__main__":
    main()
