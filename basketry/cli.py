"""Run the grocery-basket jobs from a shell or a scheduler, one job per call."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basketry import commands
from basketry.errors import BasketryError
from basketry.plans.elt import run_elt
from basketry.plans.ingest import ingest
from basketry.plans.load import load_star
from basketry.plans.reports import rebuild_reports
from basketry.session import build_session
from basketry.streaming.arrivals import ingest_arrivals
from basketry.streaming.runner import run_available_now

ARGUMENTS = {
    "landing_folder": {"help": "folder in which CSV exports arrive"},
    "lake_folder": {"help": "folder of the Parquet lake"},
    "quarantine_folder": {"help": "folder that receives the faulty lines"},
    "store_folder": {"help": "a streaming job's folder, a warehouse's, or <lake>/raw"},
    "warehouse_name": {"help": "Spark database that holds the star schema"},
    "target_name": {"help": "Spark database to write to"},
    "build_id": {"help": "name of this build, such as its date; repeat it to resume"},
    "order_messages": {"help": "folder with Parquet files of order messages"},
    "line_messages": {"help": "folder with Parquet files of line messages"},
    "product_messages": {"help": "folder with Parquet files of product messages"},
    "ids": {"type": int, "nargs": "+"},
    "check": {"choices": commands.LAKE_CHECKS},
    "analyses": {
        "choices": commands.ANALYSES,
        "nargs": "+",
        "metavar": "analysis",
        "help": "any of: %(choices)s",
    },
    "model": {"choices": commands.MODELS},
    "--strict": {"action": "store_true", "help": "fail on a missing required value"},
    "--share": {
        "type": float,
        "default": 0.1,
        "help": "share of users (default: %(default)s)",
    },
    "--seed": {"type": int, "default": 0, "help": "another seed picks other users"},
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "ingest": (ingest, "landing_folder lake_folder"),
    "load": (load_star, "lake_folder warehouse_name --strict"),
    "report": (rebuild_reports, "warehouse_name"),
    "elt": (run_elt, "landing_folder lake_folder warehouse_name --strict"),
    "build": (commands.build, "lake_folder warehouse_name build_id --strict"),
    "merge-orders": (commands.upsert_orders, "warehouse_name order_messages"),
    "merge-lines": (commands.upsert_lines, "warehouse_name line_messages"),
    "refresh": (commands.refresh, "warehouse_name order_messages line_messages"),
    "version-products": (commands.version_products, "warehouse_name product_messages"),
    "user-orders": (commands.user_orders, "warehouse_name ids"),
    "order-lines": (commands.order_lines, "warehouse_name ids"),
    "analyze": (commands.analyze, "warehouse_name analyses"),
    "learn": (commands.learn, "warehouse_name model"),
    "sample": (commands.sample, "warehouse_name target_name --share --seed"),
    "check-lake": (commands.check_lake, "lake_folder check"),
    "bad-lines": (commands.list_bad_lines, "landing_folder quarantine_folder"),
    "infer-types": (commands.infer_types, "landing_folder"),
    "watch-landing": (ingest_arrivals, "landing_folder lake_folder"),
    "watch-lines": (commands.watch_lines, "store_folder line_messages"),
    "watch-percentages": (commands.watch_percentages, "store_folder line_messages"),
    "watch-hours": (commands.watch_hours, "store_folder order_messages"),
    "watch-users": (commands.watch_users, "store_folder order_messages"),
    "watch-matches": (
        commands.watch_matches,
        "store_folder line_messages order_messages",
    ),
    "watch-demand": (
        commands.watch_demand,
        "store_folder line_messages warehouse_name",
    ),
    "fold": (commands.fold, "warehouse_name"),
    "register-views": (commands.register_views, "warehouse_name"),
    "compact": (commands.compact, "store_folder"),
    "unused": (commands.list_unused, "store_folder"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show any DataFrame or start any stream writer it returns."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    handler, num_rows, follow, conf = (
        arguments.pop(name) for name in ("run", "rows", "follow", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    try:
        result = handler(build_session(dict(conf)), **arguments)
    except BasketryError as error:
        parser.exit(1, f"basketry: {error}\n")
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif isinstance(result, DataStreamWriter) and follow:
        result.start().awaitTermination()
    elif isinstance(result, DataStreamWriter):
        run_available_now(result)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep a watch command running once it has caught up",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
