"""Command-line interface: ``python -m earmark publish | reconcile | query | list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from earmark.plans.publish import JoinFanOutError, publish
from earmark.preparation.sessions import SessionFilter
from earmark.quality.reconcile import reconcile
from earmark.registry import all_queries
from earmark.schema import MART_NAMES
from earmark.session import get_session
from earmark.sources.mart_store import MartStore

log = logging.getLogger("earmark")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (JoinFanOutError, ValueError) as error:
        log.error("%s", error)
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earmark", description="Engagement analytics for books and audiobooks."
    )
    subparsers = parser.add_subparsers(required=True)

    publish_cmd = subparsers.add_parser(
        "publish", help="build the marts from the two exports"
    )
    publish_cmd.set_defaults(command=_publish)
    publish_cmd.add_argument(
        "--sessions", required=True, help="Parquet path of the session log"
    )
    publish_cmd.add_argument(
        "--titles", required=True, help="Parquet path of the catalog"
    )
    publish_cmd.add_argument(
        "--output-root", help="folder for the marts; without it none is written"
    )
    publish_cmd.add_argument(
        "--from", dest="start_date", metavar="DATE", help="first business date to count"
    )
    publish_cmd.add_argument(
        "--to", dest="end_date", metavar="DATE", help="last business date to count"
    )
    publish_cmd.add_argument(
        "--geo", type=_validate_text_argument, help="the one geography to count"
    )
    publish_cmd.add_argument(
        "--marts",
        nargs="*",
        choices=MART_NAMES,
        default=MART_NAMES,
        help="the marts to replace",
    )
    publish_cmd.add_argument(
        "--strict-dates",
        action="store_true",
        help="fail on a business date that cannot be read",
    )
    publish_cmd.add_argument(
        "--diagnostics",
        action="store_true",
        help="audit each stage; stop if the join adds rows",
    )
    publish_cmd.add_argument(
        "--distributions",
        nargs="*",
        default=(),
        metavar="COLUMN",
        help="columns, or genre, to report on",
    )
    publish_cmd.add_argument(
        "--analytics",
        action="store_true",
        help="report on content types, weekdays and geographies",
    )
    publish_cmd.add_argument(
        "--report-root", help="folder that keeps the logged reports as tables"
    )
    publish_cmd.add_argument(
        "--run-id",
        help="name of this run; a retry under the same name keeps the finished marts",
    )

    reconcile_cmd = subparsers.add_parser(
        "reconcile", help="check that stored marts come from the same run"
    )
    reconcile_cmd.set_defaults(command=_reconcile)
    reconcile_cmd.add_argument("output_root", help="folder of the marts")

    query_cmd = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_cmd.set_defaults(command=_query)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query_cmd.add_argument(
        "data_dir",
        help="folder with sessions.parquet, titles.parquet and, if needed, the feeds",
    )
    query_cmd.add_argument(
        "--output-root", help="folder for the tables that the query itself stores"
    )
    query_cmd.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder, not to the screen",
    )
    query_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _validate_text_argument(value: str) -> str:
    """Reject text mis-encoded by spark-submit. As a filter it would match no rows and publish empty marts."""
    if "??" in value or "\N{REPLACEMENT CHARACTER}" in value:
        raise argparse.ArgumentTypeError(
            f"{value!r} looks garbled; submit the job under a UTF-8 locale"
        )
    return value


def _publish(arguments: argparse.Namespace) -> int:
    session_filter = SessionFilter(
        arguments.start_date, arguments.end_date, arguments.geo
    )
    publish(
        get_session("earmark publish"),
        arguments.sessions,
        arguments.titles,
        arguments.output_root,
        session_filter=session_filter,
        marts=arguments.marts,
        strict_dates=arguments.strict_dates,
        diagnostics=arguments.diagnostics,
        distributions=arguments.distributions,
        analytics=arguments.analytics,
        report_root=arguments.report_root,
        run_id=arguments.run_id,
    )
    return 0


def _reconcile(arguments: argparse.Namespace) -> int:
    results = reconcile(
        MartStore(get_session("earmark reconcile"), arguments.output_root)
    ).collect()
    for result in results:
        log.info("%s", result.asDict())
    return int(
        any(result.keys_one_sided or result.keys_differing for result in results)
    )


def _query(arguments: argparse.Namespace) -> int:
    query = all_queries()[arguments.name]
    options = {"output_root": arguments.output_root} if arguments.output_root else {}
    if options and "output_root" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{arguments.name} stores no tables; use --save to keep its result"
        )
    result = query(
        get_session(f"earmark {arguments.name}"), arguments.data_dir, **options
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)
    return 0


def _list(_arguments: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0
