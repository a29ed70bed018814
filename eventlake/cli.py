"""CLI that runs one job or query per invocation. Scheduling is left to the caller."""

import argparse
import inspect
import logging
from datetime import date

from eventlake import commands
from eventlake.catalog import get_all_queries
from eventlake.defaults import Period
from eventlake.operators.curate import EmptyInputError
from eventlake.plans.maintenance import FoldersRemainError
from eventlake.session import build_session, object_store_settings

logger = logging.getLogger("eventlake")

# Distinct from other failures so that a scheduler can wait for input instead of alerting.
EXIT_NO_INPUT = 3
# The reported directories still contain rows that should have been deleted.
EXIT_FOLDERS_REMAIN = 4


def period(text: str) -> Period:
    """Parse a date (``2026-03-06``) or an inclusive date range (``2026-03-01..2026-03-09``)."""
    start, _, end = text.partition("..")
    date_range = Period(date.fromisoformat(start), date.fromisoformat(end or start))
    if date_range.last < date_range.first:
        raise argparse.ArgumentTypeError(f"{text} ends before it starts")
    return date_range


_OPTIONS = {
    "days": {
        "type": period,
        "help": "a day, or FIRST..LAST with both ends, as YYYY-MM-DD",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "the day from which ages are counted",
    },
    "tenant": {"action": "append", "help": "only this tenant; may be repeated"},
    "scheduled": {
        "action": "store_true",
        "help": "only the roster's scheduled tenants",
    },
    "run_log": {
        "help": "the folder of the run log, if not the lake's job_runs.parquet"
    },
    "max_lag_days": {
        "type": int,
        "help": "how late a record may be (default: %(default)s)",
    },
    "job": {"choices": commands.LIVE_JOBS, "help": "the table to keep"},
    "source": {
        "help": "a folder of Parquet files to follow, instead of the landing zone"
    },
    "every": {"help": "keep running, with a batch at an interval such as '15 minutes'"},
    "files_per_batch": {
        "type": int,
        "help": "the most files in a batch (default: %(default)s)",
    },
    "records": {
        "help": "Parquet records with the five fields, landing_dt and landing_tenant"
    },
    "landed": {"action": "store_true", "help": "also rewrite the landed files"},
    "target": {"help": "the root of the mirror, on any file system"},
    "output": {
        "help": "a new folder for the whole result as Parquet, instead of a preview"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``eventlake.commands``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "root", help="the lake, as a path or a URI such as s3a://lake"
    )
    common_parser.add_argument(
        "--s3-endpoint", help="the URL of an S3-compatible store"
    )
    common_parser.add_argument(
        "--shuffle-partitions", type=int, help="the initial width of shuffles"
    )

    parser = argparse.ArgumentParser(
        "eventlake", description="Run a multi-tenant event lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if inspect.getmodule(command) is not commands or name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=[common_parser],
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name in _OPTIONS:
                _add_option(subparser, parameter)
    _add_query_names(subparsers.choices["query"])
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark_conf = {}
    if endpoint := arguments.pop("s3_endpoint"):
        spark_conf |= object_store_settings(endpoint)
    if shuffle_partitions := arguments.pop("shuffle_partitions"):
        spark_conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        command(build_session(f"eventlake {command.__name__}", spark_conf), **arguments)
    except EmptyInputError as error:
        logger.error("%s; nothing was written", error)
        return EXIT_NO_INPUT
    except FoldersRemainError as error:
        logger.warning("%s", error)
        return EXIT_FOLDERS_REMAIN
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    option_kwargs = {"required": True} if required else {"default": parameter.default}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, **option_kwargs, **_OPTIONS[parameter.name])


def _add_query_names(parser: argparse.ArgumentParser) -> None:
    queries = get_all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
