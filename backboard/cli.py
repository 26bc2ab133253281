"""Run a Backboard job. Exits with a non-zero status on any failure so that schedulers can detect it."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backboard import schemas
from backboard.operators.ledger import stored_cursor
from backboard.plans import compaction, flow, sender
from backboard.plans import silver as silver_jobs
from backboard.plans.careers import CareerTotals
from backboard.plans.gold import silver_to_gold
from backboard.plans.serving import Dashboard
from backboard.queries import all_queries
from backboard.session import build_session
from backboard.sources import catalog
from backboard.sources.bronze import BronzeFolder
from backboard.sources.database import Source, export_path, read_jdbc
from backboard.sources.lake import Gold, Lake, Silver
from backboard.sources.ledger import Ledger
from backboard.sources.topic import FolderTopic, KafkaTopic, Topic
from backboard.streaming import monitors
from backboard.streaming.landing import land_bronze, settle_open_runs

Args = argparse.Namespace

# Read credentials from the environment to keep them out of process listings and shell history.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "BACKBOARD_JDBC_USER",
    "password": "BACKBOARD_JDBC_PASSWORD",
}

MONITORS = {
    "manifest": monitors.stream_run_manifest,
    "scoreboard": monitors.stream_live_scoreboard,
    "traffic": monitors.stream_ingest_windows,
    "late-shots": monitors.stream_late_shots,
    "stalled-runs": monitors.stream_stalled_runs,
}


def _get_jdbc_credentials() -> dict[str, str]:
    return {
        option: os.environ[env_var]
        for option, env_var in JDBC_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _source(spark: SparkSession, location: str) -> Source:
    if not location.startswith("jdbc:"):
        return Source.from_exports(spark, location)
    return Source.from_jdbc(spark, location, _get_jdbc_credentials())


def _read_source_table(
    spark: SparkSession, location: str, table_name: str, schema: StructType
) -> DataFrame:
    if not location.startswith("jdbc:"):
        return spark.read.schema(schema).parquet(export_path(location, table_name))
    return read_jdbc(spark, location, table_name, schema, _get_jdbc_credentials())


def _build_topic(spark: SparkSession, location: str) -> Topic:
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    bootstrap_servers, _, topic_name = location.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, bootstrap_servers, topic_name)


def _build_lake(spark: SparkSession, args: Args) -> Lake:
    return Lake(spark, args.lake, args.bronze_at)


def _get_provided_args(args: Args, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _output_result(df: DataFrame, args: Args, side_output: str | None = None) -> None:
    """Write or show ``df``. A ``side_output`` is written to a subdirectory that readers of the main output ignore."""
    if args.output:
        df.write.parquet(
            f"{args.output}/_{side_output}/rows" if side_output else args.output
        )
    else:
        df.show(truncate=False)


def _run_flow(spark: SparkSession, args: Args) -> None:
    """Process unpublished games from the source through all layers into gold."""
    topic = _build_topic(spark, args.via) if args.via else None
    flow.source_to_gold(
        _source(spark, args.source),
        _build_lake(spark, args),
        args.now,
        args.max_games,
        topic,
    )


def _run_follow(spark: SparkSession, args: Args) -> None:
    """Stream the topic into bronze, silver and gold until stopped."""
    topic = _build_topic(spark, args.via) if args.via else None
    flow.start_continuous_flow(
        _build_lake(spark, args), args.every or "10 seconds", args.now, topic
    ).awaitTermination()


def _run_take_over(spark: SparkSession, args: Args) -> None:
    """Resume the pipeline from an existing deployment's ledger, cursor, topic, bronze and silver."""
    ledger_df = _read_source_table(
        spark, args.source, args.ledger_table, schemas.LOAD_RUNS
    )
    cursor = stored_cursor(
        _read_source_table(spark, args.source, args.cursor_table, schemas.LOAD_STATE)
    )
    silver_df = (
        spark.read.schema(schemas.SILVER).parquet(args.old_silver)
        if args.old_silver
        else None
    )
    topic = _build_topic(spark, args.via) if args.via else None
    flow.take_over(
        _source(spark, args.source),
        _build_lake(spark, args),
        ledger_df,
        cursor,
        silver_df,
        args.now,
        topic,
    )


def _run_send(spark: SparkSession, args: Args) -> None:
    """Publish pending games to the topic."""
    source = _source(spark, args.source)
    ledger = Ledger(spark, args.ledger)
    topic = _build_topic(spark, args.topic)
    sender.publish_pending_games(
        source, ledger, topic, args.now, args.max_games, args.strict
    )


def _run_recover(spark: SparkSession, args: Args) -> None:
    """Recover runs left in the started state by a crashed producer."""
    _output_result(
        sender.recover_started_runs(
            Ledger(spark, args.ledger), _build_topic(spark, args.topic), args.now
        ),
        args,
    )


def _run_land(spark: SparkSession, args: Args) -> None:
    """Ingest completed runs from the topic into bronze and report their counts."""
    topic = _build_topic(spark, args.topic)
    bronze = BronzeFolder(spark, args.bronze)
    _output_result(
        land_bronze(
            topic, bronze, args.state, args.now and args.now.date(), args.every
        ).manifest(),
        args,
    )


def _run_settle(spark: SparkSession, args: Args) -> None:
    """Ingest the topic, then use the ledger to release or quarantine runs that have no completion marker."""
    topic = _build_topic(spark, args.topic)
    bronze = BronzeFolder(spark, args.bronze)
    ledger = Ledger(spark, args.ledger)
    _output_result(
        settle_open_runs(
            topic, bronze, args.state, ledger.read(), args.now and args.now.date()
        ),
        args,
    )


def _run_adopt(spark: SparkSession, args: Args) -> None:
    """Index run directories added to bronze manually so that the next silver load reads them."""
    BronzeFolder(spark, args.bronze).adopt()


def _run_monitor(spark: SparkSession, args: Args) -> None:
    """Maintain a live monitoring view of the topic."""
    _output_result(
        MONITORS[args.view](
            _build_topic(spark, args.topic), args.state, every=args.every
        ).read(),
        args,
    )


def _run_silver(spark: SparkSession, args: Args) -> None:
    """Clean and load runs with new data into silver, whichever tool ingested them, or all of bronze with --all."""
    load = silver_jobs.bronze_to_silver if args.all else silver_jobs.load_landed_runs
    if report := load(
        BronzeFolder(spark, args.bronze), Silver(spark, args.silver), args.now
    ):
        _output_result(report.runs, args)
        _output_result(report.shot_types, args, "shot_types")


def _run_gold(spark: SparkSession, args: Args) -> None:
    """Incrementally update the gold tables from silver, or rebuild them with --all."""
    silver_to_gold(Silver(spark, args.silver), Gold(spark, args.gold), rebuild=args.all)


def _run_refresh(spark: SparkSession, args: Args) -> None:
    """Load only the latest bronze run into silver and gold."""
    layers = (
        BronzeFolder(spark, args.bronze),
        Silver(spark, args.silver),
        Gold(spark, args.gold),
    )
    flow.latest_run_refresh(*layers, args.now)


def _run_backfill(spark: SparkSession, args: Args) -> None:
    """Backfill bronze runs that are missing from silver."""
    bronze = BronzeFolder(spark, args.bronze)
    silver = Silver(spark, args.silver)
    _output_result(silver_jobs.backfill_missing_runs(bronze, silver, args.now), args)


def _run_purge(spark: SparkSession, args: Args) -> None:
    """Delete silver runs that were superseded by a later successful run."""
    _output_result(
        silver_jobs.purge_superseded_runs(
            Silver(spark, args.silver), Ledger(spark, args.ledger).read()
        ),
        args,
    )


def _run_careers(spark: SparkSession, args: Args) -> None:
    """Merge changes from silver into the stored career totals."""
    totals = CareerTotals(spark, args.state)
    totals.merge(Silver(spark, args.silver))
    _output_result(totals.read(), args)


def _run_compact(spark: SparkSession, args: Args) -> None:
    """Compact the most frequently read gold tables into fewer files."""
    compaction.compact_gold_tables(Gold(spark, args.gold))


def _run_register(spark: SparkSession, args: Args) -> None:
    """Register the gold directories as external tables in the session catalog."""
    catalog.register_gold(Gold(spark, args.gold), args.schema)


def _run_sql(spark: SparkSession, args: Args) -> None:
    """Run SQL against the gold tables, optionally filtered to one game or run."""
    if args.game_id is None and args.run_id is not None:
        raise ValueError("--run needs --game.")
    tables = Gold(spark, args.gold).read_all(
        **_get_provided_args(args, "game_id", "run_id")
    )
    _output_result(
        catalog.run_sql_query(spark, tables, args.text, dict(args.param)), args
    )


def _page(spark: SparkSession, args: Args) -> None:
    """Serve a filtered dashboard page from the gold catalog tables, registering them if needed."""
    if not spark.catalog.tableExists(
        catalog.qualified_table_name("game_stats", args.schema)
    ):
        _run_register(spark, args)
    filters = _get_provided_args(
        args, "run_id", "label", "player_id", "made_only", "missed_only"
    )
    page = Dashboard(spark, args.schema).serve(args.page, **filters)
    _output_result(page.rows, args)
    _output_result(page.headline, args, "headline")


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query against a directory of exported tables."""
    _output_result(all_queries()[args.name](spark, args.data), args)


_ARGUMENTS = {
    "--source": dict(
        required=True,
        help="a JDBC URL, or a folder with games.parquet and shots.parquet",
    ),
    "--topic": dict(required=True, help="a folder, or kafka://SERVERS/NAME"),
    "--via": dict(
        help="a topic to use in place of the lake's own folder, such as kafka://SERVERS/NAME"
    ),
    "--lake": dict(required=True, help="the folder that holds all layers"),
    "--bronze-at": dict(
        help="existing bronze, to be used in place of the lake's own folder"
    ),
    "--old-silver": dict(help="existing silver rows, as Parquet"),
    "--ledger-table": dict(
        default="load_runs", help="the source's ledger table (default: %(default)s)"
    ),
    "--cursor-table": dict(
        default="load_state", help="the source's cursor table (default: %(default)s)"
    ),
    "--ledger": dict(required=True, help="the folder of the ledger and the cursor"),
    "--bronze": dict(required=True, help="the bronze folder"),
    "--silver": dict(required=True, help="the silver folder"),
    "--gold": dict(required=True, help="the gold folder"),
    "--state": dict(
        required=True, help="the folder in which this job keeps its progress and tables"
    ),
    "--data": dict(required=True, help="the folder of exported tables"),
    "--max-games": dict(type=int, help="send at most this many games (default: all)"),
    "--strict": dict(
        action="store_true", help="refuse games that have a shot with a missing number"
    ),
    "--all": dict(
        action="store_true", help="process every run, not only those that changed"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '10 seconds'"
    ),
    "--now": dict(
        type=_parse_utc_timestamp,
        help="the time to record, in ISO form (default: the present)",
    ),
    "--schema": dict(
        default=catalog.DEFAULT_NAMESPACE,
        help="the schema to register in (default: %(default)s)",
    ),
    "--param": dict(
        type=_parse_parameter,
        action="append",
        default=[],
        help="NAME=VALUE, bound to :NAME in the SQL",
    ),
    "--output": dict(
        help="write the whole result to this new Parquet folder, in place of showing its first rows"
    ),
    "--game": dict(type=int, dest="game_id", help="read only this game"),
    "--run": dict(type=int, dest="run_id", help="read only this run"),
    "--label": dict(
        help="the game run of the player and chart pages, such as 'Game 12 / Run 34'"
    ),
    "--player": dict(type=int, dest="player_id", help="the player of the chart page"),
    "--made-only": dict(
        action="store_true", default=None, help="chart only made shots"
    ),
    "--missed-only": dict(
        action="store_true", default=None, help="chart only missed shots"
    ),
    "page": dict(choices=Dashboard.PAGES),
    "view": dict(choices=MONITORS),
    "text": dict(help="the SQL statement"),
    "name": dict(choices=all_queries(), metavar="name", help="one of: %(choices)s"),
}

_COMMANDS = {
    "flow": (_run_flow, "--source --lake --bronze-at --via --max-games --now"),
    "follow": (_run_follow, "--lake --bronze-at --via --every --now"),
    "take-over": (
        _run_take_over,
        "--source --lake --bronze-at --old-silver --ledger-table --cursor-table --via --now",
    ),
    "send": (_run_send, "--source --ledger --topic --max-games --strict --now"),
    "recover": (_run_recover, "--ledger --topic --now --output"),
    "land": (_run_land, "--topic --bronze --state --every --now --output"),
    "settle": (_run_settle, "--topic --bronze --state --ledger --now --output"),
    "adopt": (_run_adopt, "--bronze"),
    "monitor": (_run_monitor, "view --topic --state --every --output"),
    "silver": (_run_silver, "--bronze --silver --all --now --output"),
    "gold": (_run_gold, "--silver --gold --all"),
    "refresh": (_run_refresh, "--bronze --silver --gold --now"),
    "backfill": (_run_backfill, "--bronze --silver --now --output"),
    "purge": (_run_purge, "--silver --ledger --output"),
    "careers": (_run_careers, "--silver --state --output"),
    "compact": (_run_compact, "--gold"),
    "register": (_run_register, "--gold --schema"),
    "sql": (_run_sql, "text --gold --game --run --param --output"),
    "page": (
        _page,
        "page --gold --schema --run --label --player --made-only --missed-only --output",
    ),
    "query": (_run_query, "name --data --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="backboard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("backboard").setLevel(logging.INFO)
    args.job(build_session(f"backboard {args.command}"), args)
