"""Command-line interface. Every command exits with code 1 if it finds a problem that needs attention.

Commands write under ``--home``, to ``landing/``, ``warehouse/``, ``copies/``, ``baselines/`` and
``streams/``. They read the raw tables in ``--data`` together with any files that have landed
since. With ``--snapshot`` in place of both options, ``show`` and ``sql`` read a published snapshot.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import FAILED_STATUSES
from playtide.ingest import (
    critics,
    details,
    monthly_pages,
    player_counts,
    prices,
    reviews,
)
from playtide.ingest.backfill import ingest_backfill
from playtide.ingest.source_ids import ingest_source_ids
from playtide.jobs import build, copies, isolation, outdated, publish
from playtide.jobs.history import RunHistory
from playtide.jobs.incremental import ActivityStore, BatchOrderError
from playtide.jobs.landed import with_run_history, with_landed_files
from playtide.jobs.refresh import daily_refresh
from playtide.plans.lineage import PLANS, STAR_SCHEMA
from playtide.plans.warehouse import UnknownTableError, Warehouse
from playtide.quality.fingerprints import diff_fingerprints, fingerprints
from playtide.quality.gate import UnknownRuleError
from playtide.quality.offenders import count_failures_by_game
from playtide.session import create_session, materialize
from playtide.sources.files import BrokenFilesError
from playtide.sources.landing import RAW_FEEDS, LandingZone
from playtide.sources.raw import load_supplemental_tables
from playtide.sources.schemas import RAW_SCHEMAS
from playtide.sources.tables import StoredTable
from playtide.sources.tree import DatedTree
from playtide.staging.games import InactiveGameError, active_games
from playtide.staging.readings import backfill_counts, hourly_counts
from playtide.streaming import folds

logger = logging.getLogger(__name__)

SIMPLE_COLLECTORS = {
    "hourly": player_counts.ingest_player_counts,
    "details": details.ingest_app_details,
    "reviews": reviews.ingest_reviews,
    "monthly": monthly_pages.ingest_monthly_pages,
}
STREAMS = {
    "readings": folds.stream_latest_readings,
    "prices": folds.stream_price_changes,
    "daily": folds.stream_activity_daily,
    "corrected": folds.stream_activity_corrected,
    "monitor": folds.stream_ingestion_monitor,
}
READING_FEEDS = {"hourly_readings": hourly_counts, "backfill_readings": backfill_counts}
CELL_WIDTH = 60

# These errors have self-explanatory messages, so they are logged without a traceback.
EXPECTED_ERRORS = (
    AnalysisException,
    BatchOrderError,
    BrokenFilesError,
    build.BuildError,
    copies.ShrunkenHistoryError,
    folds.DroppedRowsError,
    FileNotFoundError,
    InactiveGameError,
    UnknownRuleError,
    UnknownTableError,
)


class CommandHandlers:
    """CLI subcommand handlers. Each public method runs one command and returns True on success."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        if args.snapshot:
            return
        self.tree = args.tree and DatedTree(spark, args.tree, set_aside=args.set_aside)
        tables = load_supplemental_tables(spark, args.data) | (
            self.tree.tables() if self.tree else {}
        )
        self.raw = Warehouse(spark, args.data, as_of=args.as_of, tables=tables)
        self.zone = LandingZone(spark, f"{args.home}/landing")
        self.store = f"{args.home}/warehouse"
        self.current_copies = copies.CurrentCopies(spark, f"{args.home}/copies")

    def refresh(self) -> bool:
        """Ingest the daily sources, then rebuild the warehouse if they all succeeded."""
        stages = daily_refresh(
            self._new_responses(), self.zone, self.store, self.args.games
        )
        self._show(stages.orderBy(F.desc("run_at"), "started_at"))
        latest_run_succeeded = (
            "min_by(status = 'success', (-unix_micros(run_at), status = 'success'))"
        )
        return bool(stages.selectExpr(latest_run_succeeded).first()[0])

    def collect(self) -> bool:
        """Run one collector over its stored responses."""
        source = self.args.source
        responses = self._new_responses()["api_responses"]
        games = self._games()
        overrides = self.raw["stage_overrides"]
        if source in SIMPLE_COLLECTORS:
            outcomes = SIMPLE_COLLECTORS[source](responses, games, self.zone)
        elif source == "critics":
            targets = critics.critic_targets(games, overrides)
            outcomes = critics.ingest_critic_reviews(responses, targets, self.zone)
        else:
            outcomes = ingest_source_ids(responses, games, overrides, self.zone)
            if source == "prices":
                outcomes = prices.ingest_price_histories(responses, outcomes, self.zone)
        return self._summarise(outcomes)

    def backfill(self) -> bool:
        """Backfill five-minute history for games that have none yet."""
        outcomes = ingest_backfill(
            self.args.history_dir, self._games(), self.zone, datetime.now(UTC)
        )
        return (
            self._summarise(outcomes)
            and outcomes.filter("unreadable_counts > 0").isEmpty()
        )

    def lists(self) -> bool:
        """Load the manually maintained seed lists into typed tables and show invalid entries."""
        overrides = build.load_seed_tables(self.raw, self.store)["stage_overrides"]
        return self._show(overrides.filter("problem IS NOT NULL")).isEmpty()

    def build(self) -> bool:
        """Rebuild and test the warehouse, or the tables selected by --changed, --needed-by or --outdated."""
        args = self.args
        sources = with_landed_files(self.raw, self.zone)
        tests = build.FULL_SUITE if args.all_tests else build.QUICK_TESTS
        if args.from_copies:
            sources = self.current_copies.staged_in(sources)
        if self.tree:
            build.check_landed_files(self.tree, self.store)
        if tables := args.changed or args.needed_by:
            direction = "downstream" if args.changed else "upstream"
            result = build.rebuild_tables(sources, self.store, tables, direction, tests)
        elif args.outdated:
            result = build.rebuild_stale_tables(sources, self.store, tests)
        else:
            result = build.build_warehouse(sources, self.store, tests)
        self._show(result.sizes)
        if stale_tables := outdated.outdated_among(
            result.warehouse, build.BUILT_TABLES
        ):
            logger.warning(
                "Older than their inputs, until build --outdated: %s",
                ", ".join(stale_tables),
            )
        return self._tested(result)

    def test(self) -> bool:
        """Rerun the stored data tests without rebuilding any tables."""
        tests = build.FULL_SUITE if self.args.all_tests else build.NO_FURTHER_TESTS
        sources = with_landed_files(self.raw, self.zone)
        return self._tested(
            build.rerun_data_tests(sources, self.store, tests, self.args.forget)
        )

    def offenders(self) -> bool:
        """Show the rows that fail the stored data tests, or write them with --output."""
        violations = build.get_rule_violations(
            with_landed_files(self.raw, self.zone), self.store, self.args.rules
        )
        violations = materialize(
            count_failures_by_game(violations) if self.args.by_game else violations
        )
        return (
            self._deliver(violations.orderBy(F.desc("failures"), "rule_name"), width=0)
            and violations.isEmpty()
        )

    def validate(self) -> bool:
        """Validate the JSON and Parquet files in --tree; show invalid files, or list them in --output."""
        invalid_files = (
            self.tree.report()
            .filter("status != 'ok'")
            .select("file_path", "status", "error_message")
        )
        return (
            self._deliver(invalid_files.orderBy("file_path"), width=0)
            and invalid_files.isEmpty()
        )

    def copies(self) -> bool:
        """Update the current copy of each refetched source; fail if a price history has shrunk."""
        since = self.args.since
        batch = with_landed_files(self.raw, self.zone)
        if since:
            start_date = since.astimezone(UTC).date()
            days = [
                start_date + timedelta(offset)
                for offset in range((self.raw.today - start_date).days + 1)
            ]
            recent = with_landed_files(self.raw, self.zone, days=days)
            batch = {
                name: recent[name].filter(F.col(RAW_FEEDS[name].dated_by) >= since)
                for name in copies.REFETCHED_SOURCES
            }
        self.current_copies.update(batch)
        report = self.current_copies.report()
        self._show(report.orderBy(F.desc("has_shrunk"), F.desc("fetched_at")))
        copies.raise_on_shrunken_histories(report)
        return True

    def merge(self) -> bool:
        """Merge one numbered batch of reading files into the stored daily activity."""
        readings = self.spark.read.schema(RAW_SCHEMAS[self.args.feed]).parquet(
            self.args.files
        )
        store = ActivityStore(self.spark, f"{self.store}/incremental_activity")
        counts = READING_FEEDS[self.args.feed](readings)
        store.apply(self.args.batch_no, counts, self._current()["game_scope"])
        return True

    def stream(self) -> bool:
        """Incrementally merge new files from a directory into a stored table."""
        name = self.args.name
        source = folds.FileStreamSource(self.args.folder, self.args.format)
        target = f"{self.args.home}/streams/{name}"
        if self.args.with_late:
            self._show(folds.stream_activity_reconciled(self.spark, source, target))
            return True
        late_table = folds.get_late_readings_table(self.spark, target)
        manifest_before = late_table.manifest()
        stream_kwargs = (
            {"games": materialize(self._current()["game_scope"])}
            if name == "corrected"
            else {}
        )
        self._show(STREAMS[name](self.spark, source, target, **stream_kwargs))
        return (
            late_table.manifest() == manifest_before
            or self._show(late_table.read()).isEmpty()
        )

    def publish(self) -> bool:
        """Export the public snapshot."""
        folder = self.args.folder
        force = self.args.despite_failed_tests
        self._show(
            publish.publish_snapshot(
                self._current(), folder, despite_failed_tests=force
            )
        )
        return True

    def isolate(self) -> bool:
        """Build with and without a newly tracked game, and show its effect on the other games."""
        game_id = self.args.game
        sources = with_landed_files(self.raw, self.zone)
        comparison = isolation.check_new_game(
            sources, game_id, f"{self.args.home}/baselines/game-{game_id}"
        )
        return isolation.leaks(self._show(comparison)).isEmpty()

    def fingerprint(self) -> bool:
        """Save the star schema's fingerprints under a name, and optionally compare them with a baseline."""
        args, warehouse = self.args, self._current()
        baseline = args.against and self._baseline(args.against).read()
        current_fingerprints = fingerprints(
            {name: warehouse[name] for name in args.tables},
            cutoff=args.cutoff,
            without_games=args.without_games,
            without_columns=args.without_columns,
        )
        stored = self._show(self._baseline(args.name).replace(current_fingerprints))
        if baseline is None:
            return True
        comparison = self._show(diff_fingerprints(baseline, stored, dict(args.rename)))
        return comparison.filter("verdict != 'identical'").isEmpty()

    def show(self) -> bool:
        """Show any table or report, or write it with --output."""
        table = self._current()[self.args.table]
        return self._deliver(
            table.orderBy("position") if "position" in table.columns else table
        )

    def sql(self) -> bool:
        """Run SQL over the tables and reports; show the result, or write it with --output."""
        return self._deliver(
            self._current().sql(self.args.statement, **dict(self.args.param))
        )

    def _tested(self, result: "build.Build") -> bool:
        self._show(result.tests.filter("status != 'pass' OR is_stale"))
        result.raise_on_failed_tests()
        return result.is_publishable()

    def _current(self) -> Warehouse:
        if self.args.snapshot:
            return publish.open_snapshot(self.spark, self.args.snapshot)
        sources = with_run_history(
            with_landed_files(self.raw, self.zone), RunHistory(self.spark, self.store)
        )
        return build.with_built_tables(sources, self.store, self.args.year)

    def _new_responses(self) -> Warehouse:
        if self.args.since is None:
            return self.raw
        responses = self.raw["api_responses"].filter(F.col("run_at") >= self.args.since)
        return self.raw.with_tables({"api_responses": responses})

    def _games(self) -> DataFrame:
        return active_games(self.raw["stage_tracked_games"], self.args.games)

    def _baseline(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.args.home}/baselines/{name}")

    def _summarise(self, outcomes: DataFrame) -> bool:
        counts = self._show(outcomes.groupBy("status").count())
        return counts.filter(F.col("status").isin(*FAILED_STATUSES)).isEmpty()

    def _deliver(self, df: DataFrame, width: int = CELL_WIDTH) -> bool:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            self._show(df, width)
        return True

    def _show(self, df: DataFrame, width: int = CELL_WIDTH) -> DataFrame:
        df.show(self.args.rows, truncate=width)
        return df


def build_argument_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="playtide", description=__doc__)
    parser.add_argument("--data", help="folder of the raw tables")
    parser.add_argument(
        "--tree", help="dated folders of files, read in place of those raw tables"
    )
    parser.add_argument(
        "--set-aside", action="store_true", help="leave out the tree's broken files"
    )
    parser.add_argument("--home", help="folder that the jobs write to")
    parser.add_argument(
        "--snapshot", help="a published snapshot, for show and sql to read alone"
    )
    parser.add_argument(
        "--as-of", type=_parse_timestamp, default=datetime.now(UTC), help="default: now"
    )
    parser.add_argument(
        "--year", type=int, action="append", default=[], help="of the dated built facts"
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str) -> argparse.ArgumentParser:
        summary = getattr(CommandHandlers, name).__doc__
        return subparsers.add_parser(name, help=summary, description=summary)

    refresh = add_command("refresh")
    collect = add_command("collect")
    backfill = add_command("backfill")
    collect.add_argument(
        "source", choices=[*SIMPLE_COLLECTORS, "ids", "prices", "critics"]
    )
    backfill.add_argument("history_dir", help="folder of <game id>.csv files")
    for subparser in (refresh, collect, backfill):
        subparser.add_argument(
            "--games", type=int, nargs="+", help="default: all active games"
        )
    for subparser in (refresh, collect):
        subparser.add_argument(
            "--since", type=_parse_timestamp, help="leave out runs before this instant"
        )

    add_command("lists")
    add_command("isolate").add_argument("game", type=int, help="id of the new game")

    build_parser = add_command("build")
    test_parser = add_command("test")
    for subparser in (build_parser, test_parser):
        subparser.add_argument(
            "--all-tests",
            action="store_true",
            help="every layer; errors block publishing",
        )
    selection = build_parser.add_mutually_exclusive_group()
    selection.add_argument(
        "--changed",
        nargs="+",
        metavar="TABLE",
        help="only these and what depends on them",
    )
    selection.add_argument(
        "--needed-by",
        nargs="+",
        metavar="TABLE",
        help="only these and what they depend on",
    )
    selection.add_argument(
        "--outdated",
        action="store_true",
        help="only what partial builds have left behind",
    )
    build_parser.add_argument(
        "--from-copies", action="store_true", help="stage from the current copies"
    )
    test_parser.add_argument(
        "--forget", nargs="+", default=[], metavar="RULE", help="stored rules to drop"
    )
    add_command("copies").add_argument(
        "--since", type=_parse_timestamp, help="read only fetches from this instant on"
    )

    offenders = add_command("offenders")
    offenders.add_argument(
        "rules",
        nargs="*",
        metavar="RULE",
        help="default: all rules that found failures",
    )
    offenders.add_argument(
        "--by-game", action="store_true", help="count them per rule and game"
    )

    publish_parser = add_command("publish")
    publish_parser.add_argument("folder", help="where the snapshots go")
    publish_parser.add_argument("--despite-failed-tests", action="store_true")

    merge = add_command("merge")
    merge.add_argument(
        "batch_no", type=int, help="1 for the first batch, then counting up"
    )
    merge.add_argument("feed", choices=READING_FEEDS)
    merge.add_argument("files", help="Parquet file, folder or pattern")

    stream = add_command("stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "folder", help="where the files arrive, such as a feed of the landing zone"
    )
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--with-late", action="store_true", help="count in what daily has set aside"
    )

    fingerprint = add_command("fingerprint")
    fingerprint.add_argument("name", help="name to store the fingerprints under")
    fingerprint.add_argument("--against", help="name of earlier fingerprints")
    fingerprint.add_argument("--tables", nargs="+", default=STAR_SCHEMA)
    fingerprint.add_argument(
        "--cutoff", type=_parse_timestamp, help="ignore activity from here on"
    )
    fingerprint.add_argument("--without-games", type=int, nargs="+", default=[])
    fingerprint.add_argument(
        "--without-columns", nargs="+", default=[], metavar="TABLE.COLUMN"
    )
    fingerprint.add_argument(
        "--rename", type=_parse_key_value, nargs="+", default=[], metavar="OLD=NEW"
    )

    show = add_command("show")
    sql = add_command("sql")
    tables = sorted([*PLANS, *RAW_SCHEMAS, "data_tests", outdated.STATES_TABLE])
    show.add_argument("table", choices=tables, metavar="TABLE", help="%(choices)s")
    sql.add_argument("statement", help="SQL with :name parameters")
    sql.add_argument(
        "--param", type=_parse_key_value, nargs="+", default=[], metavar="NAME=VALUE"
    )
    for subparser in (show, sql, offenders, add_command("validate")):
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_argument_parser()
    args = parser.parse_args(argv)
    if args.snapshot and args.command not in ("show", "sql"):
        parser.error("a snapshot can only be read, with show or sql")
    if not (args.snapshot or (args.data and args.home)):
        parser.error("--data and --home are required")
    if args.command == "validate" and not args.tree:
        parser.error("validate needs --tree")
    if args.command == "stream" and args.with_late and args.name != "daily":
        parser.error("only the daily stream has late readings")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        handlers = CommandHandlers(create_session(args.master), args)
        return 0 if getattr(handlers, args.command)() else 1
    except EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
