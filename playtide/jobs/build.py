"""Build the warehouse: write its tables, run data tests and record the results."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.bookkeeping import best_effort
from playtide.domain import GAME_ID_COL, HOURLY_COMPONENT
from playtide.functions.columns import aliased_columns
from playtide.jobs import outdated
from playtide.jobs.history import RunHistory
from playtide.marts.activity import activity_day_key, activity_key
from playtide.marts.prices import price_day_key
from playtide.operators.dedup import merge_by_priority
from playtide.operators.frames import create_literal_df, create_empty_df, union_all
from playtide.parallel import run_concurrently
from playtide.plans.lineage import (
    PLANS,
    STAR_SCHEMA,
    affected_by,
    needed_by,
    get_scanned_tables,
)
from playtide.plans.warehouse import UnknownTableError, Warehouse
from playtide.quality import gate
from playtide.quality.gate import FAILED_TEST, NO_FURTHER_TESTS, DataTests
from playtide.quality.offenders import find_violations
from playtide.quality.suite import ALL_RULES, BUILD_RULES
from playtide.session import materialize
from playtide.sources.files import BrokenFilesError, refuse_broken
from playtide.sources.schemas import RAW_SCHEMAS
from playtide.sources.tables import (
    TableSetTransaction,
    PartitionLayout,
    StoredTable,
    TableSet,
)
from playtide.sources.tree import DatedTree

logger = logging.getLogger(__name__)

BUILT_TABLES = (
    *STAR_SCHEMA,
    "game_lifecycle",
    "lifecycle_recovery",
    "lifecycle_curve",
    "lifecycle_typical_curve",
    "activity_health",
    "discount_effect",
    "discount_effect_daily",
    "discount_typical",
    "discount_by_depth",
    "market_anomalies",
)
SEED_TABLES = ("stage_tracked_games", "stage_overrides", "stage_release_contexts")

# Partition layouts for the fact tables that grow over time. Also partitioning by resolution lets
# readers of the live feed prune the five-minute history.
LAYOUTS = {
    "fact_player_activity": PartitionLayout(
        "recorded_at",
        "month",
        activity_key,
        also_by=("data_resolution",),
        arrives_in_ranges=True,
    ),
    "fact_activity_daily": PartitionLayout("activity_date", "year", activity_day_key),
    "fact_price_daily": PartitionLayout(
        "price_date", "year", price_day_key, arrives_in_ranges=True
    ),
}

# Maps each monitored source to the warehouse table that its data is loaded into.
SOURCE_TABLES = {
    HOURLY_COMPONENT: "fact_player_activity",
    "prices": "fact_price_snapshot",
    "app_details": "dim_game",
    "reviews": "fact_reviews",
    "steamcharts_monthly": "fact_activity_monthly",
}

# Maps each partial rebuild direction to the lineage traversal that selects its tables.
LINEAGE_RESOLVERS = {"downstream": affected_by, "upstream": needed_by}

BUILD_RESULT_SCHEMA = (
    "resource_type STRING, name STRING, status STRING, seconds DOUBLE, message STRING"
)


class BuildError(RuntimeError):
    """Raised when a table cannot be written or a data test with ``error`` severity fails."""


QUICK_TESTS = DataTests(BUILD_RULES, are_blocking=False)
FULL_SUITE = DataTests(ALL_RULES, are_blocking=True)


@dataclass(frozen=True)
class Build:
    """The result of a completed build: the persisted tables, their sizes and the data test results."""

    warehouse: Warehouse
    sizes: DataFrame
    tests: DataFrame
    invocation_id: str

    def failed_tests(self) -> list[str]:
        """Return the names of the failed tests, excluding those that only warned."""
        return sorted(row.rule_name for row in self.tests.filter(FAILED_TEST).collect())

    def is_publishable(self) -> bool:
        """Return True if no stored test result, new or carried over, blocks publishing."""
        return not gate.publishing_blockers(self.tests)

    def raise_on_failed_tests(self) -> None:
        """Raise ``BuildError`` if any data test failed."""
        if failed := self.failed_tests():
            raise BuildError(f"Data tests failed: {', '.join(failed)}")


def load_seed_tables(warehouse: Warehouse, root: str) -> Warehouse:
    """Persist games, overrides and release contexts. Invalid overrides are kept, with a warning."""
    transaction = TableSetTransaction(TableSet(warehouse.spark, f"{root}/lists"))
    seed_tables = {
        name: transaction.write(name, warehouse[name]) for name in SEED_TABLES
    }
    transaction.commit()
    for problem, override_count in (
        seed_tables["stage_overrides"].groupBy("problem").count().dropna().collect()
    ):
        logger.warning("%d override(s) break a rule: %s", override_count, problem)
    return warehouse.with_tables(seed_tables)


def get_built_tables(spark: SparkSession, root: str) -> TableSet:
    """Return the table set that holds the build output under ``root``, including ``data_tests``."""
    return TableSet(spark, f"{root}/tables")


def with_built_tables(
    warehouse: Warehouse, root: str, years: Collection[int] = ()
) -> Warehouse:
    """Return ``warehouse`` backed by the tables of the latest build under ``root``, if one exists.

    In that case it also exposes ``data_tests`` and ``table_states``. If ``years`` is given, the fact
    tables in ``LAYOUTS`` are pruned to the partitions for those years.
    """
    table_set = get_built_tables(warehouse.spark, root)
    tables = table_set.tables(years)
    manifest = table_set.manifest()
    if load_results := tables.get(gate.RESULTS_TABLE):
        changed_inputs = outdated.noted_in(manifest)
        tables[gate.RESULTS_TABLE] = lambda: gate.with_verdicts(
            load_results(), manifest["folders"]
        )
        tables[outdated.STATES_TABLE] = lambda: outdated.table_states(
            table_set.spark, changed_inputs, BUILT_TABLES
        )
    return warehouse.with_tables(tables)


def build_warehouse(
    warehouse: Warehouse,
    root: str,
    tests: DataTests = QUICK_TESTS,
    run_id: str | None = None,
) -> Build:
    """Rebuild all tables from the full raw history, test them and record the results under ``root``.

    Downstream tables are computed from their persisted inputs. The commit is atomic, so an
    interrupted build leaves the current tables unchanged and is safe to retry. Failed data tests
    are recorded but do not drop rows. Blocking rules from a previous build are also rerun.
    """
    blocking_df = gate.stored_results(get_built_tables(warehouse.spark, root)).filter(
        "is_blocking"
    )
    tests_to_run = gate.due_tests(blocking_df, lambda _: True, tests)
    return _build(warehouse, root, BUILT_TABLES, tests_to_run, run_id, earlier={})


def build_from_tree(
    source_dir: str,
    tracked_games: DataFrame,
    root: str,
    as_of: datetime,
    *,
    set_aside: bool = False,
) -> Build:
    """Run ``build_warehouse`` on the tracked games and the dated files under ``source_dir``.

    The files are validated with ``check_landed_files`` first and are never modified. With
    ``set_aside``, corrupt files are skipped instead of failing the build.
    """
    spark = tracked_games.sparkSession
    file_tree = DatedTree(spark, source_dir, set_aside=set_aside)
    check_landed_files(file_tree, root)
    tables = {**file_tree.tables(), "tracked_games": tracked_games}
    tables["ingestion_log"] = create_empty_df(spark, RAW_SCHEMAS["ingestion_log"])
    return build_warehouse(Warehouse(spark, as_of=as_of, tables=tables), root)


def try_build_from_tree(
    source_dir: str, tracked_games: DataFrame, root: str, as_of: datetime
) -> DataFrame:
    """Run ``build_from_tree`` and return the file report with a ``build_status`` of built or refused."""
    try:
        build_from_tree(source_dir, tracked_games, root, as_of)
    except BrokenFilesError as error:
        logger.error("The build was refused. %s", error)
        return error.report.withColumn("build_status", F.lit("refused"))
    return (
        get_landed_files_report(tracked_games.sparkSession, root)
        .read()
        .withColumn("build_status", F.lit("built"))
    )


def get_landed_files_report(spark: SparkSession, root: str) -> StoredTable:
    """Return the table holding the ``DatedTree.report`` of the latest pre-build check under ``root``."""
    return StoredTable(spark, f"{root}/landed_files")


def check_landed_files(file_tree: DatedTree, root: str) -> None:
    """Persist the landed files report and raise if any file is corrupt, unless ``set_aside`` is enabled.

    On failure, a failed build is recorded in the run history and the stored warehouse is unchanged.
    """
    try:
        refuse_broken(
            get_landed_files_report(file_tree.spark, root).replace(file_tree.report())
        )
    except BrokenFilesError as error:
        if file_tree.set_aside:
            logger.warning("Building without some files. %s", error)
            return
        error_row = ("model", "landed_files", "error", None, str(error))
        _record_build_results(
            root,
            create_literal_df(file_tree.spark, [error_row], BUILD_RESULT_SCHEMA),
            str(uuid.uuid4()),
            None,
        )
        raise


def rebuild_downstream_tables(
    warehouse: Warehouse,
    root: str,
    changed_tables: Collection[str],
    tests: DataTests = NO_FURTHER_TESTS,
) -> Build:
    """Rebuild the sources or tables in ``changed_tables`` and everything downstream of them."""
    return rebuild_tables(warehouse, root, changed_tables, "downstream", tests)


def rebuild_tables(
    warehouse: Warehouse,
    root: str,
    tables: Collection[str],
    direction: str,
    tests: DataTests = NO_FURTHER_TESTS,
) -> Build:
    """Rebuild ``tables`` and their ``downstream`` or ``upstream`` lineage in the warehouse at ``root``.

    ``tables`` may be raw, staging or stored tables. All other stored tables are read in place.
    Stored rules that read a rebuilt table are rerun, and the rest keep their results. Rules in
    ``tests`` also run if they read any table in the selected lineage, including staging tables.

    The returned ``sizes`` also includes each table's ``action`` and ``rows_before``. An upstream
    rebuild may leave other tables stale; see ``rebuild_stale_tables``.
    """
    if direction not in LINEAGE_RESOLVERS:
        raise ValueError(f"The direction must be {' or '.join(LINEAGE_RESOLVERS)}")
    if unknown := sorted(set(tables) - PLANS.keys() - RAW_SCHEMAS.keys()):
        raise UnknownTableError(
            f"There is no source or table named {', '.join(unknown)}"
        )
    previous_tables = _load_last_build(warehouse.spark, root)
    selected_tables = LINEAGE_RESOLVERS[direction](tables)
    table_names = [name for name in BUILT_TABLES if name in selected_tables]
    tests_to_run = gate.due_tests(
        previous_tables[gate.RESULTS_TABLE](),
        lambda rule: bool(
            get_scanned_tables(rule.tables(), BUILT_TABLES) & selected_tables
        ),
        replace(
            tests,
            rules=[rule for rule in tests.rules if rule.tables() & selected_tables],
        ),
    )
    build = _build(
        warehouse.without_tables(table_names),
        root,
        table_names,
        tests_to_run,
        None,
        previous_tables,
    )
    previous_sizes_df = compute_table_sizes(
        {name: previous_tables[name]() for name in BUILT_TABLES}
    ).select(
        "table_name",
        F.when(F.col("table_name").isin(table_names), "rebuilt")
        .otherwise("kept")
        .alias("action"),
        F.col("row_count").alias("rows_before"),
    )
    return replace(build, sizes=previous_sizes_df.join(build.sizes, "table_name"))


def rebuild_stale_tables(
    warehouse: Warehouse, root: str, tests: DataTests = NO_FURTHER_TESTS
) -> Build:
    """Rebuild only the tables left stale by previous partial rebuilds.

    Afterwards, all stored tables are consistent with each other. Raw data changes are not detected.
    """
    stale_tables = outdated.noted_in(get_built_tables(warehouse.spark, root).manifest())
    return rebuild_downstream_tables(warehouse, root, list(stale_tables), tests)


def rerun_data_tests(
    warehouse: Warehouse,
    root: str,
    tests: DataTests = NO_FURTHER_TESTS,
    forget: Collection[str] = (),
) -> Build:
    """Run all stored rules and ``tests`` on the warehouse at ``root`` without rebuilding any table.

    Use this to clear a blocking failure once its source has been fixed. Stored rules named in
    ``forget`` are dropped along with their results.
    """
    previous_tables = _load_last_build(warehouse.spark, root)
    results_df = previous_tables[gate.RESULTS_TABLE]().filter(
        ~F.col("rule_name").isin(list(forget))
    )
    tests = replace(
        tests, rules=[rule for rule in tests.rules if rule.rule_name not in forget]
    )
    return _build(
        warehouse,
        root,
        (),
        gate.due_tests(results_df, lambda _: True, tests),
        None,
        previous_tables,
    )


def get_rule_violations(
    warehouse: Warehouse, root: str, rule_names: Collection[str] = ()
) -> DataFrame:
    """Return the violations of the named stored rules in the warehouse at ``root``.

    Defaults to all rules with failures. Each rule runs against the stored tables using its stored
    definition, and tables that passed their tests are not read.
    """
    rules = gate.rules_to_explain(
        _load_last_build(warehouse.spark, root)[gate.RESULTS_TABLE](), rule_names
    )
    return find_violations(warehouse.spark, with_built_tables(warehouse, root), rules)


def _load_last_build(
    spark: SparkSession, root: str
) -> dict[str, Callable[[], DataFrame]]:
    if tables := get_built_tables(spark, root).tables():
        return tables
    raise FileNotFoundError(f"No warehouse has been built under {root}")


def _build(
    warehouse: Warehouse,
    root: str,
    table_names: Sequence[str],
    tests: gate.DueTests,
    run_id: str | None,
    earlier: Mapping[str, Callable[[], DataFrame]],
) -> Build:
    """Write ``table_names``, carrying over the other tables and their metadata from the ``earlier`` build."""
    spark = warehouse.spark
    invocation_id = str(uuid.uuid4())
    reused_tables = {
        name: earlier[name] for name in BUILT_TABLES if name not in table_names
    }
    transaction = TableSetTransaction(
        get_built_tables(spark, root), keep=earlier.keys() - table_names
    )
    built_warehouse = (
        warehouse.with_tables(reused_tables)
        .in_bulk()
        .keeping(
            table_names, lambda name, df: transaction.write(name, df, LAYOUTS.get(name))
        )
    )
    outcomes_df, errors = _collect_table_outcomes(built_warehouse, table_names)
    if errors:
        _record_build_results(root, outcomes_df, invocation_id, run_id)
        raise BuildError(f"The build stopped: {errors[0]}") from errors[0]

    def run_tests() -> DataFrame:
        return tests.run(built_warehouse, transaction, BUILT_TABLES)

    def record_source_freshness() -> None:
        name = "source_freshness"
        refreshed_sources = [
            source for source, table in SOURCE_TABLES.items() if table in table_names
        ]
        with best_effort("store the age of each source's data"):
            freshness_df = warehouse.plan(name).filter(
                F.col("component").isin(refreshed_sources)
            )
            if name in earlier:
                freshness_df = merge_by_priority(
                    [freshness_df, earlier[name]()], ["component"]
                )
            transaction.write(name, freshness_df)

    def compute_sizes() -> DataFrame:
        return materialize(
            compute_table_sizes({name: built_warehouse[name] for name in BUILT_TABLES})
        )

    def find_changed_inputs() -> outdated.ChangedInputs:
        previous_changes = outdated.noted_in(transaction.previous)
        previous_warehouse = warehouse.with_tables(earlier)
        return outdated.after_rebuild(
            previous_changes,
            previous_warehouse,
            built_warehouse,
            table_names,
            reused_tables,
        )

    jobs = [compute_sizes, run_tests, find_changed_inputs, record_source_freshness]
    sizes_df, test_results_df, changed_inputs, _ = run_concurrently(spark, jobs)
    transaction.commit(changed_inputs=changed_inputs)
    result_dfs = [
        outcomes_df.join(
            sizes_df.selectExpr("table_name AS name", "row_count"), "name"
        ),
        test_results_df.selectExpr(
            "'test' AS resource_type", "rule_name AS name", "status", "failures"
        ),
    ]
    _record_build_results(
        root, union_all(result_dfs, fill_missing=True), invocation_id, run_id
    )
    committed_warehouse = with_built_tables(warehouse, root)
    return Build(
        committed_warehouse,
        sizes_df,
        committed_warehouse[gate.RESULTS_TABLE],
        invocation_id,
    )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct games per table; ``games`` is null for tables without a game ID column."""
    has_game_id = {name: GAME_ID_COL in df.columns for name, df in tables.items()}
    combined_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{GAME_ID_COL if has_game_id[name] else 0} AS game",
        )
        for name, df in tables.items()
    )
    counts_df = combined_df.groupBy("table_name").agg(
        *aliased_columns(rows="count(*)", ids="count(DISTINCT game)")
    )
    tables_df = create_literal_df(
        combined_df.sparkSession,
        has_game_id.items(),
        "table_name STRING, by_game BOOLEAN",
    )
    return tables_df.join(counts_df, "table_name", "left").select(
        "table_name",
        *aliased_columns(
            row_count="nvl(rows, 0)", games="IF(by_game, nvl(ids, 0), NULL)"
        ),
    )


def _collect_table_outcomes(
    warehouse: Warehouse, table_names: Sequence[str]
) -> tuple[DataFrame, list]:
    """Return each table's build status and the errors. A table whose input failed reports the same error."""
    rows, errors = [], []
    for name in table_names:
        try:
            warehouse[name]
            rows.append(("model", name, "success", warehouse.seconds[name], None))
        except Exception as error:
            status = (
                "skipped"
                if any(error is previous_error for previous_error in errors)
                else "error"
            )
            rows.append(("model", name, status, None, str(error)))
            errors.append(error)
    return create_literal_df(warehouse.spark, rows, BUILD_RESULT_SCHEMA), errors


def _record_build_results(
    root: str, results_df: DataFrame, invocation_id: str, run_id: str | None
) -> None:
    """Upsert the build results into the run history, using the schema the monitoring tables expect."""
    spark = results_df.sparkSession
    with best_effort("record the results of the build"):
        empty_counts_df = create_empty_df(spark, "row_count BIGINT, failures BIGINT")
        history_df = results_df.unionByName(
            empty_counts_df, allowMissingColumns=True
        ).select(
            *aliased_columns(
                invocation_id=F.lit(invocation_id),
                unique_id="concat(resource_type, '.playtide.', name)",
                run_id=F.lit(run_id).cast("string"),
                resource_type="resource_type",
                status="status",
                is_error="status IN ('error', 'fail')",
                execution_time_s="seconds",
                rows_affected="try_cast(row_count AS INT)",
                failures="try_cast(failures AS INT)",
                message="message",
                generated_at=F.lit(datetime.now(UTC)),
                write_id="0L",
                result_no="0",
            )
        )
        RunHistory(spark, root).upsert_results(history_df)
