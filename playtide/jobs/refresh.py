"""Daily refresh job: ingest every source, then rebuild the warehouse only if all stages succeeded."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.bookkeeping import best_effort
from playtide.domain import BUILD_STAGE, FAILED_STATUSES
from playtide.functions.columns import aliased_columns
from playtide.ingest import answers, details, monthly_pages, prices, reviews, source_ids
from playtide.jobs.build import build_warehouse
from playtide.jobs.history import RunHistory
from playtide.jobs.landed import with_landed_files
from playtide.monitoring.freshness import get_freshness_dates, fresh_runs
from playtide.monitoring.runs import run_readiness
from playtide.operators.frames import create_empty_df, union_all
from playtide.parallel import run_concurrently
from playtide.plans.warehouse import Warehouse
from playtide.session import materialize
from playtide.sources.landing import LandingZone
from playtide.staging.games import GameIds, active_games

logger = logging.getLogger(__name__)

FLOW_NAME = "daily_refresh"
RUN_ID_SQL = "date_format(run_at, \"yyyyMMdd'T'HHmmss.SSSSSS'Z'\")"
STAGE_RESULT_SCHEMA = """run_at TIMESTAMP, stage STRING, status STRING, records_in BIGINT, records_out BIGINT,
               error_message STRING, started_at TIMESTAMP, finished_at TIMESTAMP"""

# Executes a stage for the given runs and returns each run's status and record counts.
Stage = Callable[[DataFrame], DataFrame]


def daily_refresh(
    warehouse: Warehouse, zone: LandingZone, root: str, games: GameIds = None
) -> DataFrame:
    """Process every run in the stored responses and return one row per run and stage.

    Each stage processes all runs in one batch, so a backlog needs no more Spark jobs than a single
    run. The warehouse under ``root`` is built once, as of the latest run whose six upstream stages
    succeeded, and excludes data from later failed runs. That build also covers earlier successful
    runs, as recorded in ``RunHistory.covering_builds``.
    """
    return _RefreshRun(warehouse, zone, root, games).run()


class _RefreshRun:
    """Orchestrates one pass through the refresh stages and holds the state they share."""

    def __init__(
        self, warehouse: Warehouse, zone: LandingZone, root: str, games: GameIds
    ):
        self.warehouse = warehouse
        self.zone = zone
        self.root = root
        self.spark = warehouse.spark
        self.history = RunHistory(self.spark, root)
        self.responses = warehouse["api_responses"]
        self.games = active_games(warehouse["stage_tracked_games"], games)
        self.resolved: DataFrame | None = None

    def run(self) -> DataFrame:
        runs_df = materialize(
            answers.get_source_runs(self.responses, source_ids.SOURCE)
        )
        independent_stages_df = self._run_stages(
            runs_df,
            {
                "resolve_ids": self._resolve_ids,
                "ingest_app_details": partial(
                    self._collect, details.ingest_app_details
                ),
                "ingest_reviews": partial(self._collect, reviews.ingest_reviews),
                "ingest_steamcharts": partial(
                    self._collect, monthly_pages.ingest_monthly_pages
                ),
                "freshness_check": self._check_freshness,
            },
        )
        prices_gate_df = independent_stages_df.filter(
            "stage = 'resolve_ids'"
        ).selectExpr("run_at", "IF(status = 'success', NULL, stage) AS blockers")
        upstream_stages_df = independent_stages_df.union(
            self._run_gated(prices_gate_df, "ingest_prices", self._collect_prices)
        )
        readiness_df = run_readiness(
            upstream_stages_df.withColumnRenamed("run_at", "run_id"), min_resolved=0
        )
        build_gate_df = readiness_df.selectExpr("run_id AS run_at", "blockers")
        return upstream_stages_df.union(
            self._run_gated(build_gate_df, BUILD_STAGE, self._build)
        )

    def _resolve_ids(self, runs_df: DataFrame) -> DataFrame:
        overrides_df = self.warehouse["stage_overrides"]
        self.resolved = source_ids.ingest_source_ids(
            self.responses, self.games, overrides_df, self.zone
        )
        counts_df = _count_per_run(
            runs_df, self.resolved, records_in="true", records_out="is_matched"
        )
        # Zero matches indicates a source outage rather than games that are missing from the source.
        error_expr = (
            "IF(records_in > 0 AND records_out = 0, 'no game could be resolved', NULL)"
        )
        return counts_df.select("*", *aliased_columns(error_message=error_expr))

    def _collect(
        self, ingest: Callable[..., DataFrame], runs_df: DataFrame
    ) -> DataFrame:
        return _derive_stage_status(
            runs_df, ingest(self.responses, self.games, self.zone)
        )

    def _collect_prices(self, runs_df: DataFrame) -> DataFrame:
        outcomes_df = prices.ingest_price_histories(
            self.responses, self.resolved, self.zone
        )
        return _derive_stage_status(runs_df, outcomes_df)

    def _check_freshness(self, runs_df: DataFrame) -> DataFrame:
        hourly_df = with_landed_files(
            self.warehouse, self.zone, days=get_freshness_dates(runs_df)
        )["hourly_readings"]
        return _count_per_run(
            runs_df, fresh_runs(runs_df, hourly_df), fresh="true"
        ).select(
            "run_at",
            *aliased_columns(
                records_in="1",
                records_out="nullif(fresh, 0)",
                error_message="IF(fresh = 0, 'the hourly feed is not fresh', NULL)",
            ),
        )

    def _build(self, runs_df: DataFrame) -> DataFrame:
        latest_run_df = runs_df.agg(*aliased_columns(run_at="max(run_at)"))
        run_at, run_id = latest_run_df.selectExpr(
            "CAST(run_at AS STRING)", RUN_ID_SQL
        ).first()
        cutoff = datetime.fromisoformat(run_at).replace(tzinfo=UTC)
        build = build_warehouse(
            with_landed_files(self.warehouse, self.zone, cutoff),
            self.root,
            run_id=run_id,
        )
        if failed := build.failed_tests():
            logger.warning(
                "The warehouse was built, but data tests failed: %s", ", ".join(failed)
            )
        with best_effort("record which build covers each run"):
            coverage_cols = aliased_columns(
                run_id=RUN_ID_SQL,
                invocation_id=F.lit(build.invocation_id),
                built_for=F.lit(run_id),
            )
            self.history.covering_builds.merge(runs_df.select(*coverage_cols))
        return runs_df

    def _run_gated(self, gate_df: DataFrame, name: str, stage: Stage) -> DataFrame:
        """Execute a stage for runs without ``blockers`` and mark it as skipped for the rest."""
        gate_df = materialize(gate_df)
        now = F.lit(datetime.now(UTC))
        skipped_df = self._stage_rows(
            gate_df.filter("blockers IS NOT NULL").select(
                "run_at",
                *aliased_columns(
                    stage=F.lit(name),
                    status="'skipped'",
                    error_message="'blocked by ' || blockers",
                    started_at=now,
                    finished_at=now,
                ),
            )
        )
        ready_runs_df = gate_df.filter("blockers IS NULL").select("run_at")
        if ready_runs_df.isEmpty():
            self._log(skipped_df)
            return skipped_df
        return self._run_stages(
            ready_runs_df, {name: stage}, also_log=skipped_df
        ).union(skipped_df)

    def _run_stages(
        self,
        runs_df: DataFrame,
        stages: Mapping[str, Stage],
        also_log: DataFrame | None = None,
    ) -> DataFrame:
        """Log the stages as running, execute them concurrently, and log their final status."""
        started_at_col = F.lit(datetime.now(UTC)).alias("started_at")
        stage_col = F.explode(F.lit(list(stages))).alias("stage")
        running_df = self._stage_rows(
            runs_df.select(
                "*", stage_col, *aliased_columns(status="'running'"), started_at_col
            )
        )
        self._log(running_df if also_log is None else running_df.union(also_log))

        def run_stage(name: str) -> DataFrame:
            try:
                result_df = materialize(stages[name](runs_df))
            except Exception as error:
                logger.exception("Stage %s crashed", name)
                result_df = runs_df.withColumn(
                    "error_message", F.lit(f"{type(error).__name__}: {error}")
                )
            completion_cols = aliased_columns(
                stage=F.lit(name), finished_at=F.lit(datetime.now(UTC))
            )
            return self._stage_rows(
                result_df.select("*", started_at_col, *completion_cols)
            )

        result_dfs = run_concurrently(
            self.spark, [partial(run_stage, name) for name in stages]
        )
        status_col = F.expr("IF(error_message IS NULL, 'success', 'failed')")
        finished_df = union_all(result_dfs).withColumn("status", status_col)
        self._log(finished_df)
        return finished_df

    def _stage_rows(self, rows: DataFrame) -> DataFrame:
        template_df = create_empty_df(self.spark, STAGE_RESULT_SCHEMA)
        return template_df.unionByName(rows, allowMissingColumns=True)

    def _log(self, rows: DataFrame) -> None:
        with best_effort("write the stage history"):
            log_df = rows.select(
                *aliased_columns(
                    write_id=f"{time.time_ns()}L",
                    run_id=RUN_ID_SQL,
                    flow_name=F.lit(FLOW_NAME),
                ),
                "stage",
                "status",
                "started_at",
                "finished_at",
                *aliased_columns(
                    records_in="try_cast(records_in AS INT)",
                    records_out="try_cast(records_out AS INT)",
                ),
                "error_message",
            )
            self.history.upsert_stages(log_df)


def _count_per_run(runs_df: DataFrame, rows: DataFrame, **conditions: str) -> DataFrame:
    count_cols = aliased_columns(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    return runs_df.join(
        rows.groupBy("run_at").agg(*count_cols), "run_at", "left"
    ).fillna(0)


def _derive_stage_status(runs_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate per-game outcomes into one stage result per run.

    A single failed game fails the stage, so that no build reads a partially refreshed source.
    """
    counts_df = _count_per_run(
        runs_df,
        outcomes,
        games="true",
        good="status = 'success'",
        bad=f"status IN {FAILED_STATUSES}",
    )
    return counts_df.select(
        "run_at",
        *aliased_columns(
            records_in="games",
            records_out="IF(bad = 0, good, NULL)",
            error_message="IF(bad > 0, bad || ' game(s) failed', NULL)",
        ),
    )
