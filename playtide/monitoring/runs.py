"""History of refresh runs and warehouse builds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import BUILD_STAGE, HOURLY_COMPONENT, UPSTREAM_STAGES
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import union_all
from playtide.operators.ranking import top_n


def run_readiness(stages: DataFrame, min_resolved: int = 1) -> DataFrame:
    """Return, per run, whether all upstream stages succeeded and which ones block the build."""
    is_passing = f"status = 'success' AND (stage != 'resolve_ids' OR records_out >= {min_resolved})"
    runs_df = stages.groupBy("run_id").agg(
        F.array_compact(
            F.array(
                *(
                    F.expr(
                        f"IF(count_if(stage = '{stage}' AND {is_passing}) = 0, '{stage}', NULL)"
                    )
                    for stage in UPSTREAM_STAGES
                )
            )
        ).alias("blocking")
    )
    return runs_df.select(
        "run_id",
        *aliased_columns(
            stages_passed=f"{len(UPSTREAM_STAGES)}L - array_size(blocking)",
            is_ready="array_size(blocking) = 0",
            blockers="nullif(array_join(blocking, ', '), '')",
        ),
    )


def build_history(results: DataFrame, stages: DataFrame) -> DataFrame:
    """Summarize each build: table and test counts by result, execution time and overall status."""
    is_table = "resource_type IN ('model', 'seed')"
    is_test = "resource_type = 'test'"
    count_exprs = {
        "models_ok": f"count_if({is_table} AND status = 'success')",
        "models_error": f"count_if({is_table} AND status = 'error')",
        "models_skipped": f"count_if({is_table} AND status = 'skipped')",
        "tests_pass": f"count_if({is_test} AND status = 'pass')",
        "tests_warn": f"count_if({is_test} AND status = 'warn')",
        "tests_fail": f"count_if({is_test} AND is_error)",
        "tests_skipped": f"count_if({is_test} AND status = 'skipped')",
    }
    builds_df = results.groupBy("invocation_id").agg(
        *aliased_columns(
            run_id="min(run_id)",
            generated_at="max(generated_at)",
            node_time_s="sum(execution_time_s)",
            **count_exprs,
        )
    )
    build_times_df = stages.filter(F.col("stage") == BUILD_STAGE).select(
        "run_id", "started_at", "finished_at"
    )
    return builds_df.join(build_times_df, "run_id", "left").select(
        "invocation_id",
        "run_id",
        "started_at",
        *aliased_columns(finished_at="coalesce(finished_at, generated_at)"),
        "generated_at",
        "node_time_s",
        *count_exprs,
        *aliased_columns(overall_status="""
                CASE WHEN models_error + tests_fail > 0 THEN 'failed'
                     WHEN tests_warn + models_skipped + tests_skipped > 0 THEN 'warn'
                     ELSE 'success' END"""),
    )


def recent_runs(
    stages: DataFrame,
    builds: DataFrame,
    daily: DataFrame,
    today: date,
    *,
    n_stages: int = 30,
    n_builds: int = 10,
) -> DataFrame:
    """Return the latest stages and builds, and the least complete past day of hourly collection."""
    latest_stages_df = top_n(
        stages, n_stages, ["started_at DESC", "stage", "run_id"]
    ).selectExpr(
        "'stages' AS list_name",
        "position",
        "concat(run_id, '|', stage) AS item",
        "started_at AS happened_at",
        "status",
    )
    latest_builds_df = top_n(
        builds, n_builds, ["finished_at DESC", "invocation_id"]
    ).selectExpr(
        "'builds' AS list_name",
        "position",
        "invocation_id AS item",
        "finished_at AS happened_at",
        "overall_status AS status",
    )
    past_days_df = daily.filter(
        (F.col("component") == HOURLY_COMPONENT) & (F.col("activity_date") < today)
    )
    worst_day_df = top_n(
        past_days_df, 1, ["completeness_pct", "activity_date"]
    ).selectExpr(
        "'worst_hourly_day' AS list_name",
        "position",
        "component AS item",
        "timestamp(activity_date) AS happened_at",
        "completeness_pct",
    )
    return union_all(
        [latest_stages_df, latest_builds_df, worst_day_df], fill_missing=True
    )
