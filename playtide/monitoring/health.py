"""Health status (ok, warn or fail) per monitored component, as of a caller-supplied time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import BUILD_COMPONENT, COMPONENTS, HOURLY_COMPONENT
from playtide.functions.clock import hours_between
from playtide.functions.columns import map_lookup, aliased_columns
from playtide.functions.numbers import rounded_ratio
from playtide.monitoring.ingestion import OUTCOME_COUNTS, PERIOD_STATUS
from playtide.operators.frames import create_literal_df, union_all

UNHEALTHY_STATUSES = ("failed", "partial", "skipped")

# A stage that started within this many hours before the latest request counts as the same run.
SAME_RUN_HOURS = 6


def component_health(
    log: DataFrame, stages: DataFrame, results: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each component's health from the request log, stage history and build results.

    The status is ``fail`` if the component never succeeded or its last attempt was unsuccessful,
    and ``warn`` if its last success is overdue. Staleness alone never causes ``fail``, because
    collection may have been paused on purpose.
    """
    thresholds_df = create_literal_df(
        log.sparkSession,
        [(component.name, component.ok_hours) for component in COMPONENTS],
        "component STRING, ok_hours DOUBLE",
    )
    summaries_df = union_all(
        [
            thresholds_df,
            _summarize_requests(log),
            _summarize_stages(stages),
            _summarize_builds(results),
        ],
        fill_missing=True,
    )
    merged_df = summaries_df.groupBy("component").agg(
        *(F.max(name).alias(name) for name in summaries_df.drop("component").columns)
    )
    use_stage_status = f"""logged_at IS NULL
                        OR started_at > logged_at - INTERVAL {SAME_RUN_HOURS} HOURS"""
    seconds_since_success = F.unix_seconds(F.lit(as_of)) - F.unix_seconds(
        "last_success_at"
    )
    status_df = merged_df.select(
        "component",
        *aliased_columns(
            last_attempt_at="greatest(logged_at, started_at, generated_at)"
        ),
        "last_success_at",
        *aliased_columns(
            last_status=f"IF({use_stage_status}, coalesce(stage_status, 'never_run'), log_status)",
            last_error=f"IF({use_stage_status}, stage_error, log_error)",
            hours_since_last_success=rounded_ratio(
                seconds_since_success, "3600", places=2
            ),
        ),
        "ok_hours",
        "build_has_error",
    )
    health_status_sql = f"""
        CASE WHEN last_success_at IS NULL OR last_status IN {UNHEALTHY_STATUSES} OR build_has_error
                 THEN 'fail'
             WHEN hours_since_last_success > ok_hours THEN 'warn'
             ELSE 'ok' END"""
    return status_df.select(
        "*", *aliased_columns(health_status=health_status_sql)
    ).drop("build_has_error")


def with_data_age(
    health: DataFrame, freshness: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each component's health with its data age, based on the last build's freshness table.

    A collector can be healthy while the warehouse is stale, so data age never affects the status.
    """
    joined_df = health.join(freshness, "component", "left").withColumn(
        "checked_at", F.lit(as_of)
    )
    return joined_df.select(
        "component",
        "health_status",
        "last_status",
        "last_success_at",
        "hours_since_last_success",
        "ok_hours",
        *aliased_columns(
            expected_interval_hours=f"IF(component = '{HOURLY_COMPONENT}', 1, 24)",
            latest_data_in_warehouse_at="latest_data_at",
            data_age_hours=hours_between("latest_data_at", "checked_at"),
        ),
        "checked_at",
    )


def check_health_rules(health: DataFrame) -> DataFrame:
    """Add ``follows_rules``, true if a row's status and threshold agree with its other columns.

    ``fail`` is always accepted for the build component, because an error in its latest results is
    not visible in these columns.
    """
    is_down = F.col("last_success_at").isNull() | F.col("last_status").isin(
        *UNHEALTHY_STATUSES
    )
    is_overdue = F.col("hours_since_last_success") > F.col("ok_hours")
    health_status = F.col("health_status")
    is_valid_status = (
        F.when(
            health_status == "fail", is_down | (F.col("component") == BUILD_COMPONENT)
        )
        .when(health_status == "warn", ~is_down & is_overdue)
        .when(health_status == "ok", ~is_down & ~is_overdue)
    )
    expected_ok_hours = map_lookup(
        "component", {component.name: component.ok_hours for component in COMPONENTS}
    )
    follows_rules = (
        is_valid_status & (F.col("ok_hours") == expected_ok_hours)
    ).eqNullSafe(True)
    return health.withColumn("follows_rules", follows_rules)


def enforce_health_rules(checked_df: DataFrame) -> DataFrame:
    """Assert on the output of ``check_health_rules``; an invalid row raises when it is evaluated."""
    message = F.concat(F.lit("The rating breaks the health rules: "), "component")
    return checked_df.filter(F.assert_true("follows_rules", message).isNull()).drop(
        "follows_rules"
    )


def _latest_error_sql(timestamp_col: str, among: str = "true") -> str:
    return f"""max_by(error_message, ({timestamp_col}, error_message))
               FILTER (WHERE {among} AND error_message IS NOT NULL)"""


def _summarize_requests(log: DataFrame) -> DataFrame:
    period_sql = f"""IF(component = '{HOURLY_COMPONENT}',
                    date_trunc('hour', logged_at), date_trunc('day', logged_at))"""
    periods_df = (
        log.filter("component IS NOT NULL")
        .groupBy(*aliased_columns(period=period_sql), "component")
        .agg(
            *aliased_columns(
                **OUTCOME_COUNTS,
                newest="max(logged_at)",
                newest_success="max(logged_at) FILTER (WHERE is_success)",
                error=_latest_error_sql("logged_at", among="is_failure"),
            )
        )
    )
    return periods_df.groupBy("component").agg(
        *aliased_columns(
            logged_at="max(newest)",
            last_success_at="max(newest_success)",
            log_status=f"max_by({PERIOD_STATUS}, period)",
            log_error="max_by(error, period)",
        )
    )


def _summarize_stages(stages: DataFrame) -> DataFrame:
    return (
        stages.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            *aliased_columns(
                started_at="max(started_at)",
                last_success_at="max(finished_at) FILTER (WHERE status = 'success')",
                stage_status="max_by(status, (started_at, run_id))",
                stage_error=_latest_error_sql("started_at"),
            )
        )
    )


def _summarize_builds(results: DataFrame) -> DataFrame:
    builds_df = results.groupBy("invocation_id").agg(
        *aliased_columns(
            generated_at="max(generated_at)", has_error="bool_or(is_error)"
        )
    )
    return builds_df.agg(
        *aliased_columns(
            component=f"'{BUILD_COMPONENT}'",
            generated_at="max(generated_at)",
            last_success_at="max(generated_at) FILTER (WHERE NOT has_error)",
            build_has_error="max_by(has_error, (generated_at, has_error))",
        )
    )
