"""Staging for operational logs: requests, daily refresh stages and build results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import COMPONENTS, FAILED_STATUSES
from playtide.functions.columns import map_lookup, aliased_columns
from playtide.functions.parsing import parse_complete_json, iso_instant
from playtide.operators.dedup import deduplicate_by_key

STAGE_KEY = ("run_id", "stage")
STAGE_ORDER = ("write_id DESC",)

RESULT_KEY = ("invocation_id", "unique_id")
RESULT_ORDER = ("write_id DESC", "result_no DESC")

RESULT_FILE_SCHEMA = """STRUCT<
    metadata STRUCT<invocation_id STRING, generated_at STRING, invocation_started_at STRING>,
    results ARRAY<STRUCT<
        unique_id STRING, status STRING, execution_time DOUBLE, failures INT, message STRING,
        adapter_response STRUCT<rows_affected INT>>>>"""


def stage_ingestion_log(log: DataFrame) -> DataFrame:
    """Return the typed request log with each row's monitored component and outcome."""
    component_cases = " ".join(
        f"WHEN source = '{tag.source}' AND stage = '{tag.stage}' THEN '{name}'"
        for name, tag, *_ in COMPONENTS
        if tag
    )
    return log.select(
        *aliased_columns(
            log_id="run_id",
            logged_at="run_timestamp",
            logged_date_utc="date(run_timestamp)",
        ),
        "source",
        "stage",
        *aliased_columns(
            component=f"CASE {component_cases} END",
            steam_app_id="try_cast(game_id AS BIGINT)",
        ),
        "status",
        *aliased_columns(
            is_success="status = 'success'",
            is_failure=F.col("status").isin(*FAILED_STATUSES),
        ),
        "http_status",
        "error_message",
        "rows_affected",
    )


def latest_stage_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each run and stage."""
    return deduplicate_by_key(writes.drop("run_results"), STAGE_KEY, STAGE_ORDER)


def stage_runs(stages: DataFrame) -> DataFrame:
    """Build the published stage history: one row per run and stage, with component and duration."""
    component_by_stage = {
        component.flow_stage: component.name
        for component in COMPONENTS
        if component.flow_stage
    }
    return stages.select(
        *STAGE_KEY,
        "flow_name",
        map_lookup("stage", component_by_stage).alias("component"),
        "status",
        "started_at",
        "finished_at",
        *aliased_columns(
            duration_s="unix_seconds(finished_at) - unix_seconds(started_at)"
        ),
        "records_in",
        "records_out",
        "error_message",
    )


def result_files(writes: DataFrame) -> DataFrame:
    """Parse every logged result file, recording the reason in ``rejection`` if it is invalid.

    A file whose invocation started before its build is stale output from an earlier build.
    """
    parsed_df = writes.filter("run_results IS NOT NULL").select(
        "write_id",
        "run_id",
        "started_at",
        parse_complete_json("run_results", RESULT_FILE_SCHEMA).alias("file"),
    )
    with_metadata_df = parsed_df.select(
        "*",
        *aliased_columns(
            invocation_id="file.metadata.invocation_id",
            generated_at=iso_instant("file.metadata.generated_at"),
            began_at=iso_instant("file.metadata.invocation_started_at"),
        ),
    )
    rejection_sql = """
        CASE WHEN file IS NULL THEN 'unreadable'
             WHEN invocation_id IS NULL OR generated_at IS NULL THEN 'incomplete_metadata'
             WHEN exists(file.results, r -> r.unique_id IS NULL OR r.status IS NULL)
                 THEN 'incomplete_result'
             WHEN coalesce(began_at, generated_at) < started_at THEN 'stale' END"""
    return with_metadata_df.select(
        "write_id",
        "run_id",
        "invocation_id",
        "generated_at",
        *aliased_columns(results="file.results", rejection=rejection_sql),
    )


def result_rows(files: DataFrame) -> DataFrame:
    """Explode each valid result file into one row per table or test, keeping duplicates."""
    exploded_df = files.selectExpr(
        "*", "posexplode(IF(rejection IS NULL, results, NULL)) AS (result_no, result)"
    )
    return exploded_df.select(
        "invocation_id",
        "result.unique_id",
        "run_id",
        *aliased_columns(
            resource_type="substring_index(result.unique_id, '.', 1)",
            status="result.status",
            is_error="result.status IN ('error', 'fail')",
            execution_time_s="result.execution_time",
            rows_affected="result.adapter_response.rows_affected",
        ),
        "result.failures",
        "result.message",
        "generated_at",
        "write_id",
        "result_no",
    )


def stage_build_results(rows: DataFrame) -> DataFrame:
    """Deduplicate ``result_rows``, keeping the latest result for each table or test in each build."""
    return deduplicate_by_key(rows, RESULT_KEY, RESULT_ORDER).drop(
        "write_id", "result_no"
    )
