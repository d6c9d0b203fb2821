"""Data quality queries for the raw tables in ``data_dir`` and the tables derived from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.plans.lineage import STAR_SCHEMA
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.quality.fingerprints import fingerprints
from playtide.quality.offenders import count_failures_by_game, find_violations
from playtide.quality.rules import build_quality_report
from playtide.quality.suite import BUILD_RULES
from playtide.session import new_work_dir
from playtide.sources.tables import StoredTable

# Growing tables are compared up to this cutoff, so data collected later does not count as a change.
BASELINE_CUTOFF = datetime(2026, 9, 28, tzinfo=UTC)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count, severity and status of each build-time data test."""
    report = build_quality_report(
        spark, load_warehouse_at_collection_end(spark, data_dir), BUILD_RULES
    )
    return report.select("rule_name", "severity", "failures", "status")


def data_test_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row or key that fails a build-time data test."""
    return find_violations(
        spark, load_warehouse_at_collection_end(spark, data_dir), BUILD_RULES
    )


def data_test_failures_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count per game for each build-time data test."""
    return count_failures_by_game(data_test_offenders(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and keys with conflicting records for each raw source."""
    return load_warehouse_at_collection_end(spark, data_dir)["duplicate_audit"]


def duplicate_audit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost estimate of the duplicate rate for each raw source."""
    return load_warehouse_at_collection_end(spark, data_dir)["duplicate_audit_approx"]


def dropped_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw source's retained row count and its dropped row counts by reason."""
    return load_warehouse_at_collection_end(spark, data_dir)["dropped_rows_ledger"]


def warehouse_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fingerprint of every star-schema table and store them as a baseline."""
    warehouse = load_warehouse_at_collection_end(spark, data_dir)
    table_fingerprints = fingerprints(
        {name: warehouse[name] for name in STAR_SCHEMA}, cutoff=BASELINE_CUTOFF
    )
    return StoredTable(spark, new_work_dir(spark, "baseline")).replace(
        table_fingerprints
    )
