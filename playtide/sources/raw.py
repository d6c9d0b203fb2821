"""Readers for the raw tables, stored as one Parquet file or directory per source."""

from pyspark.sql import DataFrame, SparkSession

from playtide.operators.frames import create_empty_df
from playtide.session import configure
from playtide.sources import filesystem, uploads
from playtide.sources.schemas import RAW_SCHEMAS

REFERENCE_FILES = ("games.csv", "overrides.csv", "release_contexts.csv")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``<data_dir>/<name>.parquet`` using its declared schema."""
    return (
        configure(spark)
        .read.schema(RAW_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def load_supplemental_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Load the raw tables that have CSV uploads or no Parquet data in ``data_dir``.

    CSV uploads replace the manually maintained lists and the catalogue, and are appended to the monthly
    player counts. Missing sources are returned as empty tables; only the tracked games list is required.
    """
    paths_by_name = {
        path.rpartition("/")[2]: path
        for path in filesystem.glob(spark, f"{data_dir}/*")
    }
    missing_tables = [
        name for name in RAW_SCHEMAS if f"{name}.parquet" not in paths_by_name
    ]
    tables = {
        name: create_empty_df(spark, RAW_SCHEMAS[name]) for name in missing_tables
    }
    if REFERENCE_FILES[0] in paths_by_name:
        reference_paths = (f"{data_dir}/{name}" for name in REFERENCE_FILES)
        tables["tracked_games"] = uploads.read_hand_kept_lists(spark, *reference_paths)
    elif "tracked_games" in missing_tables:
        raise FileNotFoundError(f"{data_dir} holds no list of tracked games")
    if path := paths_by_name.get("app_list.csv"):
        tables["app_list"] = uploads.read_app_list(spark, path)
    if path := paths_by_name.get("monthly_archive.csv"):
        name = "monthly_players"
        monthly_df = (
            tables[name] if name in missing_tables else read_raw(spark, data_dir, name)
        )
        tables[name] = monthly_df.unionByName(uploads.read_monthly_archive(spark, path))
    return tables
