"""Row-level details of data test failures, for debugging and fixing the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import create_empty_df, union_all
from playtide.quality.rules import RowRule, Rule, TableProvider, get_evaluable_rules

VIOLATIONS_SCHEMA = f"rule_name STRING, table_name STRING, {GAME_ID_COL} BIGINT, failures BIGINT, offender STRING"


def find_violations(
    spark: SparkSession, tables: TableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Return each violating row or key once per rule, with its game ID if available.

    The ``offender`` column holds the row or key as JSON, excluding array columns such as an envelope's
    records. Each rule's ``failures`` sum to its count in ``build_quality_report``. Row rules on the same
    table share one scan and need no shuffle. Rules that cannot be evaluated are logged and skipped.
    """
    row_rules, other_violations = get_evaluable_rules(tables, rules)
    dfs = [
        _find_row_rule_violations(tables[name], name, table_rules)
        for name, table_rules in row_rules.items()
    ]
    dfs += [
        _format_violations(df, rule.table, F.lit(rule.rule_name), rule.weight)
        for rule, df in other_violations
    ]
    return union_all([create_empty_df(spark, VIOLATIONS_SCHEMA), *dfs])


def count_failures_by_game(violations: DataFrame) -> DataFrame:
    """Sum ``find_violations`` failures by rule and game, to distinguish one bad source file from a systemic issue."""
    return violations.groupBy("rule_name", GAME_ID_COL).agg(
        *aliased_columns(failures="sum(failures)")
    )


def _find_row_rule_violations(
    df: DataFrame, table: str, rules: Sequence[RowRule]
) -> DataFrame:
    violated_rules = [
        F.when(F.expr(rule.where) & rule.is_broken(), rule.rule_name) for rule in rules
    ]
    rule_name = F.explode(F.array_compact(F.array(*violated_rules)))
    return _format_violations(
        df.filter(F.coalesce(*violated_rules).isNotNull()),
        table,
        rule_name,
        RowRule.weight,
    )


def _format_violations(
    df: DataFrame, table: str, rule_name: Column, weight: str
) -> DataFrame:
    non_array_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]
    return df.select(
        *aliased_columns(
            rule_name=rule_name,
            table_name=F.lit(table),
            steam_app_id=f"try_cast({GAME_ID_COL if GAME_ID_COL in df.columns else 'NULL'} AS BIGINT)",
            failures=weight,
            offender=F.to_json(
                F.struct(*non_array_columns), {"ignoreNullFields": "false"}
            ),
        )
    )
