"""Declarative data quality rules and the report that evaluates them."""

import json
import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import KW_ONLY, asdict, dataclass
from functools import partial, reduce
from itertools import chain
from operator import or_
from typing import ClassVar, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playtide.bookkeeping import best_effort
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import create_literal_df, create_empty_df, union_all
from playtide.operators.repeats import find_duplicate_keys
from playtide.parallel import run_concurrently

logger = logging.getLogger(__name__)

FAILURE_COUNTS_SCHEMA = "rule_name STRING, failures BIGINT"


class TableProvider(Protocol):
    """A lookup from table name to DataFrame, such as a ``Warehouse`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Rule(ABC):
    """A test of ``column``, a SQL expression, on the rows of ``table`` that match ``where``."""

    kind: ClassVar[str]
    # SQL expression for the number of failures that each violation row represents.
    weight: ClassVar[str] = "1L"
    _kinds: ClassVar[dict[str, type["Rule"]]] = {}

    table: str
    column: str
    _: KW_ONLY
    where: str = "true"
    severity: str = "error"
    name: str | None = None

    def __init_subclass__(cls) -> None:
        if "kind" in vars(cls):
            cls._kinds[cls.kind] = cls

    def to_json(self) -> str:
        """Serialize the full rule definition so it can be stored with its result."""
        return json.dumps({"kind": self.kind, **asdict(self)}, default=str)

    @classmethod
    def from_json(cls, definition: str) -> "Rule | None":
        """Deserialize ``to_json`` output, or return None if no rule class of that kind has been imported."""
        fields = json.loads(definition)
        rule_class = cls._kinds.get(fields.pop("kind"))
        return rule_class and rule_class(**fields)

    @property
    def rule_name(self) -> str:
        """The explicit name, or a default built from the table, columns and kind."""
        return self.name or f"{self.table}.{self.column.replace(', ', '+')}.{self.kind}"

    def tables(self) -> set[str]:
        """Return the names of the tables that the rule reads."""
        return {self.table}

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the rows or keys that violate the rule, for debugging and fixing the data."""

    def _rows(self, tables: TableProvider) -> DataFrame:
        return tables[self.table].filter(self.where)


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule evaluated on each row independently. Row rules on the same table share a single scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for violating rows, ignoring the ``where`` filter."""

    def violations(self, tables: TableProvider) -> DataFrame:
        return self._rows(tables).filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowRule):
    """The value must not be null."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return F.expr(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Non-null values must be in ``values``."""

    kind = "accepted_values"
    values: Sequence[object]

    def is_broken(self) -> Column:
        return ~F.expr(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange(RowRule):
    """Non-null values must be between ``low`` and ``high``, inclusive."""

    kind = "range"
    low: float = float("-inf")
    high: float = float("inf")

    def is_broken(self) -> Column:
        return ~F.expr(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class Unique(Rule):
    """Keys must be unique. ``column`` lists the key columns, and each duplicate key counts as one failure."""

    kind = "unique"

    def violations(self, tables: TableProvider) -> DataFrame:
        key_columns = [name.strip() for name in self.column.split(",")]
        return find_duplicate_keys(self._rows(tables), key_columns)


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Non-null values must exist in the same column of ``parent``. Each orphan row counts as one failure."""

    kind = "relationship"
    weight = "orphans"
    parent: str

    def tables(self) -> set[str]:
        return {self.table, self.parent}

    def violations(self, tables: TableProvider) -> DataFrame:
        key_counts = (
            self._rows(tables)
            .groupBy(self.column)
            .agg(*aliased_columns(orphans="count(*)"))
            .dropna()
        )
        return key_counts.join(
            tables[self.parent].select(self.column), self.column, "left_anti"
        )


def build_quality_report(
    spark: SparkSession, tables: TableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its ``failures`` and a ``status`` of pass, warn or fail.

    The report is a single lazy plan, so tables derived from the same inputs reuse their shuffles. A rule
    that references a missing table or column gets the status ``error`` without blocking other rules.
    """
    return _with_status(rules, _count_failures(spark, tables, rules))


def run_data_tests(
    spark: SparkSession, tables: TableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Eagerly compute the same report as ``build_quality_report``, with one job per table.

    Intended for large rule sets. Only one count per rule is collected to the driver. An unreadable
    table affects only its own rules.
    """

    def run_table_tests(table: str) -> list[Row]:
        with best_effort(f"test {table}"):
            table_rules = [rule for rule in rules if rule.table == table]
            return _count_failures(spark, tables, table_rules, is_alone=True).collect()
        return []

    jobs = [
        partial(run_table_tests, table)
        for table in dict.fromkeys(rule.table for rule in rules)
    ]
    counts = chain.from_iterable(run_concurrently(spark, jobs))
    return _with_status(rules, create_literal_df(spark, counts, FAILURE_COUNTS_SCHEMA))


def get_evaluable_rules(
    tables: TableProvider, rules: Sequence[Rule]
) -> tuple[dict[str, list[RowRule]], list[tuple[Rule, DataFrame]]]:
    """Return row rules grouped by table, and the other rules paired with their violations.

    Rules that cannot be evaluated are logged and skipped.
    """
    row_rules = defaultdict(list)
    other_violations = []
    for rule in rules:
        try:
            violations = rule.violations(tables)
        except (AnalysisException, KeyError) as error:
            logger.error("Rule %s cannot be evaluated: %s", rule.rule_name, error)
            continue
        if isinstance(rule, RowRule):
            row_rules[rule.table].append(rule)
        else:
            other_violations.append((rule, violations))
    return row_rules, other_violations


def _count_failures(
    spark: SparkSession,
    tables: TableProvider,
    rules: Sequence[Rule],
    *,
    is_alone: bool = False,
) -> DataFrame:
    counts, (row_rules, other_violations) = [
        create_empty_df(spark, FAILURE_COUNTS_SCHEMA)
    ], get_evaluable_rules(tables, rules)
    for rule, violations in other_violations:
        failures_sql = f"coalesce(sum({rule.weight}), 0)"
        counts.append(
            violations.agg(
                *aliased_columns(rule_name=F.lit(rule.rule_name), failures=failures_sql)
            )
        )
    for name, table_rules in row_rules.items():
        # Spark can push this filter below a table's shuffle, which would stop other tests from reusing that shuffle.
        is_violation = reduce(
            or_, (F.expr(rule.where) & rule.is_broken() for rule in table_rules)
        )
        df = (
            tables[name].filter(is_violation)
            if is_alone and not other_violations
            else tables[name]
        )
        counts.append(_count_row_failures(df, table_rules))
    return union_all(counts)


def _with_status(rules: Sequence[Rule], counts: DataFrame) -> DataFrame:
    if len({rule.rule_name for rule in rules}) < len(rules):
        raise ValueError("Two rules have the same name")
    rule_metadata = create_literal_df(
        counts.sparkSession,
        [(rule.rule_name, rule.table, rule.kind, rule.severity) for rule in rules],
        "rule_name STRING, table_name STRING, kind STRING, severity STRING",
    )
    status = """CASE WHEN failures IS NULL THEN 'error'
                     WHEN failures = 0 THEN 'pass'
                     WHEN severity = 'warn' THEN 'warn'
                     ELSE 'fail' END"""
    return rule_metadata.join(counts, "rule_name", "left").select(
        "*", *aliased_columns(status=status)
    )


def _count_row_failures(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    count_exprs = (
        F.struct(
            F.lit(rule.rule_name).alias("rule_name"),
            F.count_if(F.expr(rule.where) & rule.is_broken()).alias("failures"),
        )
        for rule in rules
    )
    return df.agg(F.array(*count_exprs).alias("counts")).select(F.inline("counts"))
