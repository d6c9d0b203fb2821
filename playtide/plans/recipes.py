"""Building blocks for declaring a table's transformation and inputs in the lineage registry."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from playtide.plans.warehouse import Warehouse


@dataclass(frozen=True)
class ClockArg:
    """Placeholder that resolves to the warehouse's as-of timestamp or date."""

    attribute: str


NOW, TODAY = ClockArg("as_of"), ClockArg("today")


@dataclass(frozen=True)
class WillStoreArg:
    """Placeholder that resolves to whether the warehouse is about to persist ``table``."""

    table: str


class BulkReadArg:
    """Placeholder that resolves to whether the warehouse is in bulk mode (tables are read in full)."""


class Recipe:
    """A deferred function call. String arguments resolve to tables, and nested recipes to their results."""

    def __init__(self, function: Callable, *args: object, **kwargs: object):
        self.function = function
        self.arguments = args
        self.keywords = kwargs

    def inputs(self) -> set[str]:
        """Return the names of the tables read directly by this recipe and its nested recipes."""
        all_args = [*self.arguments, *self.keywords.values()]
        nested_inputs = (arg.inputs() for arg in all_args if isinstance(arg, Recipe))
        return {arg for arg in all_args if isinstance(arg, str)}.union(*nested_inputs)

    def __call__(self, warehouse: "Warehouse") -> DataFrame:
        def resolve_arg(arg: object) -> object:
            match arg:
                case str():
                    return warehouse[arg]
                case Recipe():
                    return arg(warehouse)
                case ClockArg(attribute):
                    return getattr(warehouse, attribute)
                case WillStoreArg(table):
                    return table in warehouse.storing
                case BulkReadArg():
                    return warehouse.is_in_bulk
            return arg

        kwargs = {name: resolve_arg(arg) for name, arg in self.keywords.items()}
        return self.function(*map(resolve_arg, self.arguments), **kwargs)


@dataclass(frozen=True)
class StoredOrFallback:
    """Resolves to ``stored`` if that table has been built, else to ``shortcut``, a cheaper source of its columns."""

    stored: str
    shortcut: str

    def inputs(self) -> set[str]:
        """Return the name of the table read during a build."""
        return {self.stored}

    def __call__(self, warehouse: "Warehouse") -> DataFrame:
        return warehouse[
            self.stored if warehouse.is_supplied(self.stored) else self.shortcut
        ]


def tables_by_name(*table_names: str) -> Recipe:
    """Return a recipe argument that resolves to a dict of DataFrames keyed by table name."""
    return Recipe(dict, **{name: name for name in table_names})
