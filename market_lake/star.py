"""Container for the star schema: a price fact table and its four dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from market_lake.schemas import FACT_TABLE

_ATTRIBUTES = {
    "dim_category": "categories",
    "dim_platform": "platforms",
    "dim_crypto": "coins",
    "dim_date": "dates",
    FACT_TABLE: "facts",
}


class _LazyTable:
    """Descriptor that accepts a DataFrame, or a loader function that is called on first access."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __set__(
        self, instance: "Star", table: DataFrame | Callable[[], DataFrame]
    ) -> None:
        vars(instance)[self._name] = cache(table) if callable(table) else lambda: table

    def __get__(self, instance: "Star | None", owner: type) -> DataFrame:
        if instance is None:
            raise AttributeError(f"{self._name} has no default")
        return vars(instance)[self._name]()


@dataclass(frozen=True)
class Star:
    """The five warehouse tables, or a set of Gold runs when each table has a ``run_date`` column."""

    categories: DataFrame = _LazyTable()
    platforms: DataFrame = _LazyTable()
    coins: DataFrame = _LazyTable()
    dates: DataFrame = _LazyTable()
    facts: DataFrame = _LazyTable()

    @classmethod
    def read(cls, reader: Callable[[str], DataFrame]) -> "Star":
        """Build a ``Star`` that lazily loads each table by calling ``reader`` with its name."""
        return cls(
            **{
                attribute: partial(reader, name)
                for name, attribute in _ATTRIBUTES.items()
            }
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTRIBUTES[name])

    def with_tables(self, **tables: DataFrame) -> "Star":
        """Return a copy with the given tables replaced, without loading the others."""
        return Star(**{**vars(self), **tables})
