"""Data quality check types. Null values fail only the ``not_null`` check."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.grading import ERROR, WARN
from tillhouse.models.staging import all_not_null


@dataclass(frozen=True)
class Check:
    """Base class for column checks. ``where`` is a SQL predicate that selects the rows to check."""

    column: str
    _: KW_ONLY
    name: str
    severity: str = ERROR
    where: str = "true"

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"severity must be {WARN} or {ERROR}, not {self.severity}")

    def value(self) -> Column:
        """Return the value to count, cast to string, or null if the row has none or is filtered out."""
        return F.when(F.expr(self.where), F.col(self.column).cast("string"))


@dataclass(frozen=True)
class Condition(Check):
    """Counts the rows for which a SQL condition is false."""

    condition: str

    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""
        return F.expr(f"({self.where}) AND NOT ({self.condition})")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts the distinct values that are not in the accepted list."""

    values: Sequence
    _: KW_ONLY
    name: str = "accepted_values"

    def fails(self) -> Column:
        return F.expr(self.where) & ~F.col(self.column).isin(*self.values)

    def value(self) -> Column:
        return F.when(self.fails(), F.col(self.column).cast("string"))


@dataclass(frozen=True)
class Unique(Check):
    """Counts the values that occur more than once. ``column`` may be a comma-separated composite key."""

    _: KW_ONLY
    name: str = "unique"

    def value(self) -> Column:
        columns = self.column.split(",")
        if len(columns) == 1:
            return super().value()
        composite_key = F.array(*[F.col(name).cast("string") for name in columns])
        return F.when(
            F.expr(self.where) & all_not_null(columns), F.to_json(composite_key)
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts the rows whose foreign key is missing from model ``parent``. ``parent_column`` defaults to ``column``."""

    parent: str
    parent_column: str | None = None
    _: KW_ONLY
    name: str = "relationships"

    def parent_value(self) -> Column:
        return F.col(self.parent_column or self.column)


Suite = Mapping[str, Sequence[Check]]


def not_null(*columns: str) -> list[Condition]:
    return [
        Condition(column, f"{column} IS NOT NULL", name="not_null")
        for column in columns
    ]


def positive(column: str) -> Condition:
    return Condition(column, f"{column} > 0", name="positive")


def non_negative(column: str) -> Condition:
    return Condition(column, f"{column} >= 0", name="non_negative")


def percent_range(column: str, severity: str = ERROR) -> Condition:
    return Condition(
        column, f"{column} BETWEEN 0 AND 100", name="percent_range", severity=severity
    )


_CHECK_TYPES = {
    "condition": Condition,
    "accepted_values": AcceptedValues,
    "unique": Unique,
    "relationships": Relationship,
}


def extend_suite(suite: Suite, check_configs: Mapping[str, Sequence[Mapping]]) -> Suite:
    """Return a new suite with extra checks, configured per model as mappings of ``kind`` and constructor arguments."""

    def build_check(config: Mapping) -> Check:
        kwargs = dict(config)
        kind = kwargs.pop("kind", None)
        if kind not in _CHECK_TYPES:
            raise ValueError(
                f"unknown kind of test {kind}; choose from {', '.join(_CHECK_TYPES)}"
            )
        try:
            return _CHECK_TYPES[kind](**kwargs)
        except TypeError as exc:
            raise ValueError(f"cannot read the test {config}: {exc}") from exc

    extra_checks = {
        model: list(map(build_check, configs))
        for model, configs in check_configs.items()
    }
    return {
        model: [*suite.get(model, ()), *extra_checks.get(model, ())]
        for model in {**suite, **extra_checks}
    }
