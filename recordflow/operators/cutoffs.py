"""Run modes and cutoff criteria that determine which rows of a table a run processes.

Bounds are converted to the field's type, never the reverse, so the predicate can be pushed down to the file scan.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from recordflow.config import Config, ConfigError, validate_choice, required
from recordflow.functions.columns import all_of
from recordflow.functions.times import from_epoch_millis

RUN_MODES = ("filtered", "unfiltered")

# Maps each criteria type to the config keys of its bounds and their comparison operators.
_BOUND_OPERATORS = {
    "before": {"cutoffValue": operator.lt},
    "after": {"cutoffValue": operator.gt},
    "between": {"startValue": operator.ge, "endValue": operator.le},
}


@dataclass(frozen=True)
class Criteria:
    """Keeps rows strictly ``before`` or ``after`` a cutoff, or ``between`` two inclusive bounds.

    Bounds are UTC epoch seconds for date and timestamp fields, and literal values for numeric fields. Null and NaN
    never match.
    """

    kind: str
    field: str
    bounds: tuple[int, ...]

    @classmethod
    def from_config(cls, config: Config) -> "Criteria":
        """Parse ``type``, ``field`` and either ``cutoffValue`` or ``startValue`` and ``endValue`` from the config."""
        kind = validate_choice(
            required(config, "type"), _BOUND_OPERATORS, "criteria type"
        )
        for key in _BOUND_OPERATORS[kind]:
            if type(required(config, key)) is not int:
                raise ConfigError(f"The setting '{key}' must be a whole number")
        return cls(
            kind,
            required(config, "field"),
            tuple(config[key] for key in _BOUND_OPERATORS[kind]),
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        value = F.col(self.field)
        data_type = df.select(value).schema[0].dataType
        comparisons = zip(
            _BOUND_OPERATORS[self.kind].values(), self.bounds, strict=True
        )
        predicates = [
            compare(value, self._bound(bound, data_type))
            for compare, bound in comparisons
        ]
        if isinstance(data_type, DoubleType | FloatType):
            predicates.append(~F.isnan(value))
        return df.filter(all_of(predicates))

    def _bound(self, bound: int, data_type: DataType) -> Column:
        match data_type:
            case NumericType():
                return F.lit(bound)
            case TimestampType():
                return F.timestamp_seconds(F.lit(bound))
            case TimestampNTZType() | DateType():
                return from_epoch_millis(F.lit(bound * 1000))
        raise ConfigError(
            f"The field {self.field} is a {data_type.simpleString()}, not a number, date or time"
        )


@dataclass(frozen=True)
class RunMode:
    """Selects all rows of a table (``unfiltered``) or only those that match the criteria (``filtered``)."""

    name: str
    criteria: Criteria | None = None

    @classmethod
    def from_config(cls, config: Config) -> "RunMode":
        """Parse ``mode`` and ``criteria`` from the config. Criteria are validated even if the mode ignores them."""
        name = validate_choice(required(config, "mode"), RUN_MODES, "run mode")
        criteria = (
            required(config, "criteria")
            if name == "filtered"
            else config.get("criteria")
        )
        return cls(name, None if criteria is None else Criteria.from_config(criteria))

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.criteria(df) if self.name == "filtered" else df
