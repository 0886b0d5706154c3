"""Apply configured mapping rules (copies, constants and transforms) to flat or nested target columns.

A mapping is a pure projection: it needs no shuffle, keeps every input column and also works on streaming DataFrames.
"""

import json
import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from recordflow.config import Config, ConfigError, validate_choice, required
from recordflow.functions.columns import quoted
from recordflow.functions.constants import (
    CONSTANT_TYPES,
    typed_literal,
    parse_typed_value,
)
from recordflow.functions.transforms import SourceColumn, Transform
from recordflow.operators.nested import NestedWriter

logger = logging.getLogger(__name__)

DEFAULT_PROCESSOR_NAME = "MappingProcessor"


@dataclass(frozen=True)
class Rule:
    """Writes a source column, a constant or a transform result to each dotted path in ``targets``, in order."""

    targets: tuple[str, ...]
    source: str | None = None
    value: str | None = None
    value_type: DataType = StringType()
    transform: Transform | None = None

    def __post_init__(self):
        for target in self.targets:
            if not all(target.split(".")):
                raise ConfigError(
                    f"A target path can't be empty or have an empty part: '{target}'"
                )
        if self.kind == "constant":
            parse_typed_value(self.value, self.value_type)

    @classmethod
    def from_config(cls, config: Config) -> "Rule":
        """Build a rule from its config.

        Expects ``to`` plus ``from`` for a copy, ``value`` and ``type`` for a constant, or ``from``, ``transform`` and
        ``args`` for a transform.
        """
        targets = required(config, "to")
        value = config.get("value")
        transform = config.get("transform")
        type_name = (
            "string" if value is None else (config.get("type") or "string").lower()
        )
        return cls(
            targets=(targets,) if isinstance(targets, str) else tuple(targets),
            source=config.get("from"),
            value=value if isinstance(value, str | None) else json.dumps(value),
            value_type=CONSTANT_TYPES[
                validate_choice(type_name, CONSTANT_TYPES, "constant type")
            ],
            transform=(
                None
                if transform is None
                else Transform.of(transform, config.get("args"))
            ),
        )

    @property
    def kind(self) -> str | None:
        """The rule type: ``copy``, ``constant`` or ``transform``, or None if the settings match none of these."""
        if self.value is not None:
            return (
                "constant" if self.source is None and self.transform is None else None
            )
        if self.transform is not None:
            return (
                "transform"
                if self.source is not None or not self.transform.reads_source
                else None
            )
        return None if self.source is None else "copy"

    @property
    def reads(self) -> tuple[str, ...]:
        """The fields that the rule's result depends on."""
        source_fields = () if self.source is None else (self.source,)
        if self.transform is None:
            return source_fields
        return (
            source_fields if self.transform.reads_source else ()
        ) + self.transform.fields

    @property
    def origin(self) -> str:
        """The label that identifies the rule in warnings."""
        return self.source or self.value or "unknown"

    def result(self, writer: NestedWriter) -> Column:
        """Build the rule's column expression, taking earlier writes into account."""
        if self.kind == "constant":
            return typed_literal(self.value, self.value_type)
        schema = writer.schema_for(
            [*self.reads, *(path.partition(".")[0] for path in self.reads)]
        )
        if self.source not in self.reads:
            return self.transform(None)
        source = SourceColumn(F.col(quoted(self.source)), schema[self.source].dataType)
        return self.transform(source) if self.transform else source.column


@dataclass(frozen=True)
class Mapper:
    """A named list of mapping rules; call it on a DataFrame or pass it to ``DataFrame.transform``.

    A rule's source is a case-sensitive top-level column name, and its value reflects earlier rules. By default the
    source must be an input column, and rules that can't be applied are skipped with a warning. With ``strict``, the
    source may also be an earlier rule's output, and rules that can't be applied raise ``ConfigError``.
    """

    rules: tuple[Rule, ...]
    name: str = DEFAULT_PROCESSOR_NAME
    strict: bool = False

    @classmethod
    def from_config(cls, config: Config) -> "Mapper":
        """Build a mapper from ``mappings`` and the optional ``id``, ``type`` and ``strict`` config keys."""
        validate_choice(
            config.get("type", DEFAULT_PROCESSOR_NAME),
            [DEFAULT_PROCESSOR_NAME],
            "processor type",
        )
        rules = tuple(
            Rule.from_config(rule_config)
            for rule_config in required(config, "mappings")
        )
        return cls(
            rules,
            config.get("id") or DEFAULT_PROCESSOR_NAME,
            bool(config.get("strict")),
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        valid_rules, skipped_rules = self.sort_rules(df.columns)
        if skipped_rules:
            labels = ", ".join(dict.fromkeys(rule.origin for rule in skipped_rules))
            logger.warning(
                "%s skips rules that are invalid or lack their source: %s",
                self.name,
                labels,
            )
        self._warn_about_collisions(
            [target for rule in valid_rules for target in rule.targets]
        )
        writer = NestedWriter(df)
        for rule in valid_rules:
            for target in rule.targets:
                writer.write(target.split("."), rule.result(writer))
        return writer.result()

    def sort_rules(self, columns: Iterable[str]) -> tuple[list[Rule], list[Rule]]:
        """Split the rules into valid and skipped lists for the given input columns."""
        available_columns = set(columns)
        valid_rules, skipped_rules = [], []
        for rule in self.rules:
            is_valid = rule.kind is not None and (
                rule.source is None or rule.source in available_columns
            )
            (valid_rules if is_valid else skipped_rules).append(rule)
            if self.strict:
                if not is_valid:
                    reason = (
                        f"lacks its source column '{rule.source}'"
                        if rule.kind
                        else "has conflicting settings"
                    )
                    raise ConfigError(
                        f"The rule for {', '.join(rule.targets)} {reason}"
                    )
                available_columns.update(
                    target.partition(".")[0] for target in rule.targets
                )
        return valid_rules, skipped_rules

    def _warn_about_collisions(self, targets: list[str]) -> None:
        if duplicates := [
            target for target, count in Counter(targets).items() if count > 1
        ]:
            logger.warning(
                "%s writes targets more than once; the last write wins: %s",
                self.name,
                ", ".join(duplicates),
            )
        parent_paths = {
            target[:index]
            for target in targets
            for index, char in enumerate(target)
            if char == "."
        }
        if conflicts := sorted(parent_paths.intersection(targets)):
            logger.warning(
                "%s mixes flat and nested writes; the last write wins: %s",
                self.name,
                ", ".join(conflicts),
            )


def apply_mappings(
    df: DataFrame, rules: Iterable[Config], strict: bool = False
) -> DataFrame:
    """Apply a list of mapping rule configs to ``df``."""
    return Mapper.from_config({"mappings": list(rules), "strict": strict})(df)
