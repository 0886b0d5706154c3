"""File feed configuration: file format, row validation rules and output locations."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.config import Config, ConfigError, validate_choice, required

CELL_TYPES = ("integer", "decimal", "date")
FOLDER_KINDS = ("inbox", "output", "archive")

# Maps object key placeholders to columns. The file name is substituted last because it may contain placeholder text.
_KEY_PLACEHOLDERS = {
    "{source}": "source_name",
    "{date}": "business_date",
    "{file}": "file_name",
}


@dataclass(frozen=True)
class ColumnRule:
    """Validation rule for the column at ``col_index`` (1-based). Checks set to None are skipped."""

    col_index: int
    required: bool | None = None
    cell_type: str | None = None
    cell_pattern: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] | None = None
    max_length: int | None = None

    def __post_init__(self):
        if self.cell_type is not None:
            validate_choice(self.cell_type, CELL_TYPES, "cell type")

    @classmethod
    def from_config(cls, config: Config) -> "ColumnRule":
        """Build a rule from config. Unknown keys are rejected so that a typo can't silently disable a check."""
        _reject_unknown_settings(config, cls, "column rule setting")
        return cls(
            **{
                **config,
                "col_index": config.get("col_index"),
                "allowed": _drop_nulls(config.get("allowed")),
            }
        )


@dataclass(frozen=True)
class FeedSource:
    """A feed with the file layout ``<header_prefix> YYYYDDD``, column names, rows, ``<trailer_prefix> <row count>``.

    The ``inbox``, ``output`` and ``archive`` folders default to ``<root>/<source_name>/<kind>``. ``max_files`` limits
    the number of files per batch for this source and defaults to the ingestion job's limit.
    """

    source_name: str
    allowed_extensions: tuple[str, ...]
    header_prefix: str
    trailer_prefix: str
    column_delimiter: str
    expected_columns: tuple[str, ...]
    column_rules: tuple[ColumnRule, ...] = ()
    clean_header: bool = True
    key_template: str = "{source}/{date}/{file}.csv"
    tagging: bool = True
    inbox: str | None = None
    output: str | None = None
    archive: str | None = None
    max_files: int | None = None

    def __post_init__(self):
        if not self.column_delimiter:
            raise ConfigError(f"The source {self.source_name} needs a column delimiter")

    @classmethod
    def from_config(cls, config: Config) -> "FeedSource":
        """Build a source from a config whose keys match the field names."""
        _reject_unknown_settings(config, cls, "source setting")
        optional_keys = (
            "clean_header",
            "key_template",
            "tagging",
            "max_files",
            *FOLDER_KINDS,
        )
        return cls(
            source_name=required(config, "source_name"),
            allowed_extensions=_drop_nulls(required(config, "allowed_extensions")),
            header_prefix=required(config, "header_prefix"),
            trailer_prefix=required(config, "trailer_prefix"),
            column_delimiter=required(config, "column_delimiter"),
            expected_columns=_drop_nulls(required(config, "expected_columns")),
            column_rules=tuple(
                map(
                    ColumnRule.from_config,
                    _drop_nulls(config.get("column_rules") or ()),
                )
            ),
            **{
                name: config[name]
                for name in optional_keys
                if config.get(name) is not None
            },
        )

    def folder(self, root: str, kind: str) -> str:
        """Return the path of the source's ``inbox``, ``output`` or ``archive`` folder."""
        return getattr(self, kind) or f"{root}/{self.source_name}/{kind}"


def sources_from_table(config_df: DataFrame) -> list[FeedSource]:
    """Load sources, sorted by name, from a config table with one row per source."""
    sources = (
        FeedSource.from_config(row.asDict(recursive=True))
        for row in config_df.collect()
    )
    return sorted(sources, key=lambda source: source.source_name)


def get_source_by_name(sources: Sequence[FeedSource], name: str) -> FeedSource:
    """Return the source with the given name."""
    sources_by_name = {source.source_name: source for source in sources}
    return sources_by_name[validate_choice(name, sources_by_name, "source")]


def source_setting_column(
    sources: Sequence[FeedSource],
    getter: Callable[[FeedSource], Any],
    data_type: str = "string",
) -> Column:
    """Look up ``getter(source)`` by each row's ``source_name``, as Spark type ``data_type``; null if unmatched."""
    lookup_json = json.dumps({source.source_name: getter(source) for source in sources})
    return F.from_json(F.lit(lookup_json), f"map<string, {data_type}>")[
        F.col("source_name")
    ]


def object_key(sources: Sequence[FeedSource]) -> Column:
    """Build each file's object store key from its source's key template."""
    key = source_setting_column(sources, lambda source: source.key_template)
    for placeholder, column in _KEY_PLACEHOLDERS.items():
        key = F.replace(key, F.lit(placeholder), F.col(column).cast("string"))
    return key


def _reject_unknown_settings(config: Config, config_class: type, label: str) -> None:
    field_names = [field.name for field in fields(config_class)]
    for name in config:
        validate_choice(name, field_names, label)


def _drop_nulls(values: Sequence | None) -> tuple | None:
    return (
        None
        if values is None
        else tuple(value for value in values if value is not None)
    )
