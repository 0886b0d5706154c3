"""Write values to nested DataFrame fields, batching the writes to reduce the number of projections."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from recordflow.functions.columns import quoted


@dataclass
class _Edit:
    """A pending change to one field: either a new value or edits to its child fields."""

    name: str
    value: Column | None = None
    below: dict[str, "_Edit"] = field(default_factory=dict)


class NestedWriter:
    """Applies writes in order, like chained ``withColumn`` calls, but batches independent ones into one projection.

    Later writes overwrite earlier ones. Writing into an existing struct preserves its other fields, and a null struct
    stays null. Writing a nested field under a non-struct value replaces that value with a new struct. Name resolution
    follows ``spark.sql.caseSensitive`` and is case-insensitive by default.
    """

    def __init__(self, df: DataFrame):
        self._rows = df
        self._pending = _Edit("")
        self._case_sensitive = (
            df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        )

    def schema_for(self, columns: Iterable[str]) -> StructType:
        """Return the schema, first flushing if ``columns`` have pending writes so that the next write can read them."""
        if any(self._key(column) in self._pending.below for column in columns):
            self._flush()
        return self._rows.schema

    def write(self, path: Sequence[str], value: Column) -> None:
        """Set the field at ``path``."""
        edit = self._pending
        for name in path:
            if edit.value is not None:
                # Spark must resolve the pending value before we can tell whether it is a struct to preserve.
                self._flush()
                self.write(path, value)
                return
            edit = edit.below.setdefault(self._key(name), _Edit(name))
        edit.value, edit.below = value, {}

    def result(self) -> DataFrame:
        """Return the DataFrame with all writes applied."""
        self._flush()
        return self._rows

    def _key(self, name: str) -> str:
        return name if self._case_sensitive else name.lower()

    def _find(self, schema: StructType, name: str) -> StructField | None:
        return next((f for f in schema if self._key(f.name) == self._key(name)), None)

    def _flush(self) -> None:
        if self._pending.below:
            self._rows = self._rows.withColumns(
                self._edited_fields(self._pending, self._rows.schema, ())
            )
            self._pending = _Edit("")

    def _edited_fields(
        self, edit: _Edit, schema: StructType, path: tuple[str, ...]
    ) -> dict[str, Column]:
        fields = {}
        for child in edit.below.values():
            existing = self._find(schema, child.name)
            fields[child.name] = self._edited_value(
                child, existing and existing.dataType, (*path, child.name)
            )
        return fields

    def _edited_value(
        self, edit: _Edit, existing_type: DataType | None, path: tuple[str, ...]
    ) -> Column:
        if edit.value is not None:
            return edit.value
        if not isinstance(existing_type, StructType):
            fields = self._edited_fields(edit, StructType(), path)
            return F.struct(*(value.alias(name) for name, value in fields.items()))
        struct = F.col(".".join(map(quoted, path)))
        for name, value in self._edited_fields(edit, existing_type, path).items():
            struct = struct.withField(quoted(name), value)
        return struct
