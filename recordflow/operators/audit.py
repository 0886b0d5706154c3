"""Audit what each mapping rule reads, writes and changes, to provide lineage for mapped data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import quoted
from recordflow.operators.mapping import Mapper, Rule
from recordflow.operators.nested import NestedWriter

_AUDIT_ENTRIES_SCHEMA = """array<struct<
    target_path string, rule_kind string, source_columns string,
    row_count bigint, null_results bigint, changed_rows bigint>>"""


def audit_mapping(df: DataFrame, mapper: Mapper) -> DataFrame:
    """Return one row of audit metrics per rule and target of ``mapper``, computed in a single pass over ``df``.

    Metrics reflect the value at the time of each write, even if later rules overwrite the target. ``changed_rows``
    compares the result with the source, so it is null unless the rule reads exactly one field.
    """
    applicable_rules, _ = mapper.sort_rules(df.columns)
    writes = [(rule, target) for rule in applicable_rules for target in rule.targets]
    traced = _apply_writes_with_trace(df, writes)
    dtypes = dict(traced.dtypes)
    entries = (
        F.struct(
            *map(F.lit, (target, rule.kind, ",".join(rule.reads))),
            F.count("*"),
            F.count_if(F.isnull(f"_after{index}")),
            _count_changed_rows(f"_before{index}", f"_after{index}", dtypes),
        )
        for index, (rule, target) in enumerate(writes)
    )
    audit_log = traced.agg(
        F.array(*entries).cast(_AUDIT_ENTRIES_SCHEMA).alias("entries")
    )
    return audit_log.select(F.lit(mapper.name).alias("processor"), F.inline("entries"))


def _apply_writes_with_trace(
    df: DataFrame, writes: list[tuple[Rule, str]]
) -> DataFrame:
    """Apply the writes, recording each input as ``_before<n>`` and each result as ``_after<n>``."""
    writer = NestedWriter(df)
    for index, (rule, target) in enumerate(writes):
        result = rule.result(writer)
        writer.write([f"_after{index}"], result)
        if len(rule.reads) == 1:
            (field,) = rule.reads
            writer.write(
                [f"_before{index}"],
                F.col(quoted(field) if field == rule.source else field),
            )
        writer.write(target.split("."), result)
    return writer.result()


def _count_changed_rows(
    before_col: str, after_col: str, dtypes: dict[str, str]
) -> Column:
    if before_col not in dtypes:
        return F.lit(None)
    old, new = F.col(before_col), F.col(after_col)
    # Maps and values of different types can only be compared as strings.
    if dtypes[before_col] != dtypes[after_col] or "map<" in dtypes[before_col]:
        old, new = old.cast("string"), new.cast("string")
    return F.count_if(~old.eqNullSafe(new))
