import random

import pytest

from recordflow.config import ConfigError
from recordflow.jobs.mapping import (
    LatestRecordsTable,
    ProcessorChain,
    log_mapping_audit,
    run_chain,
)
from recordflow.operators.audit import audit_mapping
from recordflow.operators.mapping import Mapper, apply_mappings
from tests.helpers import get_physical_plan, collect_sorted_rows, table


def copy(source, *targets):
    return {"from": source, "to": list(targets)}


@pytest.fixture
def person(spark):
    # The personal names in this file are fictional.
    schema = "given string, family string, age int, missing string, user struct<age int, home struct<city string>>"
    return table(spark, schema, [("Ada", "Vex", 41, None, {"age": 30, "home": None})])


def map_first_row(df, *rules, strict=False):
    return apply_mappings(df, rules, strict).first().asDict(recursive=True)


def test_copy_writes_flat_and_nested_targets_and_preserves_input(person):
    row = map_first_row(
        person, copy("given", "label", "a.b.c"), copy("age", "a.b.years")
    )
    assert row == {
        **person.first().asDict(recursive=True),
        "label": "Ada",
        "a": {"b": {"c": "Ada", "years": 41}},
    }


def test_null_source_produces_null_struct_field(person):
    assert map_first_row(person, copy("missing", "name.first"))["name"] == {
        "first": None
    }


def test_nested_write_preserves_sibling_fields_and_null_structs(person):
    row = map_first_row(
        person, copy("given", "user.name", "user.home.owner", "user.age.by")
    )
    assert row["user"] == {"age": {"by": "Ada"}, "home": None, "name": "Ada"}


def test_target_with_different_case_preserves_sibling_fields(person):
    assert map_first_row(person, copy("given", "USER.name"))["USER"]["age"] == 30


def test_later_rule_extends_copied_struct(person):
    row = map_first_row(person, copy("user", "backup"), copy("given", "backup.name"))
    assert row["backup"] == {"age": 30, "home": None, "name": "Ada"}


def test_last_write_wins_with_warnings(person, caplog):
    rules = [
        copy("given", "full", "holder", "contact.name"),
        copy("family", "full", "holder.name", "contact"),
    ]
    row = map_first_row(person, *rules)
    assert (row["full"], row["holder"], row["contact"]) == (
        "Vex",
        {"name": "Vex"},
        "Vex",
    )
    assert [message.rpartition(": ")[2] for message in caplog.messages] == [
        "full",
        "contact, holder",
    ]


def test_skips_invalid_rules_with_one_warning(person, caplog):
    rules = [
        copy("given", "fresh"),
        copy("fresh", "a"),
        copy("GIVEN", "b"),
        copy("user.age", "c"),
        {"from": "age", "value": "1", "to": ["d"]},
        {"transform": "trim", "to": ["e"]},
    ]
    assert apply_mappings(person, rules).columns == [*person.columns, "fresh"]
    assert [message.rpartition(": ")[2] for message in caplog.messages] == [
        "fresh, GIVEN, user.age, age, unknown"
    ]


def test_source_column_reflects_earlier_writes(person):
    row = map_first_row(
        person, copy("given", "before"), copy("family", "given"), copy("given", "after")
    )
    assert (row["before"], row["after"]) == ("Ada", "Vex")


def test_strict_mode_chains_rules_and_rejects_missing_source(person):
    assert (
        map_first_row(
            person, copy("given", "fresh"), copy("fresh", "again"), strict=True
        )["again"]
        == "Ada"
    )
    with pytest.raises(ConfigError, match="'nickname'"):
        map_first_row(person, copy("nickname", "a"), strict=True)


def test_supports_special_characters_in_column_names(spark):
    df = table(spark, "`a.b` string, `c d` string", [("dotted", "spaced")])
    assert map_first_row(df, copy("a.b", "x y.z"), copy("c d", "x y.it`s"))["x y"] == {
        "z": "dotted",
        "it`s": "spaced",
    }


@pytest.mark.parametrize("seed", range(8))
def test_batched_writes_match_sequential_writes(person, seed):
    rng = random.Random(seed)

    def make_random_path():
        root = rng.choice(["user", "given", "new"])
        return ".".join([root, *rng.choices(["home", "age", "x"], k=rng.randrange(3))])

    rules = [copy(rng.choice(person.columns), make_random_path()) for _ in range(8)]
    sequential_df = person
    for rule in rules:
        sequential_df = apply_mappings(sequential_df, [rule])
    batched_df = apply_mappings(person, rules)
    assert (batched_df.dtypes, batched_df.collect()) == (
        sequential_df.dtypes,
        sequential_df.collect(),
    )


def test_many_rules_produce_single_projection_without_shuffle(spark):
    result_df = apply_mappings(
        spark.range(3),
        [copy("id", f"group{index % 5}.field{index}") for index in range(200)],
    )
    assert result_df._jdf.queryExecution().analyzed().toString().count("Project") == 1
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_empty_rule_list_returns_input_unchanged(person):
    assert apply_mappings(person, []) is person


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({"id": "x"}, "'mappings'"),
        ({"type": "Other", "mappings": []}, "processor type"),
        ({"mappings": [{"from": "a"}]}, "'to'"),
        ({"mappings": [copy("a", "")]}, "empty"),
        ({"mappings": [copy("a", "b..c")]}, "empty"),
        (
            {"mappings": [{"value": "1", "type": "decimal", "to": ["a"]}]},
            "constant type",
        ),
        (
            {"mappings": [{"value": "2147483648", "type": "int", "to": ["a"]}]},
            "doesn't fit",
        ),
        (
            {"mappings": [{"value": "1e39", "type": "float", "to": ["a"]}]},
            "doesn't fit",
        ),
        ({"mappings": [{"value": "yes", "type": "bool", "to": ["a"]}]}, "doesn't fit"),
    ],
)
def test_rejects_invalid_mapper_config(config, message):
    with pytest.raises(ConfigError, match=message):
        Mapper.from_config(config)


def test_audit_log_records_metrics_at_each_write(person, tmp_path):
    rules = [
        {"from": "given", "transform": "uppercase", "to": ["given", "again"]},
        {"from": "age", "transform": "whenNull:0", "to": ["age"]},
        copy("missing", "given"),
        {"value": True, "type": "bool", "to": ["flag"]},
    ]
    for _ in range(2):
        audit_df = log_mapping_audit(
            person, {"id": "people", "mappings": rules}, str(tmp_path), "run-1"
        )
    assert collect_sorted_rows(
        audit_df,
        "processor",
        "target_path",
        "rule_kind",
        "null_results",
        "changed_rows",
    ) == [
        ("people", "again", "transform", 0, 0),
        ("people", "age", "transform", 0, 0),
        ("people", "flag", "constant", 0, None),
        ("people", "given", "copy", 1, 0),
        ("people", "given", "transform", 0, 1),
    ]
    assert audit_mapping(person, Mapper(())).collect() == []


def test_chain_supports_mappers_and_functions(person):
    def only_label(df):
        return df.select("label")

    processors = [
        {"id": "names", "mappings": [copy("given", "label")]},
        {"mappings": []},
        only_label,
    ]
    chain = ProcessorChain.from_config({"mode": "unfiltered", "processors": processors})
    assert chain.names == ["names", "MappingProcessor", "only_label"]
    assert collect_sorted_rows(chain(person)) == [("Ada",)]


def test_invalid_chain_writes_no_output(person, tmp_path):
    processors = [
        {"mappings": []},
        {"mappings": [{"from": "given", "transform": "shout", "to": ["a"]}]},
    ]
    with pytest.raises(ConfigError, match="shout"):
        run_chain(
            person,
            {"mode": "unfiltered", "processors": processors},
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_upsert_does_not_overwrite_newer_records(spark, tmp_path):
    def merge(*rows):
        latest_table = LatestRecordsTable(spark, str(tmp_path), ["key"], ["version"])
        config = {"mode": "unfiltered", "processors": []}
        return collect_sorted_rows(
            latest_table.merge(table(spark, "key int, version int", rows), config)
        )

    assert merge((1, 5), (1, 4), (2, 1)) == [(1, 5, "inserted"), (2, 1, "inserted")]
    assert merge((1, 3), (2, 2), (3, 1)) == [
        (1, 5, "unchanged"),
        (2, 2, "updated"),
        (3, 1, "inserted"),
    ]
    assert merge((1, 5), (1, 4), (2, 1)) == [
        (1, 5, "unchanged"),
        (2, 2, "unchanged"),
        (3, 1, "unchanged"),
    ]
