"""Queries that filter the trade feed and customer records by cutoff or user-supplied value."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.columns import any_of
from recordflow.jobs.mapping import extract
from recordflow.operators import conditions
from recordflow.operators.cutoffs import RUN_MODES, Criteria
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import new_folder_path


def extract_by_run_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a trade feed extract for each run mode, using the same late-2024 criteria."""
    trades = read_input(spark, data_dir, "trade_feed")
    criteria = {
        "type": "between",
        "field": "traded_at",
        "startValue": 1_728_000_000,
        "endValue": 1_735_689_600,
    }

    def run_extract(mode: str) -> DataFrame:
        extracted = extract(
            trades,
            {"mode": mode, "criteria": criteria},
            new_folder_path(spark, f"{mode}-trades"),
        )
        return extracted.select(F.lit(mode).alias("run_mode"), "trade_id", "traded_at")

    return reduce(DataFrame.union, map(run_extract, RUN_MODES))


def filter_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades executed before 4 October 2024."""
    criteria = Criteria.from_config(
        {"type": "before", "field": "traded_at", "cutoffValue": 1_728_000_000}
    )
    trades = read_input(spark, data_dir, "trade_feed")
    return criteria(trades).select(
        "trade_id", "instrument_ref", "quantity", "traded_at"
    )


def filter_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records created after 14 November 2023, 22:13:20."""
    criteria = Criteria.from_config(
        {"type": "after", "field": "created_at", "cutoffValue": 1_700_000_000}
    )
    return criteria(read_input(spark, data_dir, "customer_records")).select(
        "record_id", "customer_id", "created_at"
    )


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records modified within an inclusive range of epoch seconds."""
    criteria = Criteria.from_config(
        {
            "type": "between",
            "field": "modified_epoch",
            "startValue": 1_600_000_000,
            "endValue": 1_650_000_000,
        }
    )
    records = read_input(spark, data_dir, "customer_records")
    return criteria(records).select("record_id", "customer_id", "modified_epoch")


def filter_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades for a single desk whose name contains a comma."""
    trades = read_input(spark, data_dir, "trade_feed")
    return conditions.filter_term(trades, "desk", "Rates* Long").select(
        "trade_id", "desk", "counterparty"
    )


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades by a comma-separated desk list with extra whitespace, empty entries and duplicates."""
    trades = read_input(spark, data_dir, "trade_feed")
    filtered = conditions.filter_terms(
        trades, "desk", " Credit , , Rates* Short ,Repo,Credit,"
    )
    return filtered.select("trade_id", "desk", "counterparty")


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five price predicates in a single scan, returning one row per customer record and matching predicate."""
    records = read_input(spark, data_dir, "customer_records")
    raw_operands = {
        "eq": "42",
        "lt": "-12.34",
        "le": "-12.34",
        "gt": " 250.5 ",
        "ge": "42",
    }
    predicates = {
        op: conditions.build_path_predicate(
            records.schema, "price", conditions.Number.of("price", raw, op)
        )
        for op, raw in raw_operands.items()
    }
    matched_ops = F.array(
        *(F.when(predicate, op) for op, predicate in predicates.items())
    )
    labelled = records.filter(any_of(predicates.values())).select(
        F.explode(matched_ops).alias("comparison"), "record_id", "price"
    )
    return labelled.filter("comparison IS NOT NULL")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records created in 2024."""
    records = read_input(spark, data_dir, "customer_records")
    filtered = conditions.filter_date_range(
        records, "created_at", " 2024-01-01 , 2024-12-31 "
    )
    return filtered.select("record_id", "customer_id", "created_at")
