"""Mapping rules for customer records, and the queries that apply them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import Config
from recordflow.functions.columns import all_of
from recordflow.jobs.mapping import (
    LatestRecordsTable,
    ProcessorChain,
    log_mapping_audit,
    map_records,
    run_chain,
)
from recordflow.operators.mapping import Mapper, apply_mappings
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import new_folder_path

# Maps customer records to the standard schema.
CUSTOMER_MAPPER = {
    "id": "customers",
    "mappings": [
        {"from": "first_name", "to": ["name.first"]},
        {"from": "last_name", "to": ["name.last"]},
        {"value": "ACTIVE", "type": "string", "to": ["status"]},
        {"value": "2025", "type": "int", "to": ["year"]},
        {"value": "true", "type": "boolean", "to": ["verified"]},
        {"from": "email", "transform": "toLowerCase", "to": ["contact.email"]},
        {"from": "phone", "transform": "removeSpaces", "to": ["contact.phone"]},
        {"from": "price", "transform": "multiply:1.13", "to": ["price_with_tax"]},
        {"from": "price", "transform": "round:2", "to": ["price_rounded"]},
        {"transform": "concat:first_name:last_name: ", "to": ["full_name"]},
        {"from": "description", "transform": "substring:0:100", "to": ["summary"]},
    ],
}

BILLING_CHAIN = {
    "mode": "filtered",
    "criteria": {"type": "after", "field": "created_at", "cutoffValue": 1_700_000_000},
    "processors": [
        {
            "id": "tidy",
            "mappings": [
                {"from": "email", "transform": "trim", "to": ["email"]},
                {"from": "first_name", "transform": "trim", "to": ["first_name"]},
                {
                    "from": "preferred_name",
                    "transform": "trim",
                    "to": ["preferred_name"],
                },
            ],
        },
        {
            "mappings": [
                {"from": "email", "transform": "toLowerCase", "to": ["email_key"]},
                {
                    "from": "preferred_name",
                    "transform": "coalesce:first_name:Unknown",
                    "to": ["display_name"],
                },
                {"from": "price", "transform": "multiply:1.13", "to": ["gross"]},
            ],
        },
        {
            "id": "shape",
            "mappings": [
                {
                    "from": "email_key",
                    "transform": "whenNull:N/A",
                    "to": ["contact.email"],
                },
                {
                    "from": "display_name",
                    "transform": "toUpperCase",
                    "to": ["person.display"],
                },
                {"from": "gross", "transform": "add:10", "to": ["billing.total"]},
            ],
        },
    ],
}


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_records")


def _flatten_fields(*paths: str) -> list[Column]:
    """Return nested fields as top-level columns, replacing dots in their names with underscores."""
    return [F.col(path).alias(path.replace(".", "_")) for path in paths]


def _flatten_targets(rules: list[Config]) -> list[Column]:
    return _flatten_fields(*(target for rule in rules for target in rule["to"]))


def _map_and_select_targets(
    spark: SparkSession, data_dir: str, rules: list[Config]
) -> DataFrame:
    return apply_mappings(_read_customers(spark, data_dir), rules).select(
        "record_id", *_flatten_targets(rules)
    )


def select_customer_fields(mapped: DataFrame) -> DataFrame:
    """Select ``record_id`` and the flattened target fields of ``CUSTOMER_MAPPER``."""
    return mapped.select("record_id", *_flatten_targets(CUSTOMER_MAPPER["mappings"]))


def map_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer records using the standard nested schema."""
    return select_customer_fields(
        map_records(
            _read_customers(spark, data_dir),
            CUSTOMER_MAPPER,
            new_folder_path(spark, "customers"),
        )
    )


def run_processor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean recently created customer records, derive billing fields and write them in the billing schema."""
    billing_records = run_chain(
        _read_customers(spark, data_dir),
        BILLING_CHAIN,
        new_folder_path(spark, "billing"),
    )
    flattened = billing_records.select(
        "record_id",
        *_flatten_fields("contact.email", "person.display", "billing.total"),
    )
    return flattened.withColumn(
        "processors", F.lit(",".join(ProcessorChain.from_config(BILLING_CHAIN).names))
    )


def map_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest mapped record in two incremental runs with overlapping time ranges."""
    records = _read_customers(spark, data_dir)
    table = LatestRecordsTable(
        spark,
        new_folder_path(spark, "customers"),
        ["customer_id"],
        ["modified_epoch", "record_id"],
    )

    def upsert_batch(criteria_type: str, cutoff: int) -> DataFrame:
        criteria = {
            "type": criteria_type,
            "field": "modified_epoch",
            "cutoffValue": cutoff,
        }
        return table.merge(
            records,
            {"mode": "filtered", "criteria": criteria, "processors": [CUSTOMER_MAPPER]},
        )

    upsert_batch("before", 1_700_000_000)
    return upsert_batch("after", 1_650_000_000).select(
        "customer_id",
        "record_id",
        "modified_epoch",
        "full_name",
        *_flatten_fields("contact.email", "contact.phone"),
        "outcome",
    )


def audit_mapping_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the sources, targets and changed row counts for each rule in ``CUSTOMER_MAPPER``."""
    audit_log = log_mapping_audit(
        _read_customers(spark, data_dir),
        CUSTOMER_MAPPER,
        new_folder_path(spark, "mapping-log"),
        "initial",
    )
    return audit_log.drop("processor", "run_id")


def map_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy columns to several flat and nested targets at once."""
    rules = [
        {
            "from": "first_name",
            "to": ["name.first", "full_name", "display.name", "special.student.name"],
        },
        {"from": "balance_change", "to": ["dst.one", "dst.two.three"]},
        {"from": "birth_date", "to": ["dst.two.born"]},
    ]
    structs_present = all_of(
        map(F.isnotnull, ("name", "display", "special.student", "dst.two"))
    )
    mapped = apply_mappings(_read_customers(spark, data_dir), rules)
    return mapped.select(
        "record_id",
        "first_name",
        *_flatten_targets(rules),
        structs_present.alias("structs_present"),
    )


def map_typed_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add constants of every supported type to each record."""
    rules = [
        {"value": "ACTIVE", "to": ["status"]},
        {"value": "2025", "type": "Integer", "to": ["year"]},
        {"value": "1234567890", "type": "long", "to": ["meta.batch"]},
        {"value": "99.99", "type": "double", "to": ["meta.score"]},
        {"value": "0.5", "type": "FLOAT", "to": ["meta.weight"]},
        {"value": "true", "type": "bool", "to": ["meta.audit.verified"]},
        {"value": "007", "type": "string", "to": ["segment"]},
    ]
    mapped = apply_mappings(_read_customers(spark, data_dir), rules)
    return mapped.select("record_id", "customer_id", *_flatten_targets(rules))


def map_nested_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert nested fields in the existing ``profile`` struct, preserving sibling fields."""
    rules = [
        {"from": "first_name", "to": ["profile.name"]},
        {"value": "XZ", "to": ["profile.address.country"]},
        {"from": "account_code", "to": ["profile.address.code"]},
        {"from": "email", "to": ["profile.contact.email"]},
    ]
    return apply_mappings(_read_customers(spark, data_dir), rules).select(
        "record_id",
        *_flatten_fields(
            "profile.age",
            "profile.name",
            "profile.address.city",
            "profile.address.country",
        ),
        *_flatten_fields("profile.address.code", "profile.contact.email"),
        F.isnull("profile").alias("profile_is_null"),
        F.isnull("profile.address").alias("address_is_null"),
    )


def map_conflicting_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply conflicting rules: the last write wins, and a nested write replaces a non-struct parent with a struct."""
    rules = [
        {"from": "first_name", "to": ["full_name"]},
        {"from": "last_name", "to": ["full_name"]},
        {"from": "first_name", "to": ["holder"]},
        {"from": "last_name", "to": ["holder.name"]},
        {"from": "email", "to": ["contact.email"]},
        {"from": "phone", "to": ["contact"]},
        {"from": "account_code", "to": ["segment.code"]},
        {"from": "balance_change", "to": ["product_details.change"]},
        {"from": "birth_date", "to": ["profile.age.born"]},
    ]
    return apply_mappings(_read_customers(spark, data_dir), rules).select(
        *_flatten_fields(
            "record_id",
            "full_name",
            "holder.name",
            "contact",
            "segment.code",
            "product_details.change",
        ),
        *_flatten_fields("profile.age.born", "profile.address.city"),
    )


def map_skip_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a rule set that no longer matches the input schema, and report the added columns and skipped sources."""
    rules = [
        {"from": "first_name", "to": ["given_name"]},
        {"from": "nickname", "to": ["alias_name"]},
        {"from": "given_name", "to": ["greeting"]},
        {"from": "email", "value": "x", "to": ["segment"]},
        {"from": "Last_Name", "to": ["family_name"]},
        {"from": "profile.age", "to": ["age"]},
        {"from": "last_name", "to": ["first_name"]},
        {"from": "first_name", "to": ["sort_name"]},
    ]
    records = _read_customers(spark, data_dir)
    mapper = Mapper.from_config({"mappings": rules})
    mapped = mapper(records)
    _, skipped_rules = mapper.sort_rules(records.columns)
    return mapped.select(
        "record_id", "given_name", "first_name", "sort_name", "segment"
    ).withColumns(
        {
            "added_columns": F.lit(
                ", ".join(
                    column for column in mapped.columns if column not in records.columns
                )
            ),
            "skipped_sources": F.lit(", ".join(rule.origin for rule in skipped_rules)),
        }
    )


def map_strict_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mappings in strict mode, where rules can read the outputs of earlier rules."""
    rules = [
        {"from": "first_name", "to": ["given_name"]},
        {"from": "given_name", "to": ["name.first"]},
        {"from": "last_name", "to": ["name.last"]},
        {"from": "name", "to": ["archive.name"]},
        {"from": "preferred_name", "to": ["name.first"]},
    ]
    return apply_mappings(_read_customers(spark, data_dir), rules, strict=True).select(
        "record_id",
        "given_name",
        *_flatten_fields(
            "name.first", "name.last", "archive.name.first", "archive.name.last"
        ),
    )


def transform_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise case and whitespace in names, email addresses and phone numbers."""
    rules = [
        {"from": "email", "transform": "toLowerCase", "to": ["email_lower"]},
        {"from": "last_name", "transform": "uppercase", "to": ["last_name_upper"]},
        {"from": "first_name", "transform": "trim", "to": ["first_name_trimmed"]},
        {"from": "phone", "transform": "removeSpaces", "to": ["phone_compact"]},
    ]
    return _map_and_select_targets(spark, data_dir, rules)


def transform_reshape_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels and keys with the concat, substring and replace transforms."""
    rules = [
        {"transform": "concat:last_name:first_name:segment: / ", "to": ["label"]},
        {"from": "account_code", "transform": "substring:0:5", "to": ["code_prefix"]},
        {"from": "description", "transform": "substring:2:20", "to": ["excerpt"]},
        {
            "from": "account_code",
            "transform": "replace:-:_",
            "to": ["code_underscored"],
        },
        {"from": "phone", "transform": "replace:[0-9]+:#", "to": ["phone_masked"]},
    ]
    return _map_and_select_targets(spark, data_dir, rules)


def transform_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply arithmetic transforms to prices and balance changes."""
    rules = [
        {"from": "price", "transform": "multiply:1.13", "to": ["price_with_tax"]},
        {"from": "price", "transform": "divide:2", "to": ["price_half"]},
        {"from": "price", "transform": "add:10", "to": ["price_with_fee"]},
        {"from": "price", "transform": "subtract:5", "to": ["price_discounted"]},
        {"from": "price", "transform": "abs", "to": ["price_size"]},
        {"from": "price", "transform": "round:2", "to": ["price_rounded"]},
        {"from": "balance_change", "transform": "divide:2", "to": ["change_half"]},
        {"from": "balance_change", "transform": "abs", "to": ["change_size"]},
    ]
    return _map_and_select_targets(spark, data_dir, rules)


def transform_format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format creation timestamps and birth dates using eight common patterns."""
    rules = [
        {
            "from": "created_at",
            "transform": "dateFormat:yyyy-MM-dd",
            "to": ["created_iso"],
        },
        {
            "from": "created_at",
            "transform": "dateFormat:yyyy-MM-dd HH:mm:ss",
            "to": ["created_full"],
        },
        {
            "from": "created_at",
            "transform": "dateFormat:HH:mm:ss",
            "to": ["created_time"],
        },
        {
            "from": "created_at",
            "transform": "dateFormat:dd-MMM-yyyy",
            "to": ["created_short"],
        },
        {
            "from": "created_at",
            "transform": "dateFormat:EEEE, MMMM dd, yyyy",
            "to": ["created_weekday"],
        },
        {
            "from": "birth_date",
            "transform": "dateFormat:MM/dd/yyyy",
            "to": ["born_month_first"],
        },
        {
            "from": "birth_date",
            "transform": "dateFormat:dd/MM/yyyy",
            "to": ["born_day_first"],
        },
        {
            "from": "birth_date",
            "transform": "dateFormat:MMMM dd, yyyy",
            "to": ["born_long"],
        },
    ]
    return _map_and_select_targets(spark, data_dir, rules)


def transform_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse opening dates and login timestamps from strings; malformed or invalid values become null."""
    rules = [
        {"from": "opened_text", "transform": "toDate:MM/dd/yyyy", "to": ["opened_on"]},
        {
            "from": "login_text",
            "transform": "toTimestamp:yyyy-MM-dd HH:mm:ss",
            "to": ["login_at"],
        },
    ]
    return _map_and_select_targets(spark, data_dir, rules)


def transform_null_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls from fallback columns and default values."""
    rules = [
        {
            "from": "mobile_phone",
            "transform": "coalesce:home_phone:work_phone:NO_PHONE",
            "to": ["best_phone"],
        },
        {
            "from": "email",
            "transform": "coalesce:secondary_email:NOEMAIL",
            "to": ["best_email"],
        },
        {
            "from": "preferred_name",
            "transform": "coalesce:Unknown",
            "to": ["display_name"],
        },
        {"from": "segment", "transform": "whenNull:N/A", "to": ["segment_or_default"]},
        {"from": "balance_change", "transform": "whenNull:0", "to": ["change_or_zero"]},
    ]
    return _map_and_select_targets(spark, data_dir, rules)
