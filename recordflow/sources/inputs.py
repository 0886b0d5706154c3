"""Back-office input tables, with explicit schemas to keep batch and streaming reads consistent."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feed_sources": """
        source_name string, allowed_extensions array<string>, header_prefix string, trailer_prefix string,
        column_delimiter string, expected_columns array<string>,
        column_rules array<struct<
            col_index int, required boolean, cell_type string, cell_pattern string,
            min_value double, max_value double, allowed array<string>, max_length int>>,
        clean_header boolean, key_template string, tagging boolean""",
    "inbox_files": """
        file_id bigint, source_name string, file_name string, modified_at timestamp_ntz, arrived_at timestamp_ntz,
        store_down boolean""",
    "inbox_lines": "file_id bigint, line_no bigint, line_text string",
    "customer_records": """
        record_id bigint, customer_id bigint, first_name string, last_name string, preferred_name string,
        email string, secondary_email string, phone string, mobile_phone string, home_phone string,
        work_phone string, account_code string, segment string, price double, balance_change int,
        description string, birth_date date, opened_text string, login_text string, created_at timestamp_ntz,
        modified_epoch bigint, profile struct<age int, address struct<city string, country string>>,
        product_details array<struct<
            open_quantity double, sku string, manufacturer struct<name string, country string>>>""",
    "index_mappings": "index_name string, mapping_version int, mapping_json string",
    "search_filters": """
        filter_id bigint, search_id bigint, index_name string, field_path string, comparison string,
        raw_value string""",
    "instrument_sheet": """
        sheet_id bigint, row_no int, entity_id string, isin string, cusip string, sedol string, alt_b string,
        alt_a string, alt_b_market string, market string, market_code string, market_id string, line_id string,
        currency string""",
    "cache_hashes": "cache_key string, field_name string, field_value string",
    "trade_feed": """
        trade_id bigint, id_scheme string, instrument_ref string, counterparty string, desk string, side string,
        quantity bigint, price decimal(12,4), currency string, traded_at timestamp_ntz, settle_date date,
        received_at timestamp_ntz, remark string, settle_failed boolean""",
    "publisher_hosts": "publisher_code string, host_name string, data_center string, dc_number int, dc_priority int",
    "publisher_events": """
        event_id bigint, publisher_code string, seq bigint, clock_time timestamp_ntz, order_ref string,
        event_type string, payload string""",
    "queue_deliveries": """
        delivery_id bigint, hlc_id string, broker string, channel string, delivered_at timestamp_ntz,
        order_ref string, event_type string, payload string""",
    "exchange_rates": "currency string, rate_date date, rate decimal(12,6)",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, folder: str, name: str, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from ``folder`` with the schema of table ``name``, at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        # By default Spark silently skips a file that is a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
