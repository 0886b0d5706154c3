"""DuckDB SQL equivalents of the queries in ``plans.filters``."""

EXTRACT_BY_RUN_MODE = """
SELECT 'unfiltered' AS run_mode, trade_id, traded_at FROM trade_feed
UNION ALL
SELECT 'filtered', trade_id, traded_at FROM trade_feed
WHERE epoch_us(traded_at) BETWEEN 1728000000000000 AND 1735689600000000"""

FILTER_BEFORE = """
SELECT trade_id, instrument_ref, quantity, traded_at FROM trade_feed WHERE traded_at < TIMESTAMP '2024-10-04'"""

FILTER_AFTER = """
SELECT record_id, customer_id, created_at FROM customer_records WHERE created_at > TIMESTAMP '2023-11-14 22:13:20'"""

FILTER_BETWEEN = """
SELECT record_id, customer_id, modified_epoch FROM customer_records
WHERE modified_epoch BETWEEN 1600000000 AND 1650000000"""

FILTER_TERM = (
    "SELECT trade_id, desk, counterparty FROM trade_feed WHERE desk = 'Rates, Long'"
)

FILTER_TERMS = "SELECT trade_id, desk, counterparty FROM trade_feed WHERE desk IN ('Credit', 'Rates, Short', 'Repo')"

FILTER_NUMERIC = """
WITH priced AS (SELECT record_id, price FROM customer_records WHERE NOT isnan(price))
SELECT 'eq' AS comparison, * FROM priced WHERE price = 42
UNION ALL SELECT 'lt', * FROM priced WHERE price < -12.34::DOUBLE
UNION ALL SELECT 'le', * FROM priced WHERE price <= -12.34::DOUBLE
UNION ALL SELECT 'gt', * FROM priced WHERE price > 250.5
UNION ALL SELECT 'ge', * FROM priced WHERE price >= 42"""

FILTER_DATE_RANGE = "SELECT record_id, customer_id, created_at FROM customer_records WHERE year(created_at) = 2024"
