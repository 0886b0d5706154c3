"""DuckDB SQL equivalents of the plans in ``plans.trades``."""

from recordflow.plans.common_sql import is_blank
from recordflow.plans.feeds_sql import FEED_CTES, cell
from recordflow.plans.instruments_sql import CACHED_LINES, INSTRUMENT_CTES

_HAS_VALID_SECURITY_REF = (
    f"id_scheme IN ('entity', 'alt_a', 'alt_b') AND NOT {is_blank('instrument_ref')}"
)

# CTEs that deduplicate trades and join them to their entities and listings.
RESOLVED_TRADE_CTES = f"""{INSTRUMENT_CTES},
trades AS (SELECT DISTINCT * FROM trade_feed),
resolved AS (
    SELECT *, CASE WHEN entity_count = 1 THEN 'resolved' WHEN entity_count > 1 THEN 'ambiguous'
                   WHEN id_scheme IN ('entity', 'alt_a', 'alt_b') THEN 'unknown' ELSE 'bad_scheme' END AS status
    FROM trades LEFT JOIN all_pointers ON scheme = id_scheme AND alt_id = instrument_ref),
listed AS (
    SELECT trade_id, traded_at, quantity, price, resolved.currency AS trade_currency, listings.*
    FROM resolved LEFT JOIN listings USING (entity_id, scheme, alt_id) WHERE id_scheme IN ('alt_a', 'alt_b'))"""

LOOKUP_BY_ENTITY = f"""WITH {RESOLVED_TRADE_CTES}
SELECT trade_id, instrument_ref, status = 'resolved' AS found, isin, cusip, sedols, alt_a_ids, alt_b_ids
FROM resolved LEFT JOIN records USING (entity_id) WHERE id_scheme = 'entity'"""

LOOKUP_BY_ALT_ID = f"""WITH {RESOLVED_TRADE_CTES}
SELECT trade_id, id_scheme, instrument_ref, status, entity_id, isin, cusip, sedols
FROM resolved LEFT JOIN records USING (entity_id) WHERE id_scheme IN ('alt_a', 'alt_b')"""

LOOKUP_LISTING = f"""WITH {RESOLVED_TRADE_CTES}
SELECT trade_id, entity_id, other_id, market, market_code, market_id, currency, line_ids FROM listed"""

ENRICH_FEED_FROM_CACHE = f"""
SELECT trade_id, instrument_ref, cache_key, entity_id, alt_b, market, line_id, currency
FROM (SELECT DISTINCT trade_id, instrument_ref FROM trade_feed WHERE id_scheme = 'alt_a')
LEFT JOIN ({CACHED_LINES}) ON alt_a = instrument_ref"""

ENRICH_TRADING_LINES = f"""WITH {RESOLVED_TRADE_CTES}
SELECT trade_id, instrument_ref, entity_id, line_id, alt_b, market, current_lines.currency
FROM trades LEFT JOIN current_lines ON alt_a = instrument_ref WHERE id_scheme = 'alt_a'"""

UNRESOLVED_IDENTIFIERS = f"""WITH {RESOLVED_TRADE_CTES},
ever_listed AS (
    SELECT 'entity' AS kind, entity_id AS id FROM instrument_sheet
    UNION SELECT 'alt_a', alt_a FROM instrument_sheet UNION SELECT 'alt_b', alt_b FROM instrument_sheet)
SELECT id_scheme, instrument_ref, if(status = 'unknown' AND id IS NOT NULL, 'retired', status) AS cause,
       count(*) AS trade_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM resolved LEFT JOIN ever_listed ON kind = id_scheme AND id = instrument_ref
WHERE status != 'resolved' AND {_HAS_VALID_SECURITY_REF} GROUP BY ALL"""

MARKET_TURNOVER_REPORT = f"""WITH {RESOLVED_TRADE_CTES}
SELECT traded_at::DATE AS trade_date, market_code, trade_currency AS currency, count(*) AS trade_count,
       count(DISTINCT entity_id) AS entity_count,
       coalesce(sum(quantity::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 4) AS turnover
FROM listed WHERE entity_id IS NOT NULL AND traded_at IS NOT NULL GROUP BY ALL"""

EXACT_LOOKUP_KEYS = f"""
SELECT period, id_scheme, count(*) AS lookup_count, count(DISTINCT instrument_ref) AS distinct_keys
FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d'), strftime(received_at, '%Y-%m'), 'all']) AS period
      FROM trade_feed WHERE {_HAS_VALID_SECURITY_REF})
GROUP BY ALL"""

RECONCILE_CONFIRMATIONS = f"""WITH {FEED_CTES},
confirmations AS (
    SELECT file_id, row_no, modified_at, try_cast({cell("trade_id")} AS BIGINT) AS trade_id,
           try_cast({cell("quantity")} AS HUGEINT) AS quantity, try_cast({cell("price")} AS DECIMAL(38, 24)) AS price
    FROM clean JOIN inbox_files USING (file_id, source_name)
    WHERE source_name = 'confirmations' AND NOT {is_blank(cell("trade_id"))}),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS received FROM confirmations
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY modified_at DESC, file_id DESC, row_no DESC) = 1)
SELECT trade_id,
       CASE WHEN c.trade_id IS NULL THEN 'unconfirmed' WHEN t.trade_id IS NULL THEN 'unknown_trade'
            WHEN c.quantity = t.quantity AND c.price = t.price THEN 'matched' ELSE 'break' END AS status,
       coalesce(received, 0) AS confirmation_count, file_id, row_no
FROM (SELECT DISTINCT * FROM trade_feed) t FULL JOIN latest c USING (trade_id)"""

NET_SETTLEMENT_OBLIGATIONS = f"""WITH {RESOLVED_TRADE_CTES}
SELECT counterparty, entity_id, currency, settle_date, count(*) AS trade_count,
       sum(if(side = 'BUY', quantity, -quantity))::BIGINT AS net_quantity,
       sum(if(side = 'BUY', -quantity, quantity)::DECIMAL(20, 0) * price)::DECIMAL(38, 4) AS net_cash,
       sum(quantity::DECIMAL(20, 0) * price)::DECIMAL(38, 4) AS gross_cash
FROM resolved
WHERE status = 'resolved' AND counterparty IS NOT NULL AND currency IS NOT NULL AND settle_date IS NOT NULL
  AND side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
GROUP BY ALL"""

SETTLEMENT_FUNDING_REPORT = f"""
WITH payments AS (
    SELECT counterparty, currency, settle_date, sum(net_cash)::DECIMAL(25, 4) AS cash
    FROM ({NET_SETTLEMENT_OBLIGATIONS}) GROUP BY ALL),
converted AS (
    SELECT counterparty, settle_date, if(settle_date - rate_date <= 7, cash * rate, NULL) AS worth
    FROM payments p ASOF LEFT JOIN (SELECT DISTINCT * FROM exchange_rates WHERE rate > 0) r
        ON p.currency = r.currency AND settle_date >= rate_date)
SELECT counterparty, settle_date, count(*) AS currencies, count(*) - count(worth) AS unconverted_currencies,
       coalesce(sum(-worth) FILTER (worth < 0), 0)::DECIMAL(38, 4) AS to_pay,
       coalesce(sum(worth) FILTER (worth > 0), 0)::DECIMAL(38, 4) AS to_receive
FROM converted GROUP BY ALL"""

SETTLEMENT_FAILS_REPORT = """
WITH today AS (SELECT max(least(traded_at, received_at))::DATE FROM trade_feed WHERE traded_at IS NOT NULL)
SELECT date_trunc('month', settle_date)::DATE AS settle_month, counterparty, currency, count(*) AS trade_count,
       count(*) FILTER (settle_failed IS NULL AND (settle_date < (FROM today)) IS NOT TRUE) AS open_count,
       count(*) FILTER (settle_failed IS NULL AND settle_date < (FROM today)) AS overdue_count,
       count(*) FILTER (settle_failed) AS fail_count,
       fail_count / nullif(count(settle_failed), 0) AS fail_rate,
       coalesce(sum(abs(quantity::DECIMAL(26, 0) * price)) FILTER (settle_failed), 0)::DECIMAL(38, 4) AS failed_value
FROM (SELECT DISTINCT * FROM trade_feed) WHERE settle_date IS NOT NULL GROUP BY 1, 2, 3"""

VALUE_POSITIONS = f"""WITH {FEED_CTES}, {INSTRUMENT_CTES},
dated_rows AS (FROM clean JOIN (SELECT file_id, business_date, modified_at FROM verdicts) USING (file_id)),
positions AS (
    SELECT file_id, row_no, business_date, {cell("account")} AS account, {cell("alt_a")} AS alt_a,
           try_cast({cell("quantity")} AS BIGINT) AS quantity
    FROM dated_rows WHERE source_name = 'positions'),
prices AS (
    SELECT {cell("alt_b")} AS alt_b, {cell("price_date")}::DATE AS price_date,
           try_cast({cell("close_price")} AS DECIMAL(18, 4)) AS close_price, {cell("currency")} AS price_currency
    FROM dated_rows WHERE source_name = 'prices' AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alt_b, price_date ORDER BY modified_at DESC, file_id DESC, row_no DESC) = 1)
SELECT p.*, CASE WHEN other_id IS NULL THEN 'unresolved' WHEN price_date IS NULL THEN 'no_price' ELSE 'priced' END
           AS status,
       price_date, close_price, price_currency, (quantity::DECIMAL(20, 0) * close_price)::DECIMAL(38, 4) AS value
FROM positions p
LEFT JOIN (FROM pointers JOIN listings USING (entity_id, scheme, alt_id)) ON scheme = 'alt_a' AND alt_id = alt_a
ASOF LEFT JOIN prices ON other_id = alt_b AND business_date >= price_date"""
