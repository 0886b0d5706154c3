"""DuckDB SQL reference queries for ``plans.events``. Tie-breakers depend on Spark's hash and are omitted."""

_CLOCK_CTES = """
readings AS (
    SELECT DISTINCT event_id, publisher_code, seq, epoch_us(clock_time) // 1000 AS reading FROM publisher_events),
times AS (
    SELECT *, max(reading) OVER so_far AS hlc_ms, lag(reading) OVER so_far AS previous
    FROM readings WINDOW so_far AS (PARTITION BY publisher_code ORDER BY seq, event_id)),
clocks AS (
    SELECT *, row_number() OVER (PARTITION BY publisher_code, hlc_ms ORDER BY seq, event_id) - 1 AS counter
    FROM times)"""

# Common table expressions for the well-formed deliveries and the first delivery of each event.
DELIVERY_CTES = """
deliveries AS (
    SELECT *, try_cast('0x' || hlc_id[1:12] AS BIGINT) AS id_ms, epoch_ms(id_ms) AS event_time,
           hlc_id[19:22] AS publisher_code, epoch_ms(date_trunc('millisecond', delivered_at)) - id_ms AS lag_ms
    FROM queue_deliveries WHERE regexp_full_match(hlc_id, '[0-9A-F]{12}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}')),
stored AS (FROM deliveries QUALIFY row_number() OVER (PARTITION BY hlc_id ORDER BY delivered_at, delivery_id) = 1)"""

_EVENT_POSITION_COLUMNS = (
    "hlc_id, row_number() OVER (ORDER BY hlc_id) AS event_position"
)
_NIGHT_SHIFT_FILTER = "event_time BETWEEN TIMESTAMP '2025-07-15 18:00:00' AND TIMESTAMP '2025-07-16 06:00:00'"

STAMP_PUBLISHER_EVENTS = f"""WITH {_CLOCK_CTES}
SELECT event_id, publisher_code, hlc_ms, counter::INT AS counter,
       printf('%012X-%04X-%s', hlc_ms, counter, publisher_code) AS id_prefix
FROM clocks"""

ASSIGN_ULIDS = f"""WITH {_CLOCK_CTES}
SELECT event_id,
       array_to_string(['0123456789ABCDEFGHJKMNPQRSTVWXYZ'[1 + ((reading >> bits) & 31)] FOR bits IN range(45, -1, -5)],
                       '') AS time_prefix
FROM readings"""

DERIVE_PUBLISHER_IDS = """
SELECT publisher_code, host_name, dc_digit, derived_id, count(*) OVER (PARTITION BY derived_id) > 1 AS collides,
       (SELECT count(DISTINCT event_id) FROM publisher_events WHERE publisher_code = h.publisher_code) AS event_count
FROM (SELECT *, printf('%X', dc_number) AS dc_digit, dc_digit || upper(md5(host_name)[1:3]) AS derived_id
      FROM publisher_hosts) h"""

TIMESTAMP_TIES = f"""WITH {_CLOCK_CTES}
SELECT reading AS clock_ms, count(*) AS event_count, count(DISTINCT publisher_code) AS publisher_count,
       max(own) AS max_per_publisher
FROM (SELECT *, count(*) OVER (PARTITION BY reading, publisher_code) AS own FROM readings)
GROUP BY ALL HAVING count(*) > 1"""

CLOCK_SKEW_REPORT = f"""WITH {_CLOCK_CTES}
SELECT publisher_code, data_center, count(*) AS event_count, count(*) FILTER (reading < previous) AS backward_steps,
       count(*) FILTER (reading < hlc_ms) AS corrected_events, max(hlc_ms - reading) AS max_behind_ms,
       max(counter) AS max_counter
FROM clocks LEFT JOIN publisher_hosts USING (publisher_code) GROUP BY ALL"""

DECODE_EVENT_IDS = f"""WITH {DELIVERY_CTES}
SELECT delivery_id, d.hlc_id IS NOT NULL AS well_formed, event_time, ('0x' || d.hlc_id[14:17])::INT AS counter,
       publisher_code, d.hlc_id[24:35] AS tie_breaker, host_name, data_center
FROM queue_deliveries LEFT JOIN deliveries d USING (delivery_id) LEFT JOIN publisher_hosts USING (publisher_code)"""

PRIORITY_EVENT_ORDER = f"""WITH {DELIVERY_CTES}
SELECT *, row_number() OVER (ORDER BY priority_id, hlc_id) AS event_position
FROM (SELECT hlc_id, coalesce(dc_priority, 15) AS priority,
             hlc_id[1:18] || printf('%X', priority) || hlc_id[20:] AS priority_id
      FROM stored LEFT JOIN publisher_hosts USING (publisher_code))"""

LOAD_EVENT_STORE = f"""WITH {DELIVERY_CTES}
SELECT {_EVENT_POSITION_COLUMNS}, event_time, delivery_id, order_ref, event_type, payload FROM stored"""

EVENTS_IN_TIME_RANGE = f"WITH {DELIVERY_CTES} SELECT {_EVENT_POSITION_COLUMNS}, event_type, payload FROM stored WHERE {_NIGHT_SHIFT_FILTER}"

EVENTS_BY_PUBLISHER = f"""WITH {DELIVERY_CTES}
SELECT {_EVENT_POSITION_COLUMNS}, event_time, event_type, payload FROM stored WHERE publisher_code = '000A'"""

EVENTS_PUBLISHER_RANGE = f"{EVENTS_IN_TIME_RANGE} AND publisher_code = '000A'"

MERGE_REPLAYED_EVENTS = f"""WITH {DELIVERY_CTES},
kept AS (
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY hlc_id ORDER BY channel != 'live', delivered_at, delivery_id) = 1)
SELECT hlc_id, if(k.channel = 'live', 'history', 'merged') AS origin, k.delivery_id, k.payload,
       count(*) FILTER (d.channel != 'live') AS replay_count,
       bool_or(d.channel != 'live' AND d.payload IS DISTINCT FROM k.payload) AS payload_conflict
FROM kept k JOIN deliveries d USING (hlc_id) GROUP BY ALL"""

OUT_OF_ORDER_REPORT = f"""WITH {DELIVERY_CTES}
SELECT broker, channel, count(*) AS delivery_count, count(*) FILTER (hlc_id < top_id) AS out_of_order_count,
       coalesce(max(top_ms - id_ms) FILTER (hlc_id < top_id), 0) AS max_behind_ms
FROM (SELECT *, max(hlc_id) OVER earlier AS top_id, max(id_ms) OVER earlier AS top_ms FROM deliveries
      WINDOW earlier AS (
          PARTITION BY broker ORDER BY delivered_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL"""

SORTED_DELIVERY_LAGS = f"""WITH {DELIVERY_CTES}
SELECT broker, channel, list(lag_ms ORDER BY lag_ms) AS lags FROM deliveries GROUP BY ALL"""

ORDER_TIMELINES = f"""WITH {DELIVERY_CTES}
SELECT order_ref, row_number() OVER life AS step, hlc_id, event_time, event_type,
       lag(event_type) OVER life AS previous_type, id_ms - lag(id_ms) OVER life AS elapsed_ms
FROM stored WHERE order_ref IS NOT NULL WINDOW life AS (PARTITION BY order_ref ORDER BY hlc_id)"""
