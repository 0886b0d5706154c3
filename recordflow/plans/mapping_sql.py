"""DuckDB SQL equivalents of the queries in ``plans.mapping``."""

from recordflow.plans.common_sql import strip_whitespace

_COMPACT_PHONE = r"regexp_replace(phone, '[ \t\n\v\f\r]', '', 'g')"
_ROUNDED_PRICE = "coalesce(round(try_cast(price::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, price)"


def _upper(expr: str) -> str:
    """Uppercase a SQL expression. DuckDB maps case per character, so common length-changing mappings are explicit."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


MAP_CUSTOMER_RECORDS = f"""
SELECT record_id, first_name AS name_first, last_name AS name_last, 'ACTIVE' AS status, 2025 AS year, true AS verified,
       {_lower("email")} AS contact_email, {_COMPACT_PHONE} AS contact_phone, price * 1.13::DOUBLE AS price_with_tax,
       {_ROUNDED_PRICE} AS price_rounded, concat_ws(' ', first_name, last_name) AS full_name,
       substring(description, 1, 100) AS summary
FROM customer_records"""

RUN_PROCESSOR_CHAIN = f"""
SELECT record_id, coalesce({_lower(strip_whitespace("email"))}, 'N/A') AS contact_email,
       {_upper(strip_whitespace("coalesce(preferred_name, first_name, 'Unknown')"))} AS person_display,
       price * 1.13::DOUBLE + 10 AS billing_total, 'tidy,MappingProcessor,shape' AS processors
FROM customer_records WHERE epoch_us(created_at) > 1700000000000000"""

MAP_INCREMENTAL_UPSERT = f"""
SELECT customer_id, record_id, modified_epoch, full_name, contact_email, contact_phone,
       CASE WHEN min(modified_epoch) OVER (PARTITION BY customer_id) >= 1700000000 THEN 'inserted'
            WHEN modified_epoch >= 1700000000 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM customer_records JOIN ({MAP_CUSTOMER_RECORDS}) USING (record_id)
WHERE modified_epoch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_epoch DESC, record_id DESC) = 1"""

AUDIT_MAPPING_RUN = f"""
WITH writes AS (
    SELECT unnest([
        ('name.first', 'copy', 'first_name', name_first IS NULL, name_first IS DISTINCT FROM first_name),
        ('name.last', 'copy', 'last_name', name_last IS NULL, name_last IS DISTINCT FROM last_name),
        ('status', 'constant', '', false, NULL),
        ('year', 'constant', '', false, NULL),
        ('verified', 'constant', '', false, NULL),
        ('contact.email', 'transform', 'email', contact_email IS NULL, contact_email IS DISTINCT FROM email),
        ('contact.phone', 'transform', 'phone', contact_phone IS NULL, contact_phone IS DISTINCT FROM phone),
        ('price_with_tax', 'transform', 'price', price_with_tax IS NULL, price_with_tax IS DISTINCT FROM price),
        ('price_rounded', 'transform', 'price', price_rounded IS NULL, price_rounded IS DISTINCT FROM price),
        ('full_name', 'transform', 'first_name,last_name', full_name IS NULL, NULL),
        ('summary', 'transform', 'description', summary IS NULL, summary IS DISTINCT FROM description)
    ]::STRUCT(target_path TEXT, rule_kind TEXT, source_columns TEXT, is_null BOOL, changed BOOL)[], recursive := true)
    FROM customer_records JOIN ({MAP_CUSTOMER_RECORDS}) USING (record_id))
SELECT target_path, rule_kind, source_columns, count(*) AS row_count, sum(is_null::INT)::BIGINT AS null_results,
       sum(changed::INT)::BIGINT AS changed_rows
FROM writes GROUP BY ALL"""

MAP_FAN_OUT = """
SELECT record_id, first_name, first_name AS name_first, first_name AS full_name, first_name AS display_name,
       first_name AS special_student_name, balance_change AS dst_one, balance_change AS dst_two_three,
       birth_date AS dst_two_born, true AS structs_present
FROM customer_records"""

MAP_TYPED_CONSTANTS = """
SELECT record_id, customer_id, 'ACTIVE' AS status, 2025 AS year, 1234567890::BIGINT AS meta_batch,
       99.99::DOUBLE AS meta_score, 0.5::FLOAT AS meta_weight, true AS meta_audit_verified, '007' AS segment
FROM customer_records"""

MAP_NESTED_UPSERT = """
SELECT record_id, profile.age AS profile_age, if(profile IS NULL, NULL, first_name) AS profile_name,
       profile.address.city AS profile_address_city,
       if(profile.address IS NULL, NULL, 'XZ') AS profile_address_country,
       if(profile.address IS NULL, NULL, account_code) AS profile_address_code,
       if(profile IS NULL, NULL, email) AS profile_contact_email,
       profile IS NULL AS profile_is_null, profile.address IS NULL AS address_is_null
FROM customer_records"""

MAP_CONFLICTING_TARGETS = """
SELECT record_id, last_name AS full_name, last_name AS holder_name, phone AS contact, account_code AS segment_code,
       balance_change AS product_details_change, if(profile IS NULL, NULL, birth_date) AS profile_age_born,
       profile.address.city AS profile_address_city
FROM customer_records"""

MAP_SKIP_INVALID = """
SELECT record_id, c.first_name AS given_name, last_name AS first_name, last_name AS sort_name, segment,
       'given_name, sort_name' AS added_columns,
       'nickname, given_name, email, Last_Name, profile.age' AS skipped_sources
FROM customer_records c"""

MAP_STRICT_CHAINED = """
SELECT record_id, first_name AS given_name, preferred_name AS name_first, last_name AS name_last,
       first_name AS archive_name_first, last_name AS archive_name_last
FROM customer_records"""

TRANSFORM_CLEAN_TEXT = f"""
SELECT record_id, {_lower("email")} AS email_lower, {_upper("last_name")} AS last_name_upper,
       {strip_whitespace("first_name")} AS first_name_trimmed, {_COMPACT_PHONE} AS phone_compact
FROM customer_records"""

TRANSFORM_RESHAPE_TEXT = """
SELECT record_id, concat_ws(' / ', last_name, first_name, segment) AS label,
       substring(account_code, 1, 5) AS code_prefix, substring(description, 2, 20) AS excerpt,
       replace(account_code, '-', '_') AS code_underscored, regexp_replace(phone, '[0-9]+', '#', 'g') AS phone_masked
FROM customer_records"""

TRANSFORM_NUMBERS = f"""
SELECT record_id, price * 1.13::DOUBLE AS price_with_tax, price / 2 AS price_half, price + 10 AS price_with_fee,
       price - 5 AS price_discounted, abs(price) AS price_size, {_ROUNDED_PRICE} AS price_rounded,
       balance_change / 2 AS change_half, try_cast(abs(balance_change::BIGINT) AS INT) AS change_size
FROM customer_records"""

TRANSFORM_FORMAT_DATES = """
SELECT record_id, strftime(created_at, '%Y-%m-%d') AS created_iso,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_full, strftime(created_at, '%H:%M:%S') AS created_time,
       strftime(created_at, '%d-%b-%Y') AS created_short, strftime(created_at, '%A, %B %d, %Y') AS created_weekday,
       strftime(birth_date, '%m/%d/%Y') AS born_month_first, strftime(birth_date, '%d/%m/%Y') AS born_day_first,
       strftime(birth_date, '%B %d, %Y') AS born_long
FROM customer_records"""

TRANSFORM_PARSE_DATES = r"""
SELECT record_id,
       if(regexp_full_match(opened_text, '\d\d/\d\d/\d{4}'), try_strptime(opened_text, '%m/%d/%Y')::DATE, NULL)
           AS opened_on,
       if(regexp_full_match(login_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          try_strptime(login_text, '%Y-%m-%d %H:%M:%S'), NULL) AS login_at
FROM customer_records"""

TRANSFORM_NULL_FALLBACKS = """
SELECT record_id, coalesce(mobile_phone, home_phone, work_phone, 'NO_PHONE') AS best_phone,
       coalesce(email, secondary_email, 'NOEMAIL') AS best_email, coalesce(preferred_name, 'Unknown') AS display_name,
       coalesce(segment, 'N/A') AS segment_or_default, coalesce(balance_change, 0) AS change_or_zero
FROM customer_records"""
