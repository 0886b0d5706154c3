"""DuckDB SQL reference queries for ``plans.feeds``. Error messages are free text and are omitted."""

from recordflow.plans.common_sql import is_blank, parse_iso_date

# Common table expressions for the candidate files, their validation results, their rows and each file's outcome.
FEED_CTES = rf"""
candidates AS (
    FROM inbox_files JOIN feed_sources USING (source_name)
    WHERE len([e FOR e IN allowed_extensions IF ends_with(file_name, e)]) > 0),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
           count(*) OVER (PARTITION BY file_id) AS size
    FROM inbox_lines SEMI JOIN candidates USING (file_id) WHERE NOT {is_blank("line_text")}),
frames AS (
    SELECT c.*, greatest(coalesce(h.size, 0) - 3, 0) AS data_rows, h.line_no AS header_no, h.line_text AS header,
           n.line_no AS names_no, n.line_text AS column_names, t.line_no AS trailer_no, t.line_text AS trailer,
           if(starts_with(header, header_prefix || ' '), header[length(header_prefix) + 2:], NULL) AS day,
           if(starts_with(trailer, trailer_prefix || ' '), trailer[length(trailer_prefix) + 2:], NULL) AS declared
    FROM candidates c
    LEFT JOIN (FROM placed WHERE place = 1) h USING (file_id)
    LEFT JOIN (FROM placed WHERE place = 2) n USING (file_id)
    LEFT JOIN (FROM placed WHERE place = size) t USING (file_id)),
dated AS (
    SELECT *, if(regexp_full_match(day, '\d{{7}}') AND day >= '0001'
                 AND strftime(try_strptime(day, '%Y%j'), '%Y%j') = day, try_strptime(day, '%Y%j')::DATE, NULL)
              AS business_date,
           coalesce(regexp_full_match(declared, '\d+'), false) AS counted
    FROM frames),
verdicts AS (
    SELECT *, concat_ws(',',
               if(business_date IS NULL, 'BAD_HEADER', NULL),
               if(column_names = list_reduce(expected_columns, lambda a, b: a || column_delimiter || b),
                  NULL, 'BAD_COLUMNS'),
               if(counted, NULL, 'BAD_TRAILER'),
               if(counted AND ltrim(declared, '0') != ltrim(data_rows::TEXT, '0'), 'COUNT_MISMATCH', NULL)) AS reasons,
           reasons = '' AS accepted
    FROM dated),
feed_rows AS (
    SELECT file_id, source_name, place - 2 AS row_no, string_split(line_text, column_delimiter) AS cells,
           len(cells) = len(expected_columns) AS complete, expected_columns
    FROM placed JOIN verdicts USING (file_id) WHERE accepted AND place > 2 AND place < size),
cell_rules AS (SELECT source_name, unnest(column_rules, max_depth := 2) FROM feed_sources),
errors AS (
    FROM (SELECT file_id, row_no, col_index, CASE
              WHEN {is_blank("cell")} THEN if(required, 'REQUIRED', NULL)
              WHEN cell_type = 'integer' AND NOT regexp_full_match(cell, '-?\d+')
                OR cell_type = 'decimal' AND NOT regexp_full_match(cell, '-?\d+(\.\d+)?')
                OR cell_type = 'date' AND {parse_iso_date("cell")} IS NULL THEN 'TYPE'
              WHEN NOT regexp_full_match(cell, cell_pattern) THEN 'PATTERN'
              WHEN try_cast(cell AS DOUBLE) < min_value OR try_cast(cell AS DOUBLE) > max_value THEN 'RANGE'
              WHEN NOT list_contains(allowed, cell) THEN 'ALLOWED'
              WHEN length(cell) > max_length THEN 'LENGTH' END AS code
          FROM (SELECT *, cells[col_index] AS cell FROM feed_rows JOIN cell_rules USING (source_name) WHERE complete))
    WHERE code IS NOT NULL
    UNION ALL SELECT file_id, row_no, 0, 'COLUMN_COUNT' FROM feed_rows WHERE NOT complete),
clean AS (FROM feed_rows ANTI JOIN errors USING (file_id, row_no)),
outcomes AS (
    SELECT *, CASE WHEN NOT accepted THEN 'rejected' WHEN store_down THEN 'failed' ELSE 'accepted' END AS disposition,
           (SELECT count(*) FROM clean WHERE file_id = v.file_id) AS clean_rows,
           (SELECT count(DISTINCT row_no) FROM errors WHERE file_id = v.file_id) AS invalid_rows,
           (SELECT count(*) FROM errors WHERE file_id = v.file_id) AS error_count
    FROM verdicts v)"""


def cell(column_name: str) -> str:
    """Return SQL that looks up a clean row's cell by column name."""
    return f"cells[list_position(expected_columns, '{column_name}')]"


INBOX_CANDIDATES = f"""WITH {FEED_CTES}
SELECT file_id, source_name, file_name, modified_at,
       row_number() OVER (PARTITION BY source_name ORDER BY modified_at, file_name, file_id) AS queue_position
FROM candidates"""

FILE_VERDICTS = f"WITH {FEED_CTES} SELECT file_id, business_date, data_rows, reasons, accepted FROM verdicts"

REJECT_REPORTS = f"""WITH {FEED_CTES}
SELECT file_id, code,
       CASE code WHEN 'BAD_HEADER' THEN header_no WHEN 'BAD_COLUMNS' THEN names_no ELSE trailer_no END AS line_no,
       CASE code WHEN 'BAD_HEADER' THEN header WHEN 'BAD_COLUMNS' THEN column_names ELSE trailer END AS found_text
FROM (SELECT *, unnest(string_split(reasons, ',')) AS code FROM verdicts WHERE NOT accepted)"""

ROW_ERRORS = f"WITH {FEED_CTES} FROM errors"

CLEAN_ROWS = f"""WITH {FEED_CTES}
SELECT file_id, row_no,
       array_to_string([if(regexp_matches(c, '[,"]'), '"' || replace(c, '"', '""') || '"', c) FOR c IN cells], ',')
           AS csv_line
FROM clean"""

FEED_QUALITY_REPORT = f"""WITH {FEED_CTES}
SELECT *, invalid_rows / nullif(data_rows, 0) AS invalid_share
FROM (SELECT source_name, arrived_at::DATE AS arrival_date, count(*) AS file_count,
             count(*) FILTER (disposition = 'rejected') AS rejected_files,
             count(*) FILTER (disposition = 'failed') AS failed_uploads,
             sum(clean_rows + invalid_rows)::BIGINT AS data_rows, sum(invalid_rows)::BIGINT AS invalid_rows,
             sum(error_count)::BIGINT AS error_count
      FROM outcomes GROUP BY ALL)"""

FIND_RESENT_FILES = f"""WITH {FEED_CTES},
contents AS (
    SELECT file_id, count(*) AS line_count, list((line_no, line_text) ORDER BY line_no) AS lines
    FROM inbox_lines GROUP BY ALL)
SELECT file_id, source_name, file_name,
       first(file_id) OVER (PARTITION BY source_name, lines ORDER BY modified_at, file_id) AS original_file_id,
       line_count
FROM candidates JOIN contents USING (file_id) QUALIFY file_id != original_file_id"""
