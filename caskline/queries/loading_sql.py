"""DuckDB SQL equivalents of the queries in :mod:`caskline.queries.loading`."""

from caskline.queries.shared_sql import (
    AS_OF_SQL,
    DATA_LINES,
    VALID_LINES,
    PARSED_LINES,
    SALE_COLUMNS_SQL,
    SPLIT_LINES,
    parse_fields_sql,
)
from caskline.schema import SALE_COLUMNS

COPY_INTO = f"SELECT * FROM {VALID_LINES}"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_QUOTED_LINES = f"""(
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
        lambda field: nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM {DATA_LINES}
    WHERE regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+')
)"""

COPY_INTO_QUOTED = f"SELECT file_name, {SALE_COLUMNS_SQL} FROM {parse_fields_sql(_QUOTED_LINES)} WHERE len(faults) = 0"

LOAD_HISTORY = f"""
WITH outcomes AS (
    SELECT file_name,
           count(line_no) AS rows_parsed,
           count(line_no) FILTER (len(faults) = 0) AS rows_loaded,
           min(line_no) FILTER (len(faults) > 0) AS bad_line,
           arg_min(faults[1], line_no) FILTER (len(faults) > 0) AS fault
    FROM (SELECT DISTINCT file_name FROM staged_lines) LEFT JOIN {PARSED_LINES} USING (file_name)
    GROUP BY file_name
)
SELECT file_name, {AS_OF_SQL} AS last_load_time,
       CASE WHEN fault IS NULL THEN 'Loaded' WHEN rows_loaded = 0 THEN 'Load failed'
            ELSE 'Partially loaded' END AS status,
       rows_parsed, rows_loaded, fault[1] AS first_error_column, fault[2] AS first_error_value,
       'line ' || bad_line || ': column ' || fault[1] || ' cannot take ''' || fault[2] || ''''
           AS first_error_message
FROM outcomes
"""

AUTO_INGEST = f"SELECT * FROM {VALID_LINES} ANTI JOIN copy_history USING (file_name)"

AUTO_INGEST_TO_TARGET = f"SELECT * FROM liquor_target UNION ALL SELECT {SALE_COLUMNS_SQL}, NULL, NULL FROM {VALID_LINES}"

STAGE_LIST = """
SELECT file_name, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes, modified_at
FROM staged_files LEFT JOIN staged_lines USING (file_name)
GROUP BY ALL
"""

INGEST_STATUS = f"""
SELECT count(*) AS files_staged,
       count(*) FILTER (state = 'known') AS files_known,
       count(*) FILTER (state = 'empty') AS files_empty,
       count(*) FILTER (state = 'pending') AS files_pending,
       coalesce(sum(size_bytes) FILTER (state = 'pending'), 0)::BIGINT AS pending_bytes,
       min(modified_at) FILTER (state = 'pending') AS oldest_pending,
       (SELECT max(last_load_time) FROM copy_history) AS last_load_time
FROM (
    SELECT *, CASE WHEN file_name IN (SELECT file_name FROM copy_history) THEN 'known'
                   WHEN size_bytes = 0 THEN 'empty' ELSE 'pending' END AS state
    FROM ({STAGE_LIST})
)
"""

REJECTED_ROWS = f"""
SELECT file_name, line_no, line_text, faults[1][1] AS error_column, faults[1][2] AS error_value,
       len(faults)::INT AS bad_fields
FROM {PARSED_LINES}
WHERE len(faults) > 0
"""

_MONTH_FIRST_LINES = rf"""(
    SELECT file_name, line_no,
           [fields[1], regexp_replace(fields[2], '^ *(\d\d)/(\d\d)/(\d{{4}}) *$', '\3-\1-\2')] || fields[3:] AS fields
    FROM {_QUOTED_LINES} SEMI JOIN ({REJECTED_ROWS}) USING (file_name, line_no)
    WHERE len(fields) = 24
)"""

RECOVER_REJECTED_ROWS = f"SELECT file_name, line_no, {SALE_COLUMNS_SQL} FROM {parse_fields_sql(_MONTH_FIRST_LINES)} WHERE len(faults) = 0"

STAGED_FIELDS = f"""
SELECT file_name, line_no, {", ".join(f"fields[{pos}] AS {name}" for pos, name in enumerate(SALE_COLUMNS, 1))}
FROM {SPLIT_LINES}
"""

RAGGED_ROWS = f"""
SELECT file_name, line_no, len(fields)::INT AS field_count, {SALE_COLUMNS_SQL}
FROM {PARSED_LINES}
WHERE len(faults) = 0 AND len(fields) <> 24
"""

FILE_LAYOUT_CHECK = rf"""
WITH headers AS (
    SELECT file_name, list_transform(
        string_split(regexp_replace(line_text, '^\x{{FEFF}}', ''), ','),
        lambda name: translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
    ) AS names
    FROM staged_lines
    WHERE line_no = 1
)
SELECT file_name, len(names)::INT AS header_fields,
       list_filter(range(1, 26), lambda i: names[i] IS DISTINCT FROM {list(SALE_COLUMNS)}[i])[1]::INT
           AS first_mismatch,
       count(fields) AS data_rows,
       count(*) FILTER (len(fields) < 24) AS short_rows,
       count(*) FILTER (len(fields) > 24) AS long_rows
FROM headers LEFT JOIN {SPLIT_LINES} USING (file_name)
GROUP BY file_name, names
"""

FILE_FORMAT_HINTS = rf"""
SELECT file_name, delimiter, count(*) AS data_rows,
       count(*) FILTER (regexp_matches(line_text, '(^|[,;|\t])"([^"]|"")*"([,;|\t]|$)')) AS quoted_rows,
       count(*) FILTER (regexp_matches(line_text, '(^|[,;|\t])"? *\d\d/\d\d/\d{{4}} *"?([,;|\t]|$)'))
           AS month_first_rows
FROM (SELECT *, unnest([',', ';', '|', chr(9)]) AS delimiter, unnest(range(4)) AS preference FROM {DATA_LINES})
GROUP BY file_name, delimiter, preference
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY sum(len(string_split(line_text, delimiter))) DESC, preference
) = 1
"""

DUPLICATE_FILES = """
WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content FROM staged_lines WHERE line_no > 1 GROUP BY ALL
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS original_file,
       len(content) AS data_lines
FROM contents JOIN staged_files USING (file_name)
QUALIFY file_name <> original_file
"""
