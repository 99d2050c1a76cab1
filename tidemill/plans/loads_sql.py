"""DuckDB SQL reference queries for :mod:`tidemill.plans.loads`, written for readability rather than speed."""

_NULL_MARKERS = "('', 'NA', 'N/A', 'null', 'NaN')"
_TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}",
}


def _try_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return f"CASE WHEN {expr} NOT IN {_NULL_MARKERS} THEN {expr} END"
    tz_clause = " AT TIME ZONE 'UTC'" if sql_type == "TIMESTAMP" else ""
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}') THEN try_cast({expr} AS {sql_type}){tz_clause} END"


def _typed_columns_sql(**column_types: str) -> str:
    return ", ".join(
        _try_cast_sql(f"fields[list_position(header, '{name}')]", sql_type)
        + f" AS {name}"
        for name, sql_type in column_types.items()
    )


def _parse_date_sql(expr: str) -> str:
    expr = f"trim({expr}, ' ')"
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') THEN try_strptime({expr}, '%m/%d/%Y')
    END::DATE"""


def csv_records_ctes(prefix: str) -> str:
    """Return CTEs that parse the CSV objects under ``prefix`` into ``headers`` and ``records``."""
    return rf"""
    lines AS (
        SELECT object_name, unnest(found) AS line, generate_subscripts(found, 1) AS number
        FROM (SELECT object_name, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS found
              FROM bucket_objects WHERE starts_with(object_name, '{prefix}'))
    ), split AS (
        SELECT object_name, number,
               [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM lines
    ), headers AS (
        SELECT object_name, fields AS header FROM split WHERE number = 1
    ), records AS (
        SELECT object_name, header, fields FROM split JOIN headers USING (object_name) WHERE number > 1
    )"""


_BOOKING_FIELDS = _typed_columns_sql(
    id="BIGINT",
    data_date="DATE",
    account_id="BIGINT",
    region="VARCHAR",
    quantity="BIGINT",
    revenue="DOUBLE",
    cost="DOUBLE",
    ship_date="VARCHAR",
    tax_amount="VARCHAR",
    note="VARCHAR",
    updated_at="TIMESTAMP",
)
_FOLDER_DATE = "try_strptime(regexp_extract(object_name, '^raw/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE"

DATABASE_BOOKINGS = f"""
    SELECT data_date AS run_date, * REPLACE (
        if(isnan(revenue), NULL, revenue) AS revenue, if(isnan(cost), NULL, cost) AS cost,
        {", ".join(f"{_try_cast_sql(name, 'VARCHAR')} AS {name}" for name in ("region", "ship_date", "tax_amount", "note"))})
    FROM etl_source"""

_DAILY_INPUT_CTES = f"""{csv_records_ctes("raw/")},
    folders AS (
        SELECT {_FOLDER_DATE} AS run_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS source_bytes
        FROM bucket_objects WHERE run_date IS NOT NULL GROUP BY ALL
    ), extracted AS (
        SELECT {_FOLDER_DATE} AS run_date, {_BOOKING_FIELDS} FROM records
        UNION ALL
        {DATABASE_BOOKINGS} WHERE data_date NOT IN (SELECT run_date FROM folders)
    )"""


def cleaned_bookings_sql(input_sql: str) -> str:
    """Return a query for the daily load's output on 2024-02-29, given a query for its input."""
    return f"""
    WITH filled AS (
        SELECT coalesce(id, 0) AS id, data_date, coalesce(account_id, 0) AS account_id, coalesce(region, '') AS region,
               coalesce(quantity, 0) AS quantity, coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost,
               {_parse_date_sql("ship_date")} AS ship_date,
               CASE WHEN regexp_full_match(tax_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                    THEN try_cast(tax_amount AS DOUBLE) END AS tax_amount,
               coalesce(note, '') AS note, coalesce(updated_at, TIMESTAMPTZ '2024-02-29 00:00:00+00') AS updated_at
        FROM (SELECT DISTINCT * FROM ({input_sql}) WHERE run_date = DATE '2024-02-29')
    )
    SELECT *, revenue - cost AS profit, (revenue - cost) / nullif(revenue, 0) AS profit_margin,
           DATE '2024-02-29' AS etl_execution_date
    FROM filled"""


DAILY_ETL = cleaned_bookings_sql(f"WITH {_DAILY_INPUT_CTES} FROM extracted")

DAILY_ETL_BACKFILL = f"""
    WITH {_DAILY_INPUT_CTES}, days AS (
        SELECT run_date FROM folders UNION SELECT data_date FROM etl_source WHERE data_date IS NOT NULL
    ), inputs AS (
        SELECT run_date, count(*) AS taken FROM extracted GROUP BY ALL
    ), outputs AS (
        SELECT run_date, count(*) AS given, round(sum(coalesce(revenue, 0) - coalesce(cost, 0)), 2) AS profit
        FROM (SELECT DISTINCT * FROM extracted) GROUP BY ALL
    )
    SELECT run_date, if(folders.file_count > 0, 'files', 'database') AS source,
           coalesce(folders.file_count, 0) AS file_count, coalesce(folders.source_bytes, 0) AS source_bytes,
           coalesce(taken, 0) AS input_rows, coalesce(given, 0) AS output_rows, coalesce(profit, 0) AS total_profit,
           output_rows AS warehouse_rows, output_rows AS relational_rows, output_rows AS export_rows,
           true AS record_count_match, coalesce(given / taken, 0) AS input_to_output_ratio
    FROM days LEFT JOIN folders USING (run_date) LEFT JOIN inputs USING (run_date) LEFT JOIN outputs USING (run_date)
"""

HOURLY_SYNC = f"""
    SELECT id, date_column, coalesce(if(isnan(numeric_col), NULL, numeric_col), 0) AS numeric_col,
           coalesce({_try_cast_sql("string_col", "VARCHAR")}, '') AS string_col,
           if(date_col NOT IN {_NULL_MARKERS}, {_parse_date_sql("date_col")}, DATE '1970-01-01') AS date_col,
           if(isnan(value_a), NULL, value_a) AS value_a, if(isnan(value_b), NULL, value_b) AS value_b, status,
           if(isnan(value_a), NULL, value_a) + if(isnan(value_b), NULL, value_b) AS calculated_value
    FROM sync_source
    WHERE (date_column AT TIME ZONE 'UTC')::DATE = DATE '2024-02-29' AND status NOT IN {_NULL_MARKERS}
"""

_SYNC_FIELDS = _typed_columns_sql(
    id="BIGINT",
    date_column="TIMESTAMP",
    numeric_col="DOUBLE",
    string_col="VARCHAR",
    date_col="VARCHAR",
    value_a="DOUBLE",
    value_b="DOUBLE",
    status="VARCHAR",
)

STANDARDIZED_DROPPED_FILES = f"""
    WITH {csv_records_ctes("source/data/")}, bound AS (
        SELECT object_name, header, {_SYNC_FIELDS}
        FROM (SELECT * REPLACE ([replace(lower(name), ' ', '_') FOR name IN header] AS header) FROM records)
    )
    SELECT object_name, id, date_column,
           if('numeric_col' IN header, coalesce(numeric_col, 0), NULL) AS numeric_col,
           if('string_col' IN header, coalesce(string_col, ''), NULL) AS string_col,
           if('date_col' IN header, {_parse_date_sql("coalesce(date_col, '1970-01-01')")}, NULL) AS date_col,
           value_a, value_b, status, value_a + value_b AS calculated_value
    FROM bound WHERE status IS NOT NULL OR 'status' NOT IN header
"""

SYNC_FROM_FILES = f"""
    SELECT * EXCLUDE (object_name) FROM ({STANDARDIZED_DROPPED_FILES})
    WHERE starts_with(object_name, 'source/data/2024/02/29/')
"""

SOURCE_RECONCILIATION = f"""
    WITH {csv_records_ctes("raw/")}, deliveries AS (
        SELECT id, min(delivered) AS delivered
        FROM (SELECT {_typed_columns_sql(id="BIGINT")}, {_FOLDER_DATE} AS delivered FROM records)
        WHERE id IS NOT NULL AND delivered IS NOT NULL GROUP BY id
    ), due AS (
        SELECT data_date AS day, count(*) AS total, count(*) FILTER (delivered <= data_date) AS early,
               count(*) FILTER (delivered > data_date) AS after, count(*) FILTER (delivered IS NULL) AS never
        FROM etl_source LEFT JOIN deliveries USING (id) WHERE data_date IS NOT NULL GROUP BY ALL
    ), arrived AS (
        SELECT delivered AS day, count(*) FILTER (id NOT IN (SELECT id FROM etl_source)) AS strangers
        FROM deliveries GROUP BY delivered
    )
    SELECT day, coalesce(total, 0) AS source_rows, coalesce(early, 0) AS on_time, coalesce(after, 0) AS late,
           coalesce(never, 0) AS undelivered, coalesce(strangers, 0) AS unknown_ids,
           undelivered = 0 AND unknown_ids = 0 AS reconciled
    FROM due FULL JOIN arrived USING (day)
"""

FILE_LOAD = f"""
    WITH {csv_records_ctes("raw/")}, names AS (
        SELECT column_name, count(*) AS file_count
        FROM (SELECT unnest(list_distinct(header)) AS column_name FROM headers) GROUP BY ALL
    ), cells AS (
        SELECT column_name, cell, {_try_cast_sql("cell", "BIGINT")} AS whole, {_try_cast_sql("cell", "DOUBLE")} AS number,
               {_try_cast_sql("cell", "DATE")} AS day, {_try_cast_sql("cell", "TIMESTAMP")} AS moment
        FROM (SELECT unnest(header) AS column_name, unnest(fields) AS cell FROM records) WHERE cell NOT IN {_NULL_MARKERS}
    )
    SELECT column_name,
           CASE count(cell) WHEN 0 THEN 'string' WHEN count(whole) THEN 'bigint' WHEN count(number) THEN 'double'
                WHEN count(day) THEN 'date' WHEN count(moment) THEN 'timestamp' ELSE 'string' END AS data_type,
           file_count, (SELECT count(*) FROM records) AS row_count,
           (SELECT count(*) FROM records) - count(cell) AS null_count,
           CASE data_type WHEN 'bigint' THEN count(DISTINCT whole) WHEN 'double' THEN count(DISTINCT number)
                ELSE count(DISTINCT cell) END AS distinct_count
    FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name, file_count
"""

CSV_BULK_APPEND = f"""
    WITH {csv_records_ctes("source/data/")}, assessed AS (
        SELECT object_name, len(fields) = 8 AND {_try_cast_sql("fields[1]", "BIGINT")} IS NOT NULL
               AND (fields[2] = '' OR {_try_cast_sql("fields[2]", "TIMESTAMP")} IS NOT NULL)
               AND list_bool_and([regexp_full_match(fields[place], '|NaN|{_TYPE_PATTERNS["DOUBLE"]}') FOR place IN [3, 6, 7]])
               AS good
        FROM records
    ), outcomes AS (
        SELECT object_name, count(good) AS records, count(*) FILTER (NOT good) AS bad_records,
               if(bad_records > 0, 'refused', 'loaded') AS status, if(bad_records > 0, 0, count(good)) AS rows_appended
        FROM bucket_objects LEFT JOIN assessed USING (object_name)
        WHERE starts_with(object_name, 'source/data/') GROUP BY object_name
    )
    SELECT *, ((SELECT count(*) FROM sync_source) + sum(rows_appended) OVER ())::BIGINT AS target_rows FROM outcomes
"""

FILE_RECORD_COUNTS = """
    SELECT object_name AS file_name,
           len(string_split(text, chr(10))) - (text = '' OR ends_with(text, chr(10)))::BIGINT AS line_count,
           greatest(line_count - 1, 0) AS record_count, strlen(text) AS file_size_bytes,
           if(text = '', 'error', 'success') AS status
    FROM (SELECT object_name, coalesce(content, '') AS text FROM bucket_objects) WHERE ends_with(object_name, '.csv')
"""

FOLDER_INVENTORY = """
    WITH cuts AS (SELECT *, unnest(generate_series(1, length(object_name))) AS cut FROM bucket_objects),
    placed AS (
        SELECT *, object_name[:cut] AS folder, object_name[cut + 1:] AS rest FROM cuts WHERE object_name[cut] = '/'
    )
    SELECT folder, count(*) FILTER (NOT contains(rest, '/')) AS direct_objects,
           count(DISTINCT split_part(rest, '/', 1)) FILTER (contains(rest, '/')) AS subfolders,
           count(*) AS total_objects, sum(size_bytes)::BIGINT AS total_bytes, max(created_at) AS newest_at
    FROM placed GROUP BY folder
"""

FILES_READY_CHECK = """
    WITH expected AS (
        SELECT strftime(DATE '2024-01-01' + range::INT, 'raw/%Y/%m/%d/') AS prefix, 1 AS min_objects FROM range(366)
        UNION ALL
        SELECT strftime(DATE '2024-02-22' + range::INT, 'source/data/%Y/%m/%d/'), 3 FROM range(14)
    )
    SELECT prefix, min_objects, count(object_name) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           objects >= min_objects AS passed, list(created_at ORDER BY created_at)[min_objects] AS ready_at
    FROM expected LEFT JOIN bucket_objects ON starts_with(object_name, prefix) GROUP BY prefix, min_objects
"""

JSON_ROUNDTRIP = """
    SELECT * REPLACE (if(isfinite(revenue), revenue, NULL) AS revenue, if(isfinite(cost), cost, NULL) AS cost)
    FROM etl_source
"""

ORDERED_EXPORT = """
    SELECT id, row_number() OVER (ORDER BY data_date NULLS LAST, id) AS position, data_date,
           nullif(region, '') AS region, nullif(note, '') AS note
    FROM etl_source
"""
