"""DuckDB reference queries for :mod:`tidemill.plans.reports`, written for readability rather than performance."""


def _report_sql(
    report_type: str, period_start_expr: str, interval: str, select_sql: str
) -> str:
    return f"""
    WITH details AS (
        SELECT ({period_start_expr})::DATE AS report_period, '{report_type}' AS report_type, id, data_date,
               if(isnan(revenue), NULL, revenue) AS value
        FROM etl_source WHERE data_date IS NOT NULL
    ), calendar AS (
        SELECT unnest(generate_series(min(report_period), max(report_period), INTERVAL {interval}))::DATE AS report_period
        FROM details
    )
    {select_sql}
    UNION ALL BY NAME
    SELECT report_period, '{report_type}' AS report_type, 'No data available for this period' AS message
    FROM calendar ANTI JOIN details USING (report_period)
    """


WEEKLY_REPORT = _report_sql(
    "weekly",
    "data_date - dayofweek(data_date)::INT",
    "7 DAY",
    """
    SELECT report_period, report_type, id, NULL::VARCHAR AS metric, data_date, dayname(data_date) AS day_of_week, value,
           100 * value / nullif(sum(value) OVER (PARTITION BY report_period), 0) AS weekly_pct
    FROM details
    UNION ALL BY NAME
    SELECT report_period, report_type, unnest(['Total', 'Average', 'Min', 'Max']) AS metric,
           unnest([coalesce(sum(value), 0), avg(value), min(value), max(value)]) AS value
    FROM details GROUP BY report_period, report_type""",
)

MONTHLY_REPORT = _report_sql(
    "monthly",
    "date_trunc('month', data_date)",
    "1 MONTH",
    """
    SELECT report_period, report_type, id, data_date, weekofyear(data_date)::INT AS week_of_month, value,
           lag(value) OVER (PARTITION BY report_period ORDER BY weekofyear(data_date), data_date, id)
           AS prev_week_value,
           100 * (value - prev_week_value) / nullif(prev_week_value, 0) AS wow_growth
    FROM details""",
)

QUARTERLY_REPORT = _report_sql(
    "quarterly",
    "date_trunc('quarter', data_date)",
    "3 MONTH",
    """
    SELECT report_period, report_type, id, data_date, month(data_date)::INT AS month, value,
           lag(value) OVER (PARTITION BY report_period ORDER BY data_date, id) AS prev_month_value,
           100 * (value - prev_month_value) / nullif(prev_month_value, 0) AS mom_growth,
           100 * value / nullif(sum(value) OVER (PARTITION BY report_period), 0) AS pct_of_quarter
    FROM details""",
)

MONTH_TO_DATE_QUERY = """
    SELECT run_date, region, date_trunc('month', run_date)::DATE AS month_start, run_date AS month_end,
           count(*) AS row_count, round(sum(if(isnan(revenue), NULL, revenue)), 2) AS revenue
    FROM (VALUES (DATE '2024-02-15'), (DATE '2024-02-29'), (DATE '2024-12-31')) AS runs (run_date)
    JOIN etl_source ON data_date BETWEEN date_trunc('month', run_date) AND run_date
    GROUP BY run_date, region
"""

PERIOD_GROWTH_REPORT = """
    WITH periods AS (
        SELECT grain, length, date_trunc(grain, data_date)::DATE AS period_start, region,
               round(sum(coalesce(if(isnan(revenue), NULL, revenue), 0)), 2) AS revenue,
               round(sum(coalesce(if(isnan(revenue), NULL, revenue), 0) - coalesce(if(isnan(cost), NULL, cost), 0)), 2)
               AS profit
        FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain,
                     unnest([INTERVAL 7 DAY, INTERVAL 1 MONTH, INTERVAL 3 MONTH]) AS length
              FROM etl_source WHERE data_date IS NOT NULL)
        GROUP BY ALL
    )
    SELECT p.grain, p.period_start, p.region, year(p.period_start - INTERVAL 6 MONTH)::INT AS fiscal_year,
           quarter(p.period_start - INTERVAL 6 MONTH)::INT AS fiscal_quarter, p.revenue, p.profit,
           p.profit / nullif(p.revenue, 0) AS profit_margin,
           100 * p.revenue / nullif(round(sum(p.revenue) OVER (PARTITION BY p.grain, p.period_start), 2), 0)
           AS share_pct,
           100 * (p.revenue - b.revenue) / nullif(b.revenue, 0) AS growth_pct
    FROM periods p LEFT JOIN periods b
      ON b.grain = p.grain AND b.region IS NOT DISTINCT FROM p.region AND b.period_start + b.length = p.period_start
"""

CUSTOM_TRANSFORM = """
    WITH RECURSIVE queued AS MATERIALIZED (
        SELECT id, account_id, greatest(coalesce(quantity, 0), 0) AS units,
               row_number() OVER (PARTITION BY account_id ORDER BY data_date NULLS LAST, id) AS place
        FROM etl_source
    ), packed AS (
        SELECT id, account_id, 1::BIGINT AS consignment, units AS consignment_units, place FROM queued WHERE place = 1
        UNION ALL
        SELECT q.id, q.account_id, consignment + (consignment_units + units > 50)::INT,
               if(consignment_units + units > 50, units, consignment_units + units), q.place
        FROM packed p JOIN queued q ON q.account_id IS NOT DISTINCT FROM p.account_id AND q.place = p.place + 1
    )
    SELECT * EXCLUDE (place) FROM packed
"""


def _parse_date_sql(column: str) -> str:
    matches_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND NOT starts_with({column}, '0000')"
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({column}, '%Y-%m-%d')::DATE END"
    )


DATE_MACROS = f"""
    SELECT id, coalesce(strftime(day, '%m/%d/%Y'), ship_date) AS reformatted,
           coalesce((day + 5)::VARCHAR, ship_date) AS plus_5_days,
           coalesce((day - 5)::VARCHAR, ship_date) AS minus_5_days,
           coalesce(strftime(day, '%Y-%m-01'), ship_date) AS month_start,
           coalesce(last_day(day)::VARCHAR, ship_date) AS month_end
    FROM (SELECT *, {_parse_date_sql("ship_date")} AS day FROM etl_source)
"""

FISCAL_QUARTERS = f"""
    SELECT id, start_month, year(day - to_months(start_month - 1))::INT AS fiscal_year,
           quarter(day - to_months(start_month - 1))::INT AS fiscal_quarter,
           date_trunc('quarter', day)::DATE AS quarter_start, last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end
    FROM (SELECT id, {_parse_date_sql("ship_date")} AS day, unnest([1, 7]) AS start_month FROM etl_source)
"""


def _runs_with_settings_sql(first_key: str, second_key: str) -> str:
    return f"""
        SELECT id, execution_date, settings ->> '{first_key}' AS "{first_key}", settings ->> '{second_key}' AS "{second_key}"
        FROM (SELECT *, try_cast(conf AS JSON) AS settings FROM dag_runs)
        WHERE json_type(settings, '$.{first_key}') = 'VARCHAR' AND json_type(settings, '$.{second_key}') = 'VARCHAR'"""


DATE_RANGE_EXPAND = f"""
    WITH ranges AS (
        SELECT id, {_parse_date_sql("start")} AS a, {_parse_date_sql('"end"')} AS b,
               if(a IS NULL OR b IS NULL, [start, "end"],
                  [strftime(day, '%Y-%m-%d') FOR day IN generate_series(least(a, b), greatest(a, b), INTERVAL 1 DAY)])
               AS days
        FROM ({_runs_with_settings_sql("start", "end")})
    )
    SELECT id, generate_subscripts(days, 1)::INT AS position, unnest(days) AS day_text FROM ranges
"""

OBJECT_URIS = f"""
    SELECT id, root || regexp_replace(path, '^/', '') AS uri,
           root || strftime(execution_date AT TIME ZONE 'UTC', 'processed/%Y/%m/%d/') AS dated_folder
    FROM (SELECT *, 'gs://' || regexp_replace(bucket, '^gs://', '') || '/' AS root
        FROM ({_runs_with_settings_sql("bucket", "path")}))
"""
