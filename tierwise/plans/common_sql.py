"""DuckDB reference SQL for sessions and tiers, used to verify the queries in this package.

The logic is independent of the Spark implementation: session starts come from a recursive CTE over all events.
Timestamps are timezone-naive UTC.
"""

from __future__ import annotations


def utc_timestamp_sql(column: str) -> str:
    """Build SQL that converts a timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def truncated_timestamp_sql(column: str) -> str:
    """Build SQL that converts a timestamp column to timezone-naive UTC, truncated to milliseconds."""
    return f"date_trunc('millisecond', {utc_timestamp_sql(column)})"


def events_sql(
    source: str = "user_events", predicate: str = "TRUE", time: str = "event_timestamp"
) -> str:
    """Build SQL that selects the user, timestamp `t` and date `d` from `source`, excluding null timestamps."""
    return f"SELECT user_id, {truncated_timestamp_sql(time)} AS t, t::DATE AS d FROM {source} WHERE {time} IS NOT NULL AND ({predicate})"


def tier_sql(
    sessions: str,
    hours: str,
    power: object = 40,
    ultra: object = 100,
    engaged: object = 5,
) -> str:
    """Build a CASE expression that assigns a tier from the given totals and thresholds."""
    return f"""CASE WHEN {sessions} >= {ultra} THEN 'UPU' WHEN {sessions} >= {power} THEN 'PU'
                    WHEN {hours} >= {engaged} THEN 'EU' ELSE 'AU' END"""


def sessions_sql(events_query: str, span_hours: str = "5") -> str:
    """Build sessionization SQL returning user, `d`, start `s`, end `e`, `ms`, `hours`, totals `n` and `h`, and `tier`."""
    same_user_day = "ev.user_id IS NOT DISTINCT FROM starts.user_id AND ev.d = starts.d"
    return f"""
        WITH RECURSIVE
        ev AS MATERIALIZED (SELECT DISTINCT user_id, d, t, to_hours({span_hours}) AS span FROM ({events_query})),
        starts AS (
            SELECT user_id, d, min(t) AS s FROM ev GROUP BY ALL
            UNION ALL
            SELECT ev.user_id, ev.d, min(t) FROM starts JOIN ev ON {same_user_day} AND t - span >= s GROUP BY ALL),
        bounds AS (
            SELECT starts.*, max(t) AS e, date_diff('ms', s, e) AS ms, (ms // 3600000)::INT AS hours
            FROM starts JOIN ev ON {same_user_day} AND t - span < s GROUP BY starts.user_id, starts.d, s)
        SELECT *, (count(*) OVER so_far)::INT AS n, (sum(hours) OVER so_far)::INT AS h, {tier_sql("n", "h")} AS tier
        FROM bounds WINDOW so_far AS (PARTITION BY user_id ORDER BY s)"""


def tier_counts_sql(tier: str = "tier") -> str:
    """Build SQL for the four count columns of a tier report."""
    return f"""count(*) FILTER ({tier} = 'AU')::INT AS active_user,
               count(*) FILTER ({tier} = 'EU')::INT AS engaged_user,
               count(*) FILTER ({tier} = 'PU')::INT AS power_user,
               count(*) FILTER ({tier} = 'UPU')::INT AS ultra_power_user"""


def report_sql(sessions_query: str, period_expr: str, period_alias: str) -> str:
    """Build SQL that counts users by closing tier for each value of `period_expr`, aliased as `period_alias`."""
    return f"""
        SELECT {period_alias}, {tier_counts_sql()}
        FROM (SELECT user_id, {period_expr} AS {period_alias}, arg_max(tier, e) AS tier FROM ({sessions_query}) GROUP BY ALL)
        GROUP BY ALL"""


def parsed_lines_sql(source: str = "event_lines") -> str:
    """Build SQL that parses each uploaded CSV line into `user_id`, `event_timestamp` and a validation `verdict`."""
    field_pattern = '("([^"\\r\\n]|"")*"|[^",\\r\\n]*)'
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    return f"""
        WITH split AS (
            SELECT *, CASE WHEN regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN
                [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                 FOR f IN regexp_extract_all(line || ',', '{field_pattern},', 1)] END AS fields
            FROM {source}),
        headers AS (
            SELECT file_id, line_no AS header_no, line AS header, fields AS names,
                   coalesce(len([1 FOR f IN fields IF f = 'user']) = 1
                            AND len([1 FOR f IN fields IF f = 'event_timestamp']) = 1, FALSE) AS header_ok
            FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
        picked AS (
            SELECT *, nullif(fields[list_position(names, 'user')], '') AS user_id,
                   fields[list_position(names, 'event_timestamp')] AS written
            FROM split JOIN headers USING (file_id))
        SELECT file_id, line_no, header_ok, user_id,
               CASE WHEN regexp_full_match(written, '{timestamp_pattern}') AND written NOT LIKE '0000%'
                    THEN try_cast(written[:26] AS TIMESTAMP) END AS event_timestamp,
               CASE WHEN line_no = header_no THEN 'header' WHEN NOT header_ok THEN 'unreadable'
                    WHEN line = '' THEN 'blank' WHEN line = header THEN 'repeated'
                    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
                    WHEN event_timestamp IS NULL THEN 'time' ELSE 'good' END AS verdict
        FROM picked"""


def csv_record_sql(user: str, start: str, end: str, hours: str, tier: str) -> str:
    """Build SQL that serializes a session as a CSV record."""

    def escape_field(value: str) -> str:
        quoted = f"""'"' || replace({value}, '"', '""') || '"' """
        return f"""if(regexp_matches({value}, '^$|[,"\\r\\n]'), {quoted}, {value})"""

    def format_timestamp(value: str) -> str:
        return f"regexp_replace(strftime({value}, '%Y-%m-%d %H:%M:%S.%g'), '00?$', '')"

    return f"concat({escape_field(user)}, ',', {format_timestamp(start)}, ',', {format_timestamp(end)}, ',', {hours}, ',', {escape_field(tier)})"


EVENTS_SQL = events_sql()
SESSIONS_SQL = sessions_sql(EVENTS_SQL)
VALID_LINES_SQL = f"SELECT * FROM ({parsed_lines_sql()}) WHERE verdict = 'good'"
LAST_DATE_SQL = f"(SELECT max(d) FROM ({EVENTS_SQL}))"
ALL_DATES_SQL = f"SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date FROM ({EVENTS_SQL})"

# Sessions with their trailing 30-day session count (`recent`) and the resulting `trailing_tier`.
TRAILING_SESSIONS_SQL = f"""
    SELECT *, (count(*) OVER (PARTITION BY user_id ORDER BY epoch_ms(s) RANGE 2591999999 PRECEDING))::INT AS recent,
           {tier_sql("recent", "h")} AS trailing_tier
    FROM ({SESSIONS_SQL})"""
