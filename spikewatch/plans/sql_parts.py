"""SQL fragments for the DuckDB reference queries that tests compare Spark results against.

They use the simplest logic for each result, with integer arithmetic for rounding, so they are
independent of the Spark implementation. All timestamps are timezone-naive UTC.
"""

LATENCY = "CASE WHEN isfinite(response_time_ms) THEN response_time_ms END"
IS_ERROR = "CASE WHEN log_level IN ('ERROR', 'CRITICAL') THEN 1 ELSE 0 END"
LOG_FIELDS = (
    '"timestamp", service_name, log_level, message, response_time_ms, status_code, host'
)


def utc(column: str) -> str:
    """Return SQL that converts a timestamp column to timezone-naive UTC, keeping its name."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def ratio(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    scale = 10**decimal_places
    return (
        f"CAST(sign({numerator}) * ((2 * {scale} * abs({numerator}) + {denominator})"
        f" // nullif(2 * {denominator}, 0)) AS DOUBLE) / {scale}"
    )


def _enriched(source: str) -> str:
    return f"""(
        SELECT *, CAST(event_time AS DATE) AS date, date_trunc('minute', event_time) AS window_start,
               strftime(event_time, '%Y-%m-%d %H:00') AS hour, {LATENCY} AS latency, {IS_ERROR} AS is_error
        FROM {source})"""


def _with_event_time(source: str) -> str:
    naive_timestamp_pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    )
    return _enriched(rf"""(
        SELECT *, make_timestamp(epoch_us(TRY_CAST(CASE
            WHEN regexp_full_match("timestamp", '{naive_timestamp_pattern}') THEN "timestamp" || 'Z'
            WHEN regexp_full_match("timestamp", '{naive_timestamp_pattern}(Z|[+-]\d\d:\d\d)') THEN "timestamp"
        END AS TIMESTAMPTZ))) AS event_time
        FROM {source})""")


STORED_EVENTS = _enriched(
    f"(SELECT * REPLACE ({utc('event_time')}) FROM stored_events)"
)
RECORDS = _with_event_time(
    f"(SELECT * REPLACE ({utc('received_at')}) FROM log_records)"
)
RECORD_EVENTS = (
    f"(SELECT * FROM {RECORDS} WHERE event_time IS NOT NULL AND service_name <> '')"
)
MISDATED_RECORDS = _with_event_time(
    f"(SELECT * REPLACE ({utc('received_at')}) FROM misdated_records)"
)
ALERTS = f"""(
    SELECT * REPLACE ({utc("window_start")}, {utc("window_end")}, {utc("detected_at")}) FROM alert_history)"""

DECODED_LINES = _with_event_time(
    r"""(
    SELECT file_name, line_no, landed_at, line, document IS NOT NULL AS is_object,
           document ->> 'timestamp' AS "timestamp", document ->> 'service_name' AS service_name,
           document ->> 'log_level' AS log_level, document ->> 'message' AS message, document ->> 'host' AS host,
           coalesce(json_type(document, 'response_time_ms'), 'NULL') AS latency_type,
           coalesce(json_type(document, 'status_code'), 'NULL') AS status_type,
           CASE WHEN latency_type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> 'response_time_ms' AS DOUBLE) END AS response_time_ms,
           CASE WHEN status_type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> 'status_code' AS INTEGER) END AS status_code,
           is_object AND (latency_type = 'NULL' OR response_time_ms IS NOT NULL)
                     AND (status_type = 'NULL' OR status_code IS NOT NULL) AS intact
    FROM (
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS document
        FROM log_lines WHERE ends_with(file_name, '.jsonl') AND regexp_matches(line, '\S')))"""
)
LINE_EVENTS = f"(SELECT * FROM {DECODED_LINES} WHERE intact AND event_time IS NOT NULL AND service_name <> '')"


def with_high_watermark(trigger_seconds: int) -> str:
    """Return SQL for ``log_records`` events with ``mark``, the maximum event time of earlier micro-batches."""
    return f"""(
        WITH arrivals AS (SELECT *, epoch_us(received_at) // {trigger_seconds * 10**6} AS intake FROM {RECORD_EVENTS}),
        intakes AS (SELECT intake, max(event_time) AS newest FROM arrivals GROUP BY intake)
        SELECT *, (SELECT max(newest) FROM intakes WHERE intakes.intake < arrivals.intake) AS mark FROM arrivals)"""


DELIVERED_EVENTS = f"""(
    SELECT *, coalesce(window_start + INTERVAL 2 MINUTE <= mark, false) AS late FROM {with_high_watermark(3600)})"""


def is_window_closed(events: str, window_minutes: int = 1) -> str:
    """Return a SQL predicate for windows that end at least one minute before the latest event in ``events``."""
    return f"window_start + INTERVAL {window_minutes + 1} MINUTE <= (SELECT max(event_time) FROM {events})"


ERRORS = "CAST(coalesce(sum(is_error), 0) AS BIGINT)"
COUNTS = f"count(*) AS events, {ERRORS} AS errors"
ERROR_RATE = ratio("sum(is_error)", "count(*)", 4)
MEAN_LATENCY = ratio(
    "sum(CAST(round(latency * 1e6) AS HUGEINT))", "count(latency) * 1000000", 2
)
OBSERVED_P99 = "round(list(latency ORDER BY latency NULLS LAST)[(99 * count(latency) + 99) // 100], 2)"
WINDOW_END = "window_start + INTERVAL 1 MINUTE AS window_end"
MINUTE_METRICS = f"{COUNTS}, {ERROR_RATE} AS error_rate, {MEAN_LATENCY} AS avg_resp_ms, {OBSERVED_P99} AS p99_resp_ms"
NOISY_HOSTS_ORDER = (
    "errors DESC, events DESC, host NULLS FIRST, service_name NULLS FIRST"
)
