"""Explicit schemas. Schema inference is never used, so empty and malformed inputs keep their columns."""


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]


# The fields of a JSON log line, as producers write them.
LOG_SCHEMA = (
    "timestamp string, service_name string, log_level string, message string, "
    "response_time_ms double, status_code int, host string"
)
LOG_FIELDS = get_column_names(LOG_SCHEMA)

# A typed but unvalidated log record, with its producer batch ID and arrival time.
RECORD_SCHEMA = f"batch_id bigint, received_at timestamp, {LOG_SCHEMA}"

# A raw line from a log file.
LINE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line string"

EVENT_SCHEMA = f"{LOG_SCHEMA}, event_time timestamp, date date, is_error int"
EVENT_COLUMNS = get_column_names(EVENT_SCHEMA)
EVENT_PARTITIONS = ["date", "service_name"]

# Events have no unique ID, so these columns form the composite deduplication key.
EVENT_KEY = [
    "event_time",
    "service_name",
    "log_level",
    "message",
    "response_time_ms",
    "status_code",
    "host",
]

METRICS_SCHEMA = (
    "window_start timestamp, window_end timestamp, service_name string, events bigint, "
    "errors bigint, error_rate double, avg_resp_ms double, p99_resp_ms double"
)
METRICS_KEY = ["window_start", "service_name"]

ALERT_SCHEMA = f"alert_type string, {METRICS_SCHEMA}, detected_at timestamp"
ALERT_COLUMNS = get_column_names(ALERT_SCHEMA)

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"
QUARANTINE_COLUMNS = get_column_names(QUARANTINE_SCHEMA)

PROFILE_SCHEMA = "service_name string, mean_ms double, ok_codes array<int>"

# Spark's binaryFile data source requires this fixed schema.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
