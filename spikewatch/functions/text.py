"""Text expressions over log messages."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index


def message_pattern(message: Column | str) -> Column:
    """Extract the message template: keep the first line (no stack trace) and replace each number with ``#``."""
    return regexp_replace(substring_index(message, "\n", 1), "[0-9]+", "#")
