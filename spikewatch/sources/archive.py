"""A folder of recorded Parquet tables against which every query can be replayed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators.enrich import with_derived_columns
from spikewatch.schemas import EVENT_SCHEMA, LINE_SCHEMA, PROFILE_SCHEMA, RECORD_SCHEMA
from spikewatch.sources.tables import read_alerts


@dataclass(frozen=True)
class Archive:
    """Reader for the tables in ``folder``. Each is stored as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def events(self) -> DataFrame:
        """Read ``stored_events``, the unvalidated event history, and add the date and error flag columns."""
        return with_derived_columns(self._read("stored_events", EVENT_SCHEMA))

    def records(self) -> DataFrame:
        """Read ``log_records``, the incoming typed records as received from producers."""
        return self._read("log_records", RECORD_SCHEMA)

    def misdated_records(self) -> DataFrame:
        """Read ``misdated_records``, a feed like ``log_records`` with some timestamps far in the future."""
        return self._read("misdated_records", RECORD_SCHEMA)

    def record_stream(self) -> DataFrame:
        """Stream ``log_records`` in a single micro-batch, without copying the files."""
        # The braces turn the path into a glob, since a plain path would have to be a directory. A glob
        # with no matches does not raise, so go through the batch reader first to fail on a missing table.
        return self.spark.readStream.schema(self.records().schema).parquet(
            self.path("{log_records}")
        )

    def lines(self) -> DataFrame:
        """Read ``log_lines``, the files of a monitored folder with one row per line."""
        return self._read("log_lines", LINE_SCHEMA)

    def alerts(self) -> DataFrame:
        """Read ``alert_history``, or return an empty DataFrame if the table does not exist."""
        return read_alerts(self.spark, self.path("alert_history"))

    def profiles(self) -> DataFrame:
        """Read ``service_profiles``, each service's nominal latency and expected status codes."""
        return self._read("service_profiles", PROFILE_SCHEMA)
