"""Commit markers that make each streaming micro-batch visible in a table atomically."""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spikewatch.sources.files import FileSystemClient

_PREFIX = "intake_"
_OPEN, _COMMITTED = "open", "committed"

# A reader that lists the markers while one is being renamed must still find a recent commit.
_RETAINED_MARKERS = 2


class WriteAttempt(NamedTuple):
    """An attempt to write a micro-batch. Its file names share the prefix ``stem``, which sorts by batch ID."""

    query_id: str
    batch_id: int
    number: int

    @property
    def stem(self) -> str:
        return f"{_PREFIX}{self.query_id}_{self.batch_id:012d}_{self.number:06d}"


class CommitLog:
    """A table's commit markers, stored in its hidden ``_intakes`` folder.

    An attempt creates a marker before writing and commits by renaming it. A query's batches commit in order,
    so its latest commit implies all earlier ones, except for attempts that are still marked as open.
    Files from non-streaming writes need no marker.
    """

    def __init__(self, fs_client: FileSystemClient, table: str):
        self._files = fs_client
        self._folder = f"{table}/_intakes"

    def in_use(self) -> bool:
        return self._files.exists(self._folder)

    def state(self) -> tuple[dict[str, int], list[WriteAttempt]]:
        """Return the last committed batch ID of each query, and the uncommitted attempts."""
        committed, uncommitted = self._attempts()
        return {
            attempt.query_id: attempt.batch_id for attempt in committed
        }, uncommitted

    def open(self, attempt: WriteAttempt) -> None:
        """Mark ``attempt`` as open, reusing a superseded commit marker if possible to limit the marker count."""
        prior_commits = [
            commit
            for commit in self._attempts()[0]
            if commit.query_id == attempt.query_id
        ]
        if len(prior_commits) > _RETAINED_MARKERS:
            self._files.rename(
                self._marker(prior_commits[0], _COMMITTED), self._marker(attempt, _OPEN)
            )
        else:
            self._files.touch(self._marker(attempt, _OPEN))

    def commit(self, attempt: WriteAttempt) -> None:
        self._files.rename(
            self._marker(attempt, _OPEN), self._marker(attempt, _COMMITTED)
        )

    def committed(self, scan: Callable[[], DataFrame]) -> DataFrame:
        """Filter ``scan()`` to the rows committed before it listed its files. Other files are not opened."""
        latest, uncommitted = self.state()
        df, name = scan(), col("_metadata.file_name")
        if not self.in_use():
            return df
        committed_ranges = [
            name.between(
                WriteAttempt(query, 0, 0).stem,
                WriteAttempt(query, latest[query] + 1, 0).stem,
            )
            for query in latest
        ]
        exclusions = [~name.startswith(attempt.stem) for attempt in uncommitted]
        return df.filter(
            reduce(
                and_,
                exclusions,
                reduce(or_, committed_ranges, ~name.startswith(_PREFIX)),
            )
        )

    def _attempts(self) -> tuple[list[WriteAttempt], list[WriteAttempt]]:
        """Return the committed and open attempts as two sorted lists."""
        attempts = {_COMMITTED: [], _OPEN: []}
        for name in sorted(self._files.names(self._folder)):
            stem, _, status = name.removeprefix(_PREFIX).partition(".")
            query_id, batch_id, attempt_number = stem.split("_")
            attempts[status].append(
                WriteAttempt(query_id, int(batch_id), int(attempt_number))
            )
        return attempts[_COMMITTED], attempts[_OPEN]

    def _marker(self, attempt: WriteAttempt, status: str) -> str:
        return f"{self._folder}/{attempt.stem}.{status}"
