"""Pipeline state shared across runs: markers, runs, statistics and the manifest."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.model import (
    DATA_SOURCE,
    MANIFEST,
    RUNS,
    SOURCE_TYPE,
    STATE_SCHEMAS,
    Stage,
    Status,
)
from tidelake.operators.frames import union_by_name, conform_to_schema
from tidelake.sources.store import (
    CommitConflictError,
    TableContent,
    VersionedStore,
    Table,
)
from tidelake.workspace import get_parallelism, unique_name

DEFAULT_LEASE = timedelta(hours=6)
_RENEWALS_PER_LEASE = 3

# Manifest parts with this prefix contain no pending entries.
_CLOSED_PREFIX = "closed-"
_ID_BUCKETS_PER_TASK = 8

# Larger ids are sentinels rather than sequence values, and incrementing them would overflow.
_MAX_SEQUENCE_ID = 2**62


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease on the state."""


class State(VersionedStore):
    """Versioned store for the four state tables. A table that was never written reads as empty."""

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, table_paths: Mapping[str, str]
    ) -> State:
        """Initialize a state from existing Parquet tables, keyed by name, without modifying them."""
        state = cls(spark, root)
        if state.tables:
            raise FileExistsError(f"{root} already holds a state")
        state.commit(
            {
                name: state.link(path, STATE_SCHEMAS[name])
                for name, path in table_paths.items()
            }
        )
        return state

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, STATE_SCHEMAS.get(name))

    def open_entries(self) -> DataFrame:
        """Return the manifest entries that jobs may still update, a superset of the pending ones."""
        return self.scan(self._manifest_parts(closed=False))

    def manifest_with(self, entries: DataFrame) -> TableContent:
        """Build the manifest content to commit, replacing `open_entries` with `entries`.

        Entries that are no longer pending go to a closed part that later runs don't rewrite, so a
        run's cost scales with its own files rather than with the full history.
        """
        is_pending = F.col("status") == Status.PENDING
        part = F.when(is_pending, "open").otherwise(f"{_CLOSED_PREFIX}{unique_name()}")
        entries_with_part = entries.withColumn("part", part)
        closed_parts = self._manifest_parts(closed=True)
        return lambda: closed_parts.plus(
            self.stage_parts(MANIFEST, entries_with_part, "part")
        )

    def _manifest_parts(self, closed: bool) -> Table:
        manifest = self.tables.get(MANIFEST, Table(STATE_SCHEMAS[MANIFEST], {}))
        return manifest.only(
            part for part in manifest.parts if part.startswith(_CLOSED_PREFIX) == closed
        )

    @contextmanager
    def lease(self, job: str, duration: timedelta = DEFAULT_LEASE) -> Iterator[State]:
        """Acquire an exclusive lease on the state for `job`, or raise `RunInProgress`.

        A heartbeat renews the lease while the job runs, so a killed run's lease expires after
        `duration`. If a run is still alive when its lease is taken over, its next commit fails
        with a conflict and leaves the state unchanged.
        """
        current_lease = self.notes.get("lease")
        if current_lease and current_lease["expires_at"] > time.time():
            raise RunInProgress(
                f"{current_lease['job']} is still working on {self.root}"
            )
        try:
            self._hold({"job": job, "seconds": duration.total_seconds()})
        except CommitConflictError as conflict:
            raise RunInProgress(
                f"another run has just started on {self.root}"
            ) from conflict
        stop_event = threading.Event()
        heartbeat = threading.Thread(
            target=self._keep_renewing, args=(duration, stop_event), daemon=True
        )
        heartbeat.start()
        try:
            self.tidy()
            yield self
        finally:
            stop_event.set()
            heartbeat.join()
            with suppress(CommitConflictError):
                self.release()

    def _keep_renewing(self, duration: timedelta, stop_event: threading.Event) -> None:
        with suppress(CommitConflictError):
            while duration and not stop_event.wait(
                duration.total_seconds() / _RENEWALS_PER_LEASE
            ):
                self.renew()

    def renew(self) -> None:
        """Renew this run's lease, or raise `CommitConflictError` if it was taken over."""
        self._hold(self.notes["lease"])

    def _hold(self, lease: dict) -> None:
        self.commit(
            notes={"lease": lease | {"expires_at": time.time() + lease["seconds"]}}
        )

    def release(self) -> None:
        """Release the current lease, regardless of which run holds it."""
        self.commit(notes={"lease": None})

    @property
    def open_run(self) -> int | None:
        """The id of the export run that recorded its files but has not advanced the markers, if any."""
        return self.notes.get("open_run")

    def next_run_id(self) -> int:
        """Return a run id above all existing ones. A job that uses it must save it as note `last_run`."""
        if "last_run" in self.notes:
            return self.notes["last_run"] + 1
        run_id_dfs = [
            self[name].select(F.col("id" if name == RUNS else "process_id").alias("id"))
            for name in STATE_SCHEMAS
            if name in self.tables
        ]
        max_id = _get_max_id(union_by_name(run_id_dfs)).first()[0] if run_id_dfs else 0
        return max_id + 1

    def runs_with(self, run_id: int, status: str, start_time: Column) -> DataFrame:
        """Return the runs table with the given run upserted."""
        run = conform_to_schema(
            self.spark.range(1, numPartitions=1),
            STATE_SCHEMAS[RUNS],
            id=run_id,
            source_type=SOURCE_TYPE,
            data_source=DATA_SOURCE,
            status=status,
            start_time=start_time,
            created_by=Stage.PLAN,
            updated_by=Stage.PLAN,
        )
        return self[RUNS].filter(F.col("id") != run_id).union(run)

    def new_ids(self, table: str, key_columns: Sequence[str]) -> Column:
        """Generate ids above the maximum in `table` for new rows that are unique on `key_columns`.

        Rows are numbered per hash bucket to avoid a single-partition window. Interleaving the
        buckets leaves small gaps in the sequence.
        """
        num_buckets = get_parallelism(self.spark) * _ID_BUCKETS_PER_TASK
        bucket = F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
        row_index = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(*key_columns))
            .cast("long")
            - 1
        )
        max_id = _get_max_id(self[table]).scalar() if table in self.tables else 0
        return max_id + row_index * num_buckets + bucket + 1


def _get_max_id(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id").between(0, _MAX_SEQUENCE_ID)).agg(
        F.zeroifnull(F.max("id"))
    )
