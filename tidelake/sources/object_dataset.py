"""A published dataset on storage without directory renames, such as an object store.

Only single-file writes are atomic on such storage, so a load's files are moved individually and the
catalog, not the directory, determines which loads are visible. A load is recorded in the state
before its first file is moved and after its last, so any later run can resume an interrupted one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidelake.sources.catalog import Catalog
from tidelake.sources.lake import LOAD_NO, STAGING, Lake
from tidelake.sources.storage import HadoopPath
from tidelake.sources.store import ROWS_TABLE, VersionedStore, Table
from tidelake.workspace import run_concurrently, unique_name

# State table tracking loads that are fully staged but not yet moved to their final location.
_STAGED = "staged"


class ObjectDataset:
    """A dataset in `lake` with its own state directory. Both locations can be any URI."""

    def __init__(
        self, lake: Lake, dataset_path: str, state_dir: str, catalog: Catalog
    ) -> None:
        self._spark = lake.spark
        self._state_dir = state_dir
        self._catalog = catalog
        self._dataset_path = dataset_path
        self.location = lake.location(dataset_path)
        self.table_name = catalog.name_of(dataset_path)

    def append(
        self,
        df: DataFrame,
        load_no: int,
        before_step: Callable[[int], None] = lambda _: None,
    ) -> None:
        """Append `df` as a load and publish it. Resubmitting a `load_no` adds no rows.

        A load may be empty or add columns, but type changes are rejected. `before_step` is called
        with each step's zero-based index: one step per file move, then a final commit step.
        """
        state = self._state()
        partition = f"{LOAD_NO}={load_no}"
        if not any(partition in table.parts for table in state.tables.values()):
            staging_dir = self.location / STAGING / unique_name()
            df.write.parquet(str(staging_dir))
            state.commit(
                append={
                    _STAGED: Table(
                        df.schema.toNullable(), {partition: str(staging_dir)}
                    )
                }
            )
        self.recover(before_step)

    def recover(self, before_step: Callable[[int], None] = lambda _: None) -> None:
        """Complete and publish the loads recorded in the state, without rereading the source."""
        state = self._state()
        if _STAGED not in state.tables:
            return
        for partition, staging_dir in state.tables[_STAGED].parts.items():
            self._place(
                HadoopPath(self._spark, staging_dir),
                self.location / partition,
                before_step,
            )
            staged = state.tables[_STAGED]
            pending = staged.only(name for name in staged.parts if name != partition)
            state.commit(
                {_STAGED: pending}, append={ROWS_TABLE: staged.only([partition])}
            )
        committed = state.tables[ROWS_TABLE]
        self._catalog.publish_loads(
            self._dataset_path, self.location, committed.schema, committed.parts
        )

    def _place(
        self,
        staging_dir: HadoopPath,
        load_dir: HadoopPath,
        before_step: Callable[[int], None],
    ) -> None:
        def move_file(indexed_file: tuple[int, HadoopPath]) -> None:
            step, file = indexed_file
            before_step(step)
            # Object stores move by copy and delete, so a crash can leave the file in both places.
            if not (load_dir / file.name).exists():
                file.move_to(load_dir / file.name)

        files = staging_dir.glob("part-*")
        run_concurrently(self._spark, move_file, enumerate(files))
        before_step(len(files))

    def _state(self) -> VersionedStore:
        return VersionedStore(self._spark, self._state_dir, renames_folders=False)
