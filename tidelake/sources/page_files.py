"""Write large numbers of pages directly from each task to a mounted file system.

For small pages, the Spark writer's per-file overhead dominates there: without its native library,
Hadoop spawns a process for every file and directory, and the job commit moves them sequentially.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidelake.model import TEXT, TIME, build_schema
from tidelake.sources.csv_files import Dialect

_FILE_SCHEMA = build_schema(job_id=TEXT, opened=TIME, closed=TIME)


def write_page_files(
    df: DataFrame, root: str, basename: str, dialect: Dialect
) -> DataFrame:
    """Lazily write page files, returning one row per file with its `job_id` and timestamps.

    `df` must contain `folder`, `job` and the CSV fields, and be sorted within partitions. The
    directory layout and file contents match a write partitioned by `folder` and `job`. Each file is
    renamed to its final name only once complete, and a retried task overwrites its own files.
    """
    file_schema = to_arrow_schema(_FILE_SCHEMA)

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def iter_page_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, str], bytes]]:
        for folders, jobs, lines in (batch.columns for batch in batches if len(batch)):
            key_changed = pc.or_(
                *[pc.not_equal(keys[1:], keys[:-1]) for keys in (folders, jobs)]
            )
            page_starts = [
                index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()
            ]
            records = lines.to_numpy(zero_copy_only=False)
            for start, end in pairwise([0, *page_starts, len(records)]):
                yield (folders[start].as_py(), jobs[start].as_py()), b"".join(
                    records[start:end]
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        written_files = []
        file_name = f"{basename}-{task_context.partitionId():05}.csv"
        for (folder, job), chunks in groupby(
            iter_page_chunks(batches), key=itemgetter(0)
        ):
            opened_at = datetime.now(UTC)
            page_dir = f"{root}/folder={quote(folder, safe='')}/job={job}"
            temp_path = f"{page_dir}/.attempt-{task_context.taskAttemptId()}"
            os.makedirs(page_dir, exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            os.replace(temp_path, f"{page_dir}/{file_name}")
            written_files.append(
                {
                    "job_id": f"job={job}",
                    "opened": opened_at,
                    "closed": datetime.now(UTC),
                }
            )
        yield pa.RecordBatch.from_pylist(written_files, file_schema)

    record = F.to_csv(
        F.struct(*df.drop("folder", "job").columns), dialect.write_options
    )
    line = F.concat(record, F.lit(dialect.write_options["lineSep"])).cast("binary")
    return df.select("folder", "job", line.alias("line")).mapInArrow(
        write_partition, _FILE_SCHEMA
    )
