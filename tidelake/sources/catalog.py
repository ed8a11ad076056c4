"""Keep external catalog tables in sync with their Parquet datasets."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidelake.functions.rows import quoted
from tidelake.model import LONG, SOURCE_TYPE
from tidelake.reporting import log
from tidelake.sources.lake import LOAD_NO, Lake
from tidelake.sources.storage import HadoopPath

# Table property that marks tables created by this module and records their dataset location.
_LOCATION_PROPERTY = "tidelake.location"


class SchemaConflict(ValueError):
    """Raised when a dataset's files have conflicting types for a column."""


def table_name_for(dataset_path: str) -> str:
    """Return `DB__TABLE`, or the sanitized path plus a hash if that is invalid or ambiguous."""
    name_pattern = r"[a-z0-9]+(?:_[a-z0-9]+)*"
    if match := re.fullmatch(
        rf"{SOURCE_TYPE}/({name_pattern})/({name_pattern})/\2", dataset_path
    ):
        return f"{match[1]}__{match[2]}"
    sanitized = "_".join(re.findall(r"[a-z0-9]+", dataset_path.lower()))[:80]
    return f"{sanitized}_{hashlib.sha256(dataset_path.encode()).hexdigest()[:12]}"


class Catalog:
    """A Spark catalog database with one external table per dataset."""

    def __init__(self, spark: SparkSession, database: str, home: str) -> None:
        """Create the database if needed. `home` is its location, which stays empty."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(home)}"
        )

    def name_of(self, dataset_path: str) -> str:
        return f"{self.database}.{table_name_for(dataset_path)}"

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(
            f"{self.database}.{row.tableName}" for row in tables if not row.isTemporary
        )

    def publish(self, dataset_path: str, location: HadoopPath) -> str:
        """Sync a dataset's catalog table with its files and return the action taken.

        The action is `created`, `updated` (the schema or location changed), `refreshed` or
        `dropped` (no data). Conflicting types raise `SchemaConflict` and leave the table unchanged.
        """
        table_name = self.name_of(dataset_path)
        schema = self._merged_schema(location) if location.exists() else None
        published_location = self._published_location(table_name)
        if schema is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            return "dropped"
        if published_location == str(location):
            action = self._update(table_name, schema, location)
        else:
            self._register(table_name, schema, location)
            action = "created" if published_location is None else "updated"
        if _partition_columns(location):
            self.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table_name)
        return action

    def publish_new_loads(self, dataset_path: str, location: HadoopPath) -> str:
        """Like `publish`, but read only the load partitions that aren't registered yet.

        Loads are immutable. If one was removed, or new loads add columns or change their types,
        fall back to reading all files.
        """
        table_name = self.name_of(dataset_path)
        if self._published_location(table_name) != str(location):
            return self.publish(dataset_path, location)
        catalog_schema = self.spark.table(table_name).schema
        registered = (
            self._partitions(table_name) if LOAD_NO in catalog_schema.names else set()
        )
        loads = {directory.name for directory in location.glob(f"{LOAD_NO}=*")}
        new_loads = (
            sorted(loads - registered) if registered and registered < loads else []
        )
        schema = (
            self._merged_schema(*[location / load for load in new_loads])
            if new_loads
            else None
        )
        if schema is None or _diff_schema(catalog_schema, schema):
            return self.publish(dataset_path, location)
        self._add_loads(table_name, new_loads)
        return "refreshed"

    def publish_loads(
        self,
        dataset_path: str,
        location: HadoopPath,
        schema: StructType,
        loads: Iterable[str],
    ) -> None:
        """Register only the given load partitions, since others may be incomplete."""
        table_name = self.name_of(dataset_path)
        schema = StructType([*schema]).add(LOAD_NO, LONG)
        if self._published_location(table_name) == str(location):
            self._update(table_name, schema, location)
        else:
            self._register(table_name, schema, location)
        self._add_loads(table_name, sorted({*loads} - self._partitions(table_name)))

    def _add_loads(self, table_name: str, loads: Iterable[str]) -> None:
        if partitions := " ".join(f"PARTITION ({load})" for load in loads):
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(table_name)

    def _merged_schema(self, *directories: HadoopPath) -> StructType | None:
        """Merge the schemas of all files in `directories`, reading footers on the executors."""
        try:
            return self.spark.read.parquet(
                *map(str, directories), mergeSchema=True
            ).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        except Py4JJavaError as error:
            if "CANNOT_MERGE" in error.java_exception.toString():
                raise SchemaConflict(
                    f"files in {directories[0]} have conflicting types"
                ) from error
            raise

    def _published_location(self, table_name: str) -> str | None:
        if not self.spark.catalog.tableExists(table_name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
        if _LOCATION_PROPERTY not in properties:
            # It could be a managed table, in which case dropping it would delete its files.
            raise ValueError(f"{table_name} exists and is not a published dataset")
        return properties[_LOCATION_PROPERTY]

    def _partitions(self, table_name: str) -> set[str]:
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }

    def _register(
        self, table_name: str, schema: StructType, location: HadoopPath
    ) -> None:
        """Create or replace the table. It is external, so its data files are unaffected."""
        partition_columns = ", ".join(map(quoted, _partition_columns(location)))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        location_sql = _sql_string_literal(str(location))
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {partition_clause}"
            f" LOCATION {location_sql} TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {location_sql})"
        )

    def _update(self, table_name: str, schema: StructType, location: HadoopPath) -> str:
        catalog_schema = self.spark.table(table_name).schema
        added = _diff_schema(catalog_schema, schema)
        removed = _diff_schema(schema, catalog_schema)
        if not added and not removed:
            return "refreshed"
        if removed or not self._add_columns(table_name, added):
            self._register(table_name, schema, location)
        return "updated"

    def _add_columns(self, table_name: str, columns: StructType) -> bool:
        """Try to add columns in place. A Hive metastore rejects this for unsupported types."""
        try:
            self.spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({columns.toDDL()})")
        except AnalysisException as error:
            log.info(
                "%s can't be altered and is registered anew: %s", table_name, error
            )
            return False
        return True


def get_catalog(lake: Lake, database: str) -> Catalog:
    return Catalog(lake.spark, database, home=str(lake.root / "_catalog" / database))


def _diff_schema(schema: StructType, other: StructType) -> StructType:
    """Return the fields of `other` that are missing from `schema` or have a different type."""
    types = {field.name: field.dataType for field in schema}
    return StructType(
        [field for field in other if types.get(field.name) != field.dataType]
    )


def _partition_columns(directory: HadoopPath) -> list[str]:
    """Infer a dataset's partition columns from its Hive-style `name=value` directories."""
    names = []
    while partition_dirs := directory.glob("*=*"):
        directory = partition_dirs[0]
        names.append(unquote(directory.name.partition("=")[0]))
    return names


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
