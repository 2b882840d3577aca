"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a table breaks concurrent readers. Data is therefore
only written to new folders, called parts, and a small versioned manifest lists the parts of each
table. Publishing the next manifest commits the changes. A job that stops before then leaves only
unreferenced parts, and every earlier version stays readable. Assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.session import run_concurrently
from gridledger.sources.files import Location


def read_parts(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    """Read Parquet paths into one DataFrame, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


class Snapshot:
    """One version of the tables under `root` (the latest by default), plus any uncommitted changes.

    `marks` holds named progress markers, such as a stream's last applied batch id. They are committed
    atomically with the tables, so a restarted job can tell what has already been processed.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, int] = manifest.get("marks", {})

    def tables(self) -> list[str]:
        return list(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def parts(self, table: str) -> list[str]:
        """Return a table's Parquet paths, resolving relative manifest entries against `root`."""
        manifest_parts = self._tables[table]["parts"] if self.has(table) else []
        return [
            part if ":/" in part else f"{self.root}/{part}" for part in manifest_parts
        ]

    def read(self, table: str, first_part: int = 0) -> DataFrame:
        """Read a table, optionally only the parts from index `first_part` onward."""
        if not self.has(table):
            raise LookupError(f"{self.root} has no table named {table}")
        return self._read_parts(table, self.parts(table)[first_part:])

    def declare(self, table: str, schema: str, *paths: str) -> None:
        """Register a table over existing Parquet paths, read in place. With no paths, the table is empty."""
        self._tables[table] = {
            "schema": StructType.fromDDL(schema).jsonValue(),
            "parts": [Location(self.spark, path).qualified() for path in paths],
        }

    def append(self, **tables: DataFrame) -> None:
        """Append rows to the named tables."""
        for table, part in self._write_parts(tables).items():
            entry = self._tables.setdefault(
                table, {"schema": tables[table].schema.jsonValue(), "parts": []}
            )
            entry["parts"].append(part)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the named tables. The new contents may be derived from the current ones."""
        for table, part in self._write_parts(tables).items():
            self._tables[table] = {
                "schema": tables[table].schema.jsonValue(),
                "parts": [part],
            }

    def rewrite(
        self,
        table: str,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given `parts` as one part, applying `transform` to their rows. Other parts are not read."""
        entry = self._tables[table]
        rows = transform(self._read_parts(table, list(parts)))
        entry["parts"] = [
            part
            for part, path in zip(entry["parts"], self.parts(table))
            if path not in parts
        ]
        self.append(**{table: rows})

    def clear(self) -> None:
        """Drop all tables and progress markers from the next version."""
        self._tables, self.marks = {}, {}

    def commit(self) -> None:
        """Commit all changes atomically. Raises FileExistsError if another writer committed first."""
        manifest = json.dumps({"tables": self._tables, "marks": self.marks})
        self._manifest(self.version + 1).publish_text(manifest)
        self.version += 1

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _read_parts(self, table: str, parts: list[str]) -> DataFrame:
        return read_parts(self.spark, self._schema(table), parts)

    def _write_parts(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        part_name = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        writes = [
            partial(self._write_part, table, rows, part_name)
            for table, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def _write_part(self, table: str, rows: DataFrame, part_name: str) -> str:
        rows.write.parquet(f"{self.root}/{table}/{part_name}")
        return f"{table}/{part_name}"

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest(mid).exists() else (low, mid)
        return low
