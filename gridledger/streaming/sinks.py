"""Exactly-once streaming sinks that write to snapshots."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.operators.joins import attach
from gridledger.operators.sequences import build_range_filter
from gridledger.session import enable_rocksdb_state_store
from gridledger.sources.files import Location
from gridledger.sources.scratch import scratch_scope
from gridledger.sources.snapshots import Snapshot

S = TypeVar("S", bound=Snapshot)

_PARTS_BEFORE_COMPACTION = 32


def commit_batches(
    stream: DataFrame,
    folder: str,
    name: str,
    apply_batch: Callable[[S, DataFrame], object],
    open_snapshot: Callable[[SparkSession, str], S] = Snapshot,
) -> DataStreamWriter:
    """For each micro-batch, call `apply_batch` with the snapshot under `folder` and the updated rows, then commit.

    The batch id is committed with the data, so a batch that Spark replays after a restart is not applied twice.
    """
    spark = stream.sparkSession
    enable_rocksdb_state_store(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = open_snapshot(spark, folder)
        last_batch_id = snapshot.marks.get(name, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, but {folder} already has batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Stateful operators still have to run, or their state would miss this batch.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            apply_batch(snapshot, batch)
        snapshot.marks[name] = batch_id
        snapshot.commit()

    checkpoint = f"{folder}/_checkpoints/{name}"
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, and reads return the latest version of each key. Files are sorted
    by key, so selective lookups benefit from data skipping. The most recent parts are periodically
    compacted. A row that fails the SQL predicate `exists` acts as a tombstone for its key.
    """

    name: str
    keys: Sequence[str]
    exists: str = "true"

    def writer(self, updates: DataFrame, folder: str) -> DataStreamWriter:
        """Return a writer that keeps the table in sync with a streaming aggregation."""
        return commit_batches(updates, folder, self.name, self.upsert)

    def rollup_writer(
        self,
        details: DataFrame,
        detail_keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> DataStreamWriter:
        """Return a writer that rolls up detail rows with `aggregate`. `detail_keys` identify a row within a key.

        This provides the second aggregation stage that a stream without a watermark cannot have. Detail
        rows are stored in a separate table, and each batch re-aggregates only the affected keys.
        """
        detail_table = LiveTable(f"{self.name}_details", [*self.keys, *detail_keys])

        def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
            affected_keys = (
                detail_table.upsert(snapshot, batch).select(*self.keys).distinct()
            )
            self.upsert(
                snapshot, aggregate(detail_table.read(snapshot, among=affected_keys))
            )

        return commit_batches(details, folder, self.name, apply_batch)

    def upsert(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Upsert `rows` by key and return a scan of the written rows."""
        if len(snapshot.parts(self.name)) >= _PARTS_BEFORE_COMPACTION:
            self._merge_newest_parts(snapshot)
        versioned = rows.withColumn("_version", F.lit(snapshot.version + 1))
        snapshot.append(**{self.name: versioned.sortWithinPartitions(*self.keys)})
        return snapshot.read(self.name, first_part=-1).drop("_version")

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `among` on all of its columns."""
        return self._generation(snapshot, 1, among).drop("_version")

    def replaced_by(self, snapshot: Snapshot, upserted: DataFrame) -> DataFrame:
        """Return the rows superseded by the `upsert` call that returned `upserted`."""
        return self._generation(snapshot, 2, upserted.select(*self.keys)).drop(
            "_version"
        )

    def settle(self, spark: SparkSession, folder: str) -> DataFrame:
        """Compact the table to its current rows and return them. Call this only while the job is stopped."""
        snapshot = Snapshot(spark, folder)
        snapshot.replace(
            **{self.name: self._generation(snapshot, 1, None).orderBy(*self.keys)}
        )
        snapshot.commit()
        return snapshot.read(self.name).drop("_version")

    def _merge_newest_parts(self, snapshot: Snapshot) -> None:
        """Compact the most recent parts, always including the last two.

        Compaction starts at the first part no larger than all later ones combined, so large old parts are rarely rewritten.
        """
        parts = snapshot.parts(self.name)
        sizes = [Location(snapshot.spark, part).size() for part in parts]
        start = next(
            (
                index
                for index in range(len(parts) - 2)
                if sizes[index] <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        snapshot.rewrite(
            self.name,
            parts[start:],
            lambda rows: self._of_age(rows, 1).orderBy(*self.keys),
        )

    def _generation(
        self, snapshot: Snapshot, version_rank: int, among: DataFrame | None
    ) -> DataFrame:
        rows = snapshot.read(self.name)
        if among is not None:
            rows = attach(
                rows.filter(build_range_filter(among, self.keys[0])),
                among,
                among.columns,
                "left_semi",
            )
        return self._of_age(rows, version_rank).filter(self.exists)

    def _of_age(self, rows: DataFrame, version_rank: int) -> DataFrame:
        rank_expr = F.expr(
            f"dense_rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        )
        return (
            rows.withColumn("_age", rank_expr)
            .filter(f"_age = {version_rank}")
            .drop("_age")
        )
