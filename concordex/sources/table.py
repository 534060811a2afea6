"""A Parquet table with atomic commits.

Spark's native append can leave partial output, and its overwrite deletes the old rows first. Each change is therefore
written to a new ``segment=<n>`` directory and committed by publishing a small manifest of the live segments. A failed
job leaves the table unchanged, a DataFrame read before a commit keeps its snapshot, and write cost scales with the
change rather than the table size. A read is a Parquet scan, plus an anti-join where rows were replaced.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from concordex.sources import files

# As fast as Spark's default codec, and halves the size of a table of hashes.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass
class Manifest:
    """Metadata for one table snapshot.

    ``withdrawals`` maps comma-separated key columns to the segments whose keys act as tombstones for older segments.
    ``progress`` holds the writer's progress metadata, committed atomically with the rows.
    ``generation`` counts how many times the table was overwritten or dropped.
    """

    version: int = 0
    segments: list[int] = field(default_factory=list)
    withdrawals: dict[str, list[int]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    generation: int = 0


class Table:
    """A single-writer table at ``path``. Writes may omit the schema's ``optional`` columns."""

    folder_columns = "segment INT"
    unsorted_subfolder = ""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, optional: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._ddl = schema
        self._optional = optional

    def exists(self) -> bool:
        """Return whether any write, even an empty one, was committed since the table was last dropped."""
        return bool(self._manifest().segments)

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata that the writer stored with its commits."""
        return self._manifest().progress

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._manifest().version

    def generation(self) -> int:
        """Return the table generation, which increases with every overwrite or drop."""
        return self._manifest().generation

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot, empty before the first commit. ``predicate`` may use the partition columns."""
        manifest = self._manifest()
        return self._live_rows(manifest, manifest.segments, predicate)

    def append(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Append rows and return them as written."""
        return self._commit(self._manifest(), self._write(df), progress)

    def overwrite(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Replace all rows and return the new ones as written. The old rows stay readable during the write."""
        previous = self._manifest()
        manifest = Manifest(
            previous.version,
            progress=previous.progress,
            generation=previous.generation + 1,
        )
        return self._commit(manifest, self._write(df), progress)

    def replace(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        withdrawn: DataFrame | None = None,
        **progress: Any,
    ) -> DataFrame:
        """Delete existing rows by key and insert ``df`` in a single commit; return ``df`` as written.

        The keys to delete come from ``withdrawn`` if given, and otherwise from ``df`` itself (an upsert).
        """
        manifest = self._manifest()
        key_segments = (
            self._write_keys(withdrawn, key_columns)
            if manifest.segments and withdrawn is not None
            else []
        )
        segment = self._write(df)
        tombstone_segments = (
            [segment] if manifest.segments and withdrawn is None else key_segments
        )
        if tombstone_segments:
            manifest.withdrawals.setdefault(",".join(key_columns), []).extend(
                tombstone_segments
            )
        return self._commit(manifest, segment, progress)

    def drop(self) -> None:
        """Reset the table to empty. The old files stay on disk and are listed by :meth:`unused_folders`."""
        previous = self._manifest()
        self._publish(Manifest(previous.version, generation=previous.generation + 1))

    def compact(self, max_segments: int = 1) -> None:
        """Merge the newest segments into one if there are more than ``max_segments``, which makes reads cheaper.

        Older segments are left untouched as long as each is larger than all later ones combined. This keeps write
        amplification logarithmic, however long a stream runs.
        """
        manifest = self._manifest()
        if len(manifest.segments) <= max_segments:
            return
        sizes = [
            files.get_folder_size(self.spark, self._folder(segment))
            for segment in manifest.segments
        ]
        n_retained = next(
            i
            for i, size in enumerate(sizes)
            if i + 1 == max_segments or size <= sum(sizes[i + 1 :])
        )
        df = self._live_rows(manifest, manifest.segments[n_retained:])
        retained = manifest.segments[:n_retained]
        for key, segments in list(manifest.withdrawals.items()):
            del manifest.withdrawals[key]
            if retained:
                # Write tombstones for the retained segments to a segment numbered between them and the merged one.
                key_segments = self._write_keys(
                    self._scan([s for s in segments if s > retained[-1]]),
                    key.split(","),
                )
                manifest.withdrawals[key] = [
                    s for s in segments if s <= retained[-1]
                ] + key_segments
        manifest.segments = retained
        self._commit(manifest, self._write(df), {})

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted segment directories. They are safe to delete while no job uses the table."""
        manifest = self._manifest()
        live_segments = set(manifest.segments).union(*manifest.withdrawals.values())
        return [
            self._folder(segment)
            for segment in self._segments_on_disk()
            if segment not in live_segments
        ]

    def _live_rows(
        self,
        manifest: Manifest,
        segments: Sequence[int],
        predicate: Column | None = None,
    ) -> DataFrame:
        df = (
            self._scan(segments)
            if predicate is None
            else self._scan(segments).filter(predicate)
        )
        for key, tombstone_segments in manifest.withdrawals.items():
            join_conditions = [
                col(f"old.{name}") == col(f"new.{name}") for name in key.split(",")
            ]
            join_conditions.append(col("old.segment") < col("new.segment"))
            tombstones = self._scan([s for s in tombstone_segments if s > segments[0]])
            df = df.alias("old").join(
                tombstones.alias("new"), join_conditions, "left_anti"
            )
        return df.select(*self.schema.names)

    def _save(self, df: DataFrame, segment_dir: str) -> None:
        """Write rows to a segment directory."""
        df.write.options(**COMPRESSION_OPTIONS).parquet(segment_dir)

    def _write_keys(self, df: DataFrame, key_columns: Sequence[str]) -> list[int]:
        """Write the distinct keys of ``df`` to a new segment. Return ``[segment]``, or ``[]`` if it is empty."""
        segment = self._unused_segment()
        metrics = Observation()
        keys = df.select(
            *[col(name).cast(self.schema[name].dataType) for name in key_columns]
        ).distinct()
        keys.observe(metrics, count("*").alias("n_keys")).write.parquet(
            self._folder(segment) + self.unsorted_subfolder
        )
        return [segment] if metrics.get["n_keys"] else []

    def _write(self, df: DataFrame) -> int:
        omitted_columns = set(self._optional) - set(df.columns)
        typed_df = df.select(
            *[
                col(f.name).cast(f.dataType)
                for f in self.schema
                if f.name not in omitted_columns
            ]
        )
        segment = self._unused_segment()
        self._save(typed_df, self._folder(segment))
        return segment

    def _commit(
        self, manifest: Manifest, segment: int, progress: dict[str, Any]
    ) -> DataFrame:
        manifest.segments.append(segment)
        manifest.progress.update(progress)
        self._publish(manifest)
        return self._scan([segment]).select(*self.schema.names)

    def _publish(self, manifest: Manifest) -> None:
        """Publish the next manifest version. Fail if another writer has committed since ``manifest`` was read."""
        manifest.version += 1
        path = f"{self.path}/_manifests/{manifest.version:010d}.json"
        files.write_text_atomic(self.spark, path, json.dumps(asdict(manifest)))

    def _manifest(self) -> Manifest:
        latest = files.get_last_entry(self.spark, f"{self.path}/_manifests")
        return (
            Manifest(**json.loads(files.read_text(self.spark, latest.path)))
            if latest
            else Manifest()
        )

    def _scan(self, segments: Sequence[int]) -> DataFrame:
        schema = f"{self._ddl}, {self.folder_columns}"
        if not segments:
            # The optimiser treats limit(0) as an empty relation and eliminates any join against it.
            columns = [
                lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(schema)
            ]
            return self.spark.range(1).select(*columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, segments))
        )

    def _folder(self, segment: int) -> str:
        return f"{self.path}/segment={segment}"

    def _segments_on_disk(self) -> list[int]:
        name_parts = [
            entry.name.partition("=")
            for entry in files.list_entries(self.spark, self.path)
        ]
        return sorted(
            int(number) for column, _, number in name_parts if column == "segment"
        )

    def _unused_segment(self) -> int:
        return max(self._segments_on_disk(), default=0) + 1
