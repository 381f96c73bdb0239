"""Publish a run's outputs atomically.

Each run writes to a new numbered subdirectory of its output directory and commits it by writing a
completion marker last. Readers see only committed versions, so a failed run leaves the previous
state intact and is safe to retry::

    <output>/v00000001/<table>/part-...
    <output>/v00000001/_TABLES.json      manifest of the versions that make up each table
    <output>/v00000001/_COMPLETE

An incrementally loaded table can be hash-partitioned, so that each batch reads and rewrites only
the partitions it affects. An output directory supports only one writer at a time.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from coverledger import storage
from coverledger.errors import InputError
from coverledger.operators.dedup import dedup_keep_latest
from coverledger.operators.joins import join_on
from coverledger.operators.sizing import rebalance_for_write
from coverledger.sinks.reports import scan_report, sink_report, sink_partitioned_report

# Compact a keyed table, or one of its partitions, after this many deltas to keep reads fast.
CHANGES_BETWEEN_REWRITES = 16
PARTS = 32

_TABLES = "_TABLES.json"
_COMPLETE = "_COMPLETE"
_PART = "_part"
_VERSION_NAME = re.compile(r"v(\d{8})(?:-(.+))?")


@dataclass(frozen=True)
class JobResult:
    """A job's output path, main table and one-row run summary."""

    path: str
    table: DataFrame
    summary: DataFrame

    @classmethod
    def counting_rows(cls, path: str, table: DataFrame) -> "JobResult":
        """Create a result whose summary is the table's row count."""
        return cls(path, table, table.agg(count("*").alias("rows")))

    def figures(self) -> dict[str, object]:
        """Return the summary metrics as a dict."""
        return self.summary.first().asDict()


@dataclass(frozen=True)
class VersionName:
    """A version number and an optional label that lets a rerun detect already committed work."""

    number: int
    label: str = ""

    def __str__(self) -> str:
        return (
            f"v{self.number:08d}-{self.label}" if self.label else f"v{self.number:08d}"
        )


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry listing a table's versions. With ``keys``, later rows replace earlier ones."""

    versions: Sequence[str]
    schema: dict
    keys: Sequence[str] = ()
    file_format: str = "parquet"
    split_by: Sequence[str] = ()
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """For a hash-partitioned table, the versions that hold each partition's rows."""

    def layers(self) -> Mapping[str, Sequence[str]]:
        """Map each hash partition to its versions, using one empty key if there is no ``split_by``."""
        return self.parts if self.split_by else {"": self.versions}


@dataclass(frozen=True)
class OutputFolder:
    """The published versions of one job's tables."""

    spark: SparkSession
    path: str

    @contextmanager
    def publish(self, label: str = "") -> Iterator["Version"]:
        """Open the next version and commit it if the block exits without an error."""
        started_versions = self._started()
        name = VersionName(
            max((started.number for started in started_versions), default=0) + 1, label
        )
        tables = self._tables_of(self._newest_complete(started_versions))
        version = Version(self, name, tables, dict(tables))

        storage.make_folder(self.spark, version.path)
        yield version
        manifest = {
            table: asdict(metadata) for table, metadata in version.after.items()
        }
        storage.write_text(self.spark, version.path_of(_TABLES), json.dumps(manifest))
        storage.write_text(self.spark, version.path_of(_COMPLETE))

    def latest(self) -> VersionName | None:
        """Return the latest committed version, if any."""
        return self._newest_complete(self._started())

    def latest_path(self) -> str:
        """Return the directory of the latest committed version."""
        if not (name := self.latest()):
            raise InputError(f"Nothing has been published in {self.path}")
        return f"{self.path}/{name}"

    def tables(self) -> dict[str, StoredTable]:
        """Return each table's metadata as of the latest committed version."""
        return self._tables_of(self.latest())

    def read(
        self,
        table: str,
        metadata: StoredTable | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally limited to the partitions in ``parts``.

        Keyed tables are merged on read. Only the deltas are deduplicated by key, not the base data.
        """
        if not (metadata := metadata or self.tables().get(table)):
            raise InputError(f"No table {table!r} has been published in {self.path}")
        schema = StructType.fromJson(metadata.schema)
        partition_paths = [
            [f"{self.path}/{name}/{table}/{partition}" for name in versions]
            for partition, versions in metadata.layers().items()
            if parts is None or partition in parts
        ]

        def scan_versions(version_slice: slice) -> DataFrame:
            # Each partition's paths are ordered oldest first.
            paths = [
                path
                for version_paths in partition_paths
                for path in version_paths[version_slice]
            ]
            return scan_report(self.spark, paths, metadata.file_format, schema)

        max_versions = max(map(len, partition_paths), default=0)
        if not metadata.keys or max_versions < 2:
            return scan_versions(slice(None))
        base_df = scan_versions(slice(1))
        changes_df = scan_versions(slice(1, None))
        unchanged_df = join_on(
            base_df, changes_df.select(*metadata.keys), metadata.keys, "left_anti"
        )
        if max_versions > 2:
            with_file_df = changes_df.withColumn("_file", col("_metadata.file_path"))
            changes_df = dedup_keep_latest(with_file_df, metadata.keys, ["_file"]).drop(
                "_file"
            )
        return unchanged_df.unionByName(changes_df)

    def _newest_complete(
        self, started_versions: Sequence[VersionName]
    ) -> VersionName | None:
        for name in reversed(started_versions):
            if storage.exists(self.spark, f"{self.path}/{name}/{_COMPLETE}"):
                return name
        return None

    def _tables_of(self, name: VersionName | None) -> dict[str, StoredTable]:
        if not name:
            return {}
        manifest = json.loads(
            storage.read_text(self.spark, f"{self.path}/{name}/{_TABLES}")
        )
        return {table: StoredTable(**metadata) for table, metadata in manifest.items()}

    def _started(self) -> list[VersionName]:
        matches = map(
            _VERSION_NAME.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [
            VersionName(int(match[1]), match[2] or "") for match in matches if match
        ]


@dataclass(frozen=True)
class Version:
    """An uncommitted version, with the table metadata from ``before`` and ``after`` its writes.

    Each write method returns the written rows, read back from storage.
    """

    folder: OutputFolder
    name: VersionName
    before: dict[str, StoredTable]
    after: dict[str, StoredTable]

    @property
    def path(self) -> str:
        """The version's directory."""
        return f"{self.folder.path}/{self.name}"

    def path_of(self, name: str) -> str:
        """Return the path of a table or other output within this version."""
        return f"{self.path}/{name}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        by: str | None = None,
    ) -> DataFrame:
        """Replace a table, optionally partitioning it on ``by``."""
        self.after[table] = StoredTable(
            [str(self.name)], rows.schema.jsonValue(), (), file_format
        )
        return sink_report(rows, self.path_of(table), file_format, by)

    def write_split(
        self, table: str, rows: DataFrame, file_format: str, by: str
    ) -> DataFrame:
        """Like ``write``, but for a high-cardinality partition column such as branch."""
        self.after[table] = StoredTable(
            [str(self.name)], rows.schema.jsonValue(), (), file_format
        )
        return sink_partitioned_report(rows, self.path_of(table), file_format, by)

    def append(
        self, table: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table."""
        return self._add(table, rows, (), split_by)

    def upsert(
        self,
        table: str,
        keys: Sequence[str],
        changes_df: DataFrame,
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace rows by key, writing only the delta unless compaction is due.

        ``split_by`` must be a subset of ``keys``.
        """
        partition_versions = self.before[table].layers() if table in self.before else {}
        to_compact = [
            partition
            for partition, versions in partition_versions.items()
            if len(versions) > CHANGES_BETWEEN_REWRITES
        ]
        if not to_compact:
            return self._add(table, changes_df, keys, split_by)
        changes_df = storage.materialize(changes_df)
        existing_df = self.folder.read(table, self.before[table], to_compact)
        unchanged_df = join_on(existing_df, changes_df.select(*keys), keys, "left_anti")
        self._add(
            table,
            changes_df.unionByName(unchanged_df),
            keys,
            split_by,
            rewritten=to_compact,
        )
        return changes_df

    def previous(self, table: str) -> DataFrame | None:
        """Return the table's previous snapshot, or None if the table didn't exist."""
        return (
            self.folder.read(table, self.before[table])
            if table in self.before
            else None
        )

    def previous_rows(
        self, table: str, keys: Sequence[str], lookup_df: DataFrame
    ) -> DataFrame:
        """Return the rows of the previous snapshot whose keys occur in ``lookup_df``.

        If the table didn't exist, return an empty DataFrame with the schema of ``lookup_df``.
        Only partitions that can hold the keys are read, and none is shuffled if ``lookup_df``
        is small.
        """
        if not (metadata := self.before.get(table)):
            return lookup_df.filter(lit(False))
        partitions = None
        if metadata.split_by:
            bucket_ids = lookup_df.agg(
                collect_set(_hash_bucket(metadata.split_by))
            ).first()[0]
            partitions = [f"{_PART}={bucket_id}" for bucket_id in bucket_ids]
        existing_df = self.folder.read(table, metadata, partitions)
        return join_on(
            existing_df, lookup_df.select(*keys).distinct(), keys, "left_semi"
        )

    def not_yet_in(self, table: str, keys: Sequence[str], rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are absent from the table's previous snapshot.

        ``rows`` must be unique on ``keys``.
        """
        if table not in self.before:
            return rows
        return join_on(
            rows, self.previous_rows(table, keys, rows).select(*keys), keys, "left_anti"
        )

    def _add(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        split_by: Sequence[str],
        rewritten: Collection[str] = (),
    ) -> DataFrame:
        schema, partition_versions, path = rows.schema, {}, self.path_of(table)
        if metadata := self.before.get(table):
            # Merge schemas. A column reads as null in versions that don't have it.
            existing_schema = StructType.fromJson(metadata.schema)
            schema = StructType(
                [
                    *existing_schema,
                    *(
                        column
                        for column in schema
                        if column.name not in existing_schema.names
                    ),
                ]
            )
            partition_versions = {
                partition: versions
                for partition, versions in metadata.layers().items()
                if partition not in rewritten
            }
            split_by = metadata.split_by

        if split_by:
            partitioned_df = rebalance_for_write(
                rows.withColumn(_PART, _hash_bucket(split_by)), _PART
            )
            written_df = sink_report(partitioned_df, path, by=_PART).drop(_PART)
            written_partitions = [
                name
                for name in storage.list_names(self.folder.spark, path)
                if "=" in name
            ]
        else:
            written_df, written_partitions = sink_report(rows, path), [""]
        partition_versions |= {
            partition: [*partition_versions.get(partition, ()), str(self.name)]
            for partition in written_partitions
        }
        self.after[table] = StoredTable(
            sorted(
                {name for versions in partition_versions.values() for name in versions}
            ),
            schema.jsonValue(),
            list(keys),
            split_by=list(split_by),
            parts=partition_versions if split_by else {},
        )
        return written_df


def _hash_bucket(split_by: Sequence[str]) -> Column:
    return pmod(xxhash64(*split_by), PARTS)
