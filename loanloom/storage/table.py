"""A versioned Parquet table with atomic writes.

Spark can neither merge into plain Parquet nor overwrite it safely, so a load writes new directories under ``data/``
and then commits a small manifest under ``_versions/`` that lists the table's current parts. Until the manifest
exists readers see the previous version, and files left behind by a failed load are never read.

An upsert rewrites only the directories that contain one of its keys. A table can therefore set the ``SETTLED_IF``
property to a predicate matching rows that rarely change again; every write then stores those in a separate partition.

A table that will soon be overwritten can set the ``SHORT_LIVED`` property for faster writes but somewhat larger files.
"""

import dataclasses
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from loanloom.functions.sql import column_list, all_not_null, quoted
from loanloom.operators.incremental import (
    MIN_WATERMARK,
    UPDATE_TIME,
    filter_after_watermark,
    without_keys,
)
from loanloom.operators.positions import (
    get_affected_paths,
    build_deletion_vectors,
    filter_deletion_vectors,
    without_marked,
)
from loanloom.operators.schema_change import (
    SchemaPolicy,
    conform_to_schema,
    evolve_schema,
    diff_schemas,
)
from loanloom.operators.sizing import fits_broadcast
from loanloom.scratch import measured, write_measured
from loanloom.session import FULL_REWRITE_MAX_ROWS, in_parallel, create_local_dataframe
from loanloom.storage.files import HadoopFileStore, CommitLog

SMALL_PART_ROWS = 100_000
SETTLED_IF = "settled_if"
SHORT_LIVED = "short_lived"

# Unlike Snappy, Zstandard compresses hash keys to half their size, and at its lowest level it is about as fast.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.size.statistics.enabled": "false",
    # A row group can't be split across tasks, and at Parquet's default size it holds millions of these rows.
    "parquet.block.size": str(8 * 2**20),
}
_TIERS = ("settled", "active")
_PART_OF_FILE = "regexp_extract(file_path, '/([0-9a-f]{32}(/_tier=[a-z]+)?)/[^/]+$', 1)"


class Part(NamedTuple):
    """A directory under ``data/``, with its row count and maximum update timestamp as observed at write time."""

    path: str
    rows: int
    newest: str | None

    @property
    def mark(self) -> datetime | None:
        return datetime.fromisoformat(self.newest) if self.newest else None

    @property
    def tier(self) -> str | None:
        return self.path.partition("/_tier=")[2] or None


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 represents a table that doesn't exist yet.

    ``rebuilt_in`` is the version number of the most recent full overwrite.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: tuple[Part, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    rebuilt_in: int = 1

    @property
    def row_count(self) -> int:
        return _total_row_count(self.parts)

    @property
    def mark(self) -> datetime | None:
        """The high watermark: the maximum ``last_updated`` of the stored rows, if any."""
        return max((part.mark for part in self.parts if part.newest), default=None)


class WriteResult(NamedTuple):
    """The metrics of a write, with the table's resulting row count and watermark."""

    rows_written: int
    rows_removed: int
    row_count: int
    mark: datetime | None


class MissingTableError(LookupError):
    """Raised when a table is read before its first load has been committed."""


def _total_row_count(parts: Sequence[Part]) -> int:
    return sum(part.rows for part in parts)


def _part_stats_exprs(schema: StructType, prefix: str, condition: str) -> list[str]:
    """Build the aggregate expressions that compute ``Part`` statistics for the rows matching the condition."""
    has_update_time = (
        UPDATE_TIME in schema.names
        and schema[UPDATE_TIME].dataType == TimestampNTZType()
    )
    watermark = (
        f"max(if({condition}, {UPDATE_TIME}, NULL))" if has_update_time else "NULL"
    )
    return [
        f"count(if({condition}, 1, NULL)) AS {prefix}_rows",
        f"cast({watermark} AS string) AS {prefix}_newest",
    ]


def _parquet_write_options(
    schema: StructType, properties: Mapping[str, Any]
) -> dict[str, str]:
    """Return the Parquet writer options.

    String columns are unsorted, so their min/max statistics would cost comparisons without enabling data skipping.
    """
    string_columns = (
        column.name for column in schema if isinstance(column.dataType, StringType)
    )
    options = _WRITE_OPTIONS | {
        f"parquet.column.statistics.enabled#{name}": "false" for name in string_columns
    }
    return options | (
        {"parquet.enable.dictionary": "false"} if properties.get(SHORT_LIVED) else {}
    )


class Table:
    """A handle to a stored table. All of its state is persisted in the table's directory.

    The write methods accept ``properties``: small JSON values that are committed together with the data, such as a
    description or the number of the last batch applied. A table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, files: HadoopFileStore, folder: str):
        self.spark = spark
        self.name = folder.rpartition("/")[2]
        self._files = files
        self._data = f"{folder}/data"
        self._versions = CommitLog(files, f"{folder}/_versions")
        self._last_read = TableVersion()
        self._last_frame: tuple[TableVersion, DataFrame] | None = None
        self._listing = Lock()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the current version by default."""
        number = self._versions.last_number() if number is None else number
        version = self._last_read
        if number != version.number:
            manifest = self._versions.read(number)
            schema = StructType.fromJson(manifest["schema"])
            parts = tuple(Part(*part) for part in manifest["parts"])
            self._last_read = version = TableVersion(
                **{**manifest, "schema": schema, "parts": parts}
            )
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version, for external readers."""
        return self._locate(self.version().parts)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later loads don't affect the returned DataFrame."""
        version = version or self.version()
        if version.number == 0:
            raise MissingTableError(f"table {self.name} has not been loaded yet")
        # Reuse the DataFrame: eight loads read staging concurrently, and each would otherwise repeat the file listing.
        with self._listing:
            if self._last_frame is None or self._last_frame[0] != version:
                self._last_frame = version, self._read(version.parts, version.schema)
            return self._last_frame[1]

    def read_newer_than(self, mark: datetime | None) -> DataFrame:
        """Read the rows updated after the watermark, skipping parts that contain none."""
        version = self.version()
        newer_parts = tuple(
            part
            for part in version.parts
            if part.newest and part.mark > (mark or MIN_WATERMARK)
        )
        return filter_after_watermark(
            self.read(dataclasses.replace(version, parts=newer_parts)), mark
        )

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite the table with the rows. A table written with ``partition_by`` doesn't support append or upsert."""
        base = self.version()
        properties = properties or {}
        new_parts = self._write(rows, properties, partition_by)
        committed = self._publish(
            dataclasses.replace(base, rebuilt_in=base.number + 1),
            rows.schema,
            new_parts,
            properties,
        )
        return WriteResult(
            committed.row_count, base.row_count, committed.row_count, committed.mark
        )

    def append(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        policy: SchemaPolicy | str = SchemaPolicy.IGNORE,
    ) -> WriteResult:
        """Append the rows, creating the table if it doesn't exist."""
        return self.upsert(rows, (), properties, policy=policy)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
        *,
        replaced_keys: DataFrame | None = None,
        null_safe: bool = False,
        policy: SchemaPolicy | str = SchemaPolicy.IGNORE,
    ) -> WriteResult:
        """Delete the existing rows whose key occurs in ``rows``, then insert all of ``rows`` without deduplicating.

        Args:
            key: the key columns. If empty, nothing is deleted.
            replaced_keys: the keys to delete, by default those in ``rows``. Extra keys act as deletes. Passing the same
                keys from a cheaper DataFrame lets existing rows be rewritten while the new ones are being computed.
            null_safe: whether a null key matches existing null keys. By default it matches nothing.
            policy: how to handle differences between the incoming schema and the table's.
        """
        base = self.version()
        if base.number == 0:
            return self.replace(rows, properties)
        schema = evolve_schema(base.schema, rows.schema, policy)
        properties = {**base.properties, **(properties or {})}
        write_rows = partial(self._write, conform_to_schema(rows, schema), properties)
        delete_keys = partial(
            self._parts_without, base, schema, properties, key, null_safe
        )
        if not key:
            new_parts = write_rows()
            retained_parts = delete_keys(None)
        elif replaced_keys is None:
            new_parts = write_rows()
            retained_parts = delete_keys(
                self._read(new_parts, schema) if new_parts else None
            )
        else:
            new_parts, retained_parts = in_parallel(
                self.spark, [write_rows, partial(delete_keys, replaced_keys)]
            )
        committed = self._publish(
            base, schema, [*retained_parts, *new_parts], properties
        )
        return WriteResult(
            _total_row_count(new_parts),
            base.row_count - _total_row_count(retained_parts),
            committed.row_count,
            committed.mark,
        )

    def delete(
        self,
        keys_df: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> WriteResult:
        """Delete the rows whose key occurs in ``keys_df``."""
        return self.upsert(self.read().limit(0), key, properties, replaced_keys=keys_df)

    def compact(self, min_parts: int = 2) -> None:
        """Compact the small parts created by repeated small loads, if there are at least ``min_parts`` of them."""
        base = self.version()
        small_parts = [part for part in base.parts if part.rows < SMALL_PART_ROWS]
        if len(small_parts) >= min_parts:
            compacted_parts = self._write(
                self._read(small_parts, base.schema).hint("rebalance"), base.properties
            )
            large_parts = [part for part in base.parts if part.rows >= SMALL_PART_ROWS]
            self._publish(
                base, base.schema, [*large_parts, *compacted_parts], base.properties
            )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data directories not referenced by the last ``keep_versions`` versions, for external cleanup.

        Call only while no load is running: a directory that is still being written isn't in any version yet.
        """
        return [self._files.locate(folder) for folder in self._unused(keep_versions)]

    def erase_own_unused_folders(self) -> None:
        """Delete superseded directories, but only those written through this warehouse instance."""
        for folder in self._unused(keep_versions=1):
            self._files.erase_if_own(folder)

    def _unused(self, keep_versions: int) -> list[str]:
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        latest_version = self._versions.last_number()
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced = {
            part.path
            for number in retained_versions
            for part in self.version(number).parts
        }
        unreferenced = []
        for name in set(self._files.names_in(self._data)) - referenced:
            tier_paths = {f"{name}/_tier={tier}" for tier in _TIERS}
            unreferenced += (
                tier_paths - referenced if tier_paths & referenced else [name]
            )
        return sorted(
            filter(
                self._files.exists, (f"{self._data}/{path}" for path in unreferenced)
            )
        )

    def _locate(self, parts: Sequence[Part]) -> list[str]:
        return [self._files.locate(f"{self._data}/{part.path}") for part in parts]

    def _read(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*self._locate(parts))

    def _write(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any],
        partition_by: Sequence[str] = (),
        tier: str | None = None,
    ) -> list[Part]:
        """Write new data directories, collecting statistics in the same pass, and return the non-empty parts.

        Spark sorts the rows to partition them by tier. If they all belong to one ``tier``, pass it to avoid the sort.
        """
        name = self._files.new_folder_name(self._data) + (
            f"/_tier={tier}" if tier else ""
        )
        paths, stats_exprs = {"all": name}, _part_stats_exprs(
            rows.schema, "all", "true"
        )
        if SETTLED_IF in properties and not tier:
            paths = {tier: f"{name}/_tier={tier}" for tier in _TIERS}
            stats_exprs = [
                expr
                for tier in _TIERS
                for expr in _part_stats_exprs(rows.schema, tier, f"_tier = '{tier}'")
            ]
            rows = rows.selectExpr(
                "*", f"if({properties[SETTLED_IF]}, 'settled', 'active') AS _tier"
            )
            partition_by = ["_tier", *partition_by]
        folder = self._files.locate(f"{self._data}/{name}")
        stats = write_measured(
            rows,
            folder,
            stats_exprs,
            partition_by,
            **_parquet_write_options(rows.schema, properties),
        )
        parts = (
            Part(path, stats[f"{prefix}_rows"], stats[f"{prefix}_newest"])
            for prefix, path in paths.items()
        )
        return [part for part in parts if part.rows]

    def _parts_without(
        self,
        base: TableVersion,
        schema: StructType,
        properties: Mapping[str, Any],
        key: Sequence[str],
        null_safe: bool,
        keys_df: DataFrame | None,
    ) -> list[Part]:
        """Return the base version's parts, rewritten as needed to match ``schema`` and drop any keys in ``keys_df``."""
        schema_changed = bool(diff_schemas(base.schema, schema))
        if not base.parts or (keys_df is None and not schema_changed):
            return list(base.parts)
        affected_parts, existing_df = base.parts, self.read(base)
        retained_by_tier = {None: existing_df}
        is_large = base.row_count > FULL_REWRITE_MAX_ROWS.value_in(self.spark)
        if (
            keys_df is not None
            and not is_large
            and fits_broadcast(keys_df.select(*key))
        ):
            retained_by_tier = {
                None: without_keys(existing_df, keys_df, key, null_safe)
            }
        elif keys_df is not None:
            deletion_vectors, bitmap_word_count = measured(
                build_deletion_vectors(
                    existing_df, base.row_count, keys_df, key, null_safe
                ),
                "count(*)",
            )
            if not schema_changed and not bitmap_word_count:
                return list(base.parts)
            if not schema_changed and is_large and len(base.parts) > 1:
                affected_parts = self._parts_holding(base, deletion_vectors)
            preserve_tiers = is_large and properties.get(
                SETTLED_IF
            ) == base.properties.get(SETTLED_IF)
            parts_by_tier = defaultdict(list)
            for part in affected_parts:
                parts_by_tier[part.tier if preserve_tiers else None].append(part)
            retained_by_tier = {}
            for tier, parts in parts_by_tier.items():
                files = self._read(parts, base.schema)
                # Each tier's write broadcasts separately, so give it only its own deletion vectors.
                tier_vectors = (
                    filter_deletion_vectors(files, deletion_vectors)
                    if len(parts_by_tier) > 1
                    else deletion_vectors
                )
                retained_by_tier[tier] = without_marked(
                    files, tier_vectors, bitmap_word_count
                )
        write_jobs = (
            partial(self._write, conform_to_schema(rows, schema), properties, (), tier)
            for tier, rows in retained_by_tier.items()
        )
        rewritten_parts = list(chain(*in_parallel(self.spark, write_jobs)))
        if (
            _total_row_count(rewritten_parts) == _total_row_count(affected_parts)
            and not schema_changed
        ):
            return list(base.parts)
        return [
            part for part in base.parts if part not in affected_parts
        ] + rewritten_parts

    def _parts_holding(
        self, base: TableVersion, deletion_vectors: DataFrame
    ) -> tuple[Part, ...]:
        """Return the parts that contain rows marked for deletion, without reading any data columns."""
        paths_df = (
            get_affected_paths(self.read(base), deletion_vectors)
            .selectExpr(_PART_OF_FILE)
            .distinct()
        )
        paths = tuple(path for (path,) in paths_df.collect())
        return tuple(part for part in base.parts if part.path.startswith(paths))

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        parts: Sequence[Part],
        properties: Mapping[str, Any],
    ) -> TableVersion:
        """Commit the parts as the next version after ``base``, or return ``base`` if nothing has changed."""
        schema, parts = schema.toNullable(), tuple(parts)
        if base.number and (schema, parts, properties) == (
            base.schema,
            base.parts,
            base.properties,
        ):
            return base
        new_version = TableVersion(
            base.number + 1, schema, parts, dict(properties), base.rebuilt_in
        )
        self._versions.write(
            new_version.number, {**vars(new_version), "schema": schema.jsonValue()}
        )
        self._last_read = new_version
        return new_version
