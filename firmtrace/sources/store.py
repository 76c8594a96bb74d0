"""Keyed Parquet tables with atomic writes and snapshot reads.

Parquet does not support updates, and a failed overwrite destroys the existing data. Every write therefore
goes to a new numbered folder and is committed only once Spark has written its ``_SUCCESS`` marker::

    staging/00000001-full      a full snapshot; a ``link`` folder points to an external snapshot
    staging/00000002-append    rows with new keys
    staging/00000003-patch     updates, inserts and deletes by key

Tables are merge-on-read: a reader combines the latest committed ``full`` folder with the committed folders
after it, so it never sees a partial write. The cost of an upsert scales with its rows, not the table size:
small patches are merged together, and the table is compacted only when they make up a sizeable part of it.
Each table supports one writer at a time. Files are never deleted: ``Table.obsolete`` lists the folders that
a retention job may remove.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.types import StructType

from firmtrace.operators.keyed import keep_last, union_all
from firmtrace.sources import schemas
from firmtrace.sources.files import Folder
from firmtrace.sources.schemas import (
    BIGINT,
    BOOLEAN,
    TableSpec,
    get_column_types,
    layout,
)
from firmtrace.sources.tables import literal_rows

# Merge patches once this many accumulate, which is daily with hourly runs.
MAX_PATCHES = 24
# Compact a table when it has this many folders, or its patches exceed both this size and this share of the table.
MAX_FOLDERS = 500
LARGE_PATCH_BYTES = 2**30
LARGE_PATCH_SHARE = 0.125

_FULL = "full"
_LINK = "link"
_APPEND = "append"
_PATCH = "patch"
_FOLDER_NAME = re.compile(
    r"(\d{8})-(full|link|append|patch)(?:-batch(\d+))?(?:-from(\d+))?"
)
_SUCCESS = "_SUCCESS"
_LINK_TARGET = "location"
_NOTE = "_note.json"


@dataclass(frozen=True)
class _Write:
    folder: str
    number: int
    kind: str
    batch_id: int | None
    # A merged patch supersedes all earlier writes from this number onward.
    merged_from: int | None = None


class Table:
    """A stored table. All state is persisted in its folder, so any process can open it."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        return bool(self._visible_writes())

    def is_untouched(self) -> bool:
        """Return True if no write has ever been attempted, including failed writes."""
        return not self._all_writes()

    def revision(self) -> int:
        """Return a revision number that increases with every write, or 0 if the table does not exist."""
        return max((write.number for write in self._visible_writes()), default=0)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a snapshot that is unaffected by later writes, or an empty DataFrame if the table does not exist.

        ``prefilter`` filters rows before the join with the patches, because Spark would not push down a semi join.
        """
        return self._combine(
            lambda locations, schema: self.spark.read.schema(schema).parquet(
                *locations
            ),
            prefilter,
        )

    def note(self) -> dict | None:
        """Return the metadata saved by ``leave_note``, or None if none has been saved since the last write."""
        note_paths = [
            f"{write.folder}/{_NOTE}" for write in self._visible_writes()[-1:]
        ]
        return (
            json.loads(self._folder.read_text(note_paths[0]))
            if note_paths and self._folder.exists(note_paths[0])
            else None
        )

    def leave_note(self, metadata: Mapping[str, object]) -> None:
        """Save metadata about the current revision for the next writer. The table must exist and have no note."""
        note_path = f"{self._visible_writes()[-1].folder}/{_NOTE}"
        temp_path = f"{note_path}.{uuid.uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(metadata))
        self._folder.move(temp_path, note_path)

    def missing_columns(self) -> list[str]:
        """Return the declared columns that are missing from files written with an older schema."""
        columns_per_write = [
            self._as_written(self._location(write)).columns
            for write in self._visible_writes()
        ]
        return [
            column
            for column in self.spec.columns
            if not all(column in columns for columns in columns_per_write)
        ]

    def add_columns(self, defaults: Mapping[str, Column]) -> None:
        """Rewrite the table, backfilling each column with its default in the files that lack it."""

        def read_with_defaults(location: str, schema: StructType) -> DataFrame:
            df = self._as_written(location)
            return df.withColumns(
                {name: defaults[name] for name in defaults.keys() - df.columns}
            ).to(schema)

        self.replace(
            self._combine(
                lambda paths, schema: union_all(
                    read_with_defaults(path, schema) for path in paths
                )
            )
        )

    def last_batch_id(self) -> int | None:
        """Return the id of the last committed micro-batch, for use by idempotent sinks."""
        writes = self._visible_writes()
        return writes[-1].batch_id if writes else None

    def adopt(self, location: str) -> None:
        """Initialize the table from existing Parquet data without copying or ever modifying it."""
        source = Folder(self.spark, location)
        if not source.exists():
            raise FileNotFoundError(location)
        folder = self._next_write(_LINK).folder
        self._folder.write_text(f"{folder}/{_LINK_TARGET}", source.qualified())
        self._folder.write_text(f"{folder}/{_SUCCESS}", "")

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the contents of the table with ``df``."""
        writer = self._typed(df).write.partitionBy(*self.spec.partition_by)
        self._commit(writer, self._next_write(_FULL, batch_id))

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new, so later reads can avoid a join."""
        writes = self._visible_writes()
        if not writes or writes[-1].kind == _PATCH:
            self.upsert(df)
        else:
            self._commit(self._typed(df).write, self._next_write(_APPEND))
            self._compact_if_due()

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed``. Keys must be unique across both."""
        if not self.exists():
            self.replace(df, batch_id)
            return
        patch = self._typed(df).withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self.spec.key, lit(True).alias("_removed"))
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        self._patch(patch, batch_id)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically replace ``old_df``, a subset of the table, with ``new_df``. Only the differences are written."""
        if not self.exists():
            self.replace(new_df, batch_id)
            return
        key_columns = list(self.spec.key)
        row_struct = struct(*self.spec.columns)
        before = self._typed(old_df).select(*key_columns, row_struct.alias("_old"))
        after = self._typed(new_df).select(*key_columns, row_struct.alias("_new"))
        changes = before.join(after, key_columns, "full").filter(
            ~col("_old").eqNullSafe(col("_new"))
        )
        patch = changes.select(
            coalesce("_new", "_old").alias("_row"), isnull("_new").alias("_removed")
        )
        self._patch(patch.select("_row.*", "_removed"), batch_id)

    def compact(self) -> None:
        """Compact all patches and appends into a single snapshot without changing the data."""
        self.replace(self.read())

    def obsolete(self) -> list[str]:
        """Return the superseded folders, which may be deleted once no active reader predates the last rewrite."""
        visible = self._visible_writes()
        return [
            f"{self._folder.location}/{write.folder}"
            for write in self._all_writes()
            if visible and write.number < visible[-1].number and write not in visible
        ]

    def _combine(
        self,
        scan: Callable[[list[str], StructType], DataFrame],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply the latest patch for each key to the base data. ``scan`` reads folders with a given schema."""
        writes = self._visible_writes()
        if not writes:
            return literal_rows(self.spark, self.spec.schema)
        base = prefilter(
            scan(
                [self._location(write) for write in writes if write.kind != _PATCH],
                self.spec.schema,
            )
        )
        patch_locations = [
            self._location(write) for write in writes if write.kind == _PATCH
        ]
        if not patch_locations:
            return base.select(*self.spec.columns)

        patches = scan(patch_locations, self._patch_layout())
        latest_patches = (
            patches
            if len(patch_locations) == 1
            else keep_last(patches, self.spec.key, ["_write"])
        )
        unchanged_rows = base.join(patches, list(self.spec.key), "left_anti")
        upserted_rows = prefilter(
            latest_patches.filter(~col("_removed")).drop("_write", "_removed")
        )
        return unchanged_rows.unionByName(upserted_rows).select(*self.spec.columns)

    def _patch_layout(self) -> StructType:
        return layout(
            **get_column_types(self.spec.schema), _write=BIGINT, _removed=BOOLEAN
        )

    def _as_written(self, location: str) -> DataFrame:
        """Read a folder with its inferred schema, or the declared one if an empty partitioned write left no files."""
        declared_df = self.spark.read.schema(self.spec.schema).parquet(location)
        return (
            self.spark.read.parquet(location)
            if declared_df.inputFiles()
            else declared_df
        )

    def _patch(self, patch: DataFrame, batch_id: int | None) -> None:
        write = self._next_write(_PATCH, batch_id)
        self._commit(
            patch.withColumn("_write", lit(write.number).cast(BIGINT)).write, write
        )
        self._compact_if_due()

    def _compact_if_due(self) -> None:
        writes = self._visible_writes()
        patches = [write for write in writes if write.kind == _PATCH]
        sizes = list(map(self._size, patches))
        exceeds_size_limit = sum(sizes) > LARGE_PATCH_BYTES and sum(
            sizes
        ) > LARGE_PATCH_SHARE * sum(map(self._size, writes))
        if exceeds_size_limit or len(writes) >= MAX_FOLDERS:
            self.compact()
        elif len(patches) >= MAX_PATCHES:
            # Skip leading patches that are larger than all newer ones combined, to limit write amplification.
            mergeable_indices = [
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ]
            self._merge(patches[min(mergeable_indices, default=-2) :])

    def _merge(self, patches: list[_Write]) -> None:
        df = self.spark.read.schema(self._patch_layout()).parquet(
            *map(self._location, patches)
        )
        write = self._next_write(
            _PATCH, merged_from=patches[0].merged_from or patches[0].number
        )
        self._commit(keep_last(df, self.spec.key, ["_write"]).write, write)

    def _size(self, write: _Write) -> int:
        return Folder(self.spark, self._location(write)).size()

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.columns).to(self.spec.schema)

    def _commit(self, writer: DataFrameWriter, write: _Write) -> None:
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._location(write))

    def _location(self, write: _Write) -> str:
        if write.kind == _LINK:
            return self._folder.read_text(f"{write.folder}/{_LINK_TARGET}")
        return f"{self._folder.location}/{write.folder}"

    def _all_writes(self) -> list[_Write]:
        """Return all writes, committed or not, oldest first."""
        return [
            _Write(
                match[0],
                int(match[1]),
                match[2],
                *[number and int(number) for number in match.group(3, 4)],
            )
            for match in filter(None, map(_FOLDER_NAME.fullmatch, self._folder.names()))
        ]

    def _visible_writes(self) -> list[_Write]:
        """Return the committed writes that make up the current snapshot, oldest first."""
        visible, merged_from = [], math.inf
        for write in reversed(self._all_writes()):
            if write.number < merged_from and self._folder.exists(
                f"{write.folder}/{_SUCCESS}"
            ):
                visible.insert(0, write)
                merged_from = write.merged_from or merged_from
                if write.kind in (_FULL, _LINK):
                    break
        return visible

    def _next_write(
        self, kind: str, batch_id: int | None = None, merged_from: int | None = None
    ) -> _Write:
        number = max((write.number for write in self._all_writes()), default=0) + 1
        batch_id = self.last_batch_id() if batch_id is None else batch_id
        tags = {"batch": batch_id, "from": merged_from}
        suffix = "".join(
            f"-{name}{value}" for name, value in tags.items() if value is not None
        )
        return _Write(
            f"{number:08d}-{kind}{suffix}", number, kind, batch_id, merged_from
        )


class Store:
    """The root folder for job state, holding the four core tables and any job-specific tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    @property
    def staging(self) -> Table:
        return self.table(schemas.STAGING)

    @property
    def history(self) -> Table:
        return self.table(schemas.HISTORY)

    @property
    def edges(self) -> Table:
        return self.table(schemas.EDGES)

    @property
    def cursors(self) -> Table:
        return self.table(schemas.CURSORS)
