"""Versioned outputs with atomic commits that never overwrite files a reader may be using.

Every write goes to a new folder and is committed by creating a numbered manifest under ``_versions`` that lists it.
A job that fails mid-write leaves the previous version current, and a job can safely read the table it writes to.

Each instance is pinned to the version it opened or last wrote. If another writer has committed since, its next write
fails, except that one job may append to a table while another merges into it.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxdesk.sources import files

DELETED = "_deleted"
_PARTITION = "partition"
_FOLDER_PATTERN = "data-" + "[0-9]" * 10 + "-" + "[0-9a-f]" * 12

# Number of small parts of the same generation to compact into one. Keeps manifests short for streaming writes.
PARTS_PER_FOLD = 16


@dataclass(frozen=True)
class Part:
    """A data folder produced by a single write.

    Merged rows (those with a non-null ``DELETED``) supersede all rows with the same ``key`` in earlier parts.
    ``generation`` counts how many times appended and merged rows have been compacted; it is None for a full write.
    """

    location: str
    key: Sequence[str] = ()
    generation: int | None = None
    partitioned: bool = False
    external: bool = False


@dataclass(frozen=True)
class Version:
    """A snapshot of an output after a commit.

    ``notes`` holds writer-supplied commit metadata; ``last_writes`` maps each kind of write to its latest version.
    """

    number: int = 0
    parts: Sequence[Part] = ()
    schema: dict | None = None
    notes: dict = field(default_factory=dict)
    last_writes: dict[str, int] = field(default_factory=dict)


class VersionedFolder:
    """A location whose content, such as a model or an export, is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._newest()

    @property
    def exists(self) -> bool:
        """Whether at least one version has been committed."""
        return self.version.number > 0

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to populate a new folder, commit it as the current version and return its path."""
        part = Part(self._new_name())
        write_fn(self._folder(part))
        self._commit("replace", parts=[part])
        return self._folder(part)

    def current_folder(self) -> str:
        """Return the folder of the latest full write."""
        self._require_published()
        return self._folder(self.version.parts[0])

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by this version. They can be deleted once no job reads or writes them."""
        referenced = {part.location for part in self.version.parts}
        names = files.matching_names(self.spark, self.path, _FOLDER_PATTERN)
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _newest(self) -> Version:
        """Load the latest version. Manifest numbers have no gaps, so exponential search avoids a directory listing."""
        number, step = 0, 1
        while files.exists(self.spark, self._manifest(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += (
                step if files.exists(self.spark, self._manifest(number + step)) else 0
            )
        if number == 0:
            return Version()
        manifest = files.read_json(self.spark, self._manifest(number))
        return Version(
            **manifest | {"parts": [Part(**part) for part in manifest["parts"]]}
        )

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _commit(self, kind: str, **changes) -> None:
        number = self.version.number + 1
        version = replace(
            self.version,
            number=number,
            last_writes=self.version.last_writes | {kind: number},
            **changes,
        )
        files.create_json(self.spark, self._manifest(number), asdict(version))
        self.version = version

    def _require_published(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")

    def _folder(self, part: Part) -> str:
        return part.location if part.external else f"{self.path}/{part.location}"

    def _new_name(self) -> str:
        return f"data-{self.version.number + 1:010d}-{uuid4().hex[:12]}"


class VersionedTable(VersionedFolder):
    """A Snappy Parquet table that can be replaced, appended to and merged into.

    Appends and merges write only the incoming rows. Each write returns its rows as read back from the files.
    """

    def adopt(self, location: str, schema: str) -> None:
        """Initialize the table from external Parquet files, which are never copied or modified."""
        if VersionedFolder(self.spark, files.require_path(self.spark, location)).exists:
            raise ValueError(
                f"{location} is a versioned table; only plain Parquet files can be adopted"
            )
        part = Part(files.qualify_path(self.spark, location), external=True)
        self._commit(
            "replace", parts=[part], schema=StructType.fromDDL(schema).jsonValue()
        )

    def read(self, partition: Column | None = None) -> DataFrame:
        """Return the current rows. If a constant ``partition`` is given, prune all other partition folders."""
        self._require_published()
        partition_value = (
            None
            if partition is None
            else str(self.spark.sql("VALUES 0").select(partition).first()[0])
        )
        return self._live(self._latest(self.version.parts, partition_value))

    def ever_written(self) -> DataFrame:
        """Return all rows since the last full write, including superseded rows and tombstones. Requires no join."""
        self._require_published()
        return self._scan(self.version.parts)

    def replace(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``. If ``partition`` is set, partition by it and sort each file by ``order``.

        Rows whose ``DELETED`` column is true are retained only as tombstones.
        """
        part = Part(self._new_name(), partitioned=partition is not None)
        output_df = rows
        if part.partitioned:
            output_df = rows.withColumn(_PARTITION, partition).sortWithinPartitions(
                _PARTITION, *order
            )
        self._write(output_df, part)
        self._commit(
            "replace", parts=[part], schema=json.loads(rows.drop(DELETED).schema.json())
        )
        return self.read()

    def append(self, rows: DataFrame, notes: dict | None = None) -> DataFrame:
        """Append ``rows``. As with ``merge``, columns that are not in the table schema raise an error."""
        return self._add(rows, (), notes or {})

    def merge(
        self, rows: DataFrame, key: Sequence[str], notes: dict | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same key. Keys must not be null.

        A row whose ``DELETED`` column is true deletes the matching rows without replacing them.
        """
        if any(part.key and list(part.key) != list(key) for part in self.version.parts):
            raise ValueError(
                f"{self.path} has been merged by a key other than {list(key)}"
            )
        is_deleted = (
            F.expr(f"{DELETED} IS TRUE") if DELETED in rows.columns else F.lit(False)
        )
        return self._add(rows.withColumn(DELETED, is_deleted), key, notes or {})

    def _add(self, rows: DataFrame, key: Sequence[str], notes: dict) -> DataFrame:
        table_columns = (
            StructType.fromJson(self.version.schema).names
            if self.exists
            else rows.columns
        )
        if unknown_columns := sorted(set(rows.columns) - {*table_columns, DELETED}):
            raise ValueError(f"{self.path} has no column {', '.join(unknown_columns)}")
        part = Part(self._new_name(), key, generation=0)
        self._write(rows, part)
        kind = "merge" if key else "append"
        schema = json.loads(rows.drop(DELETED).schema.json())
        while part not in self.version.parts:
            base = self.version
            try:
                self._commit(
                    kind,
                    parts=[*base.parts, part],
                    schema=base.schema or schema,
                    notes=base.notes | notes,
                )
            except FileExistsError:
                latest = self._newest()
                if any(
                    latest.last_writes.get(conflict_kind, 0) > base.number
                    for conflict_kind in (kind, "replace")
                ):
                    raise
                self.version = latest
        with suppress(FileExistsError):
            self._fold_small_parts()
        return self._live(self._scan([part]))

    def _fold_small_parts(self) -> None:
        while True:
            older_parts, recent_parts = (
                self.version.parts[:-PARTS_PER_FOLD],
                self.version.parts[-PARTS_PER_FOLD:],
            )
            if (
                len(recent_parts) < PARTS_PER_FOLD
                or len({part.generation for part in recent_parts}) > 1
            ):
                return
            compacted = Part(
                self._new_name(),
                _merge_key(recent_parts),
                recent_parts[0].generation + 1,
            )
            df = self._latest(recent_parts).hint("rebalance")
            self._write(
                df.sortWithinPartitions(*compacted.key) if compacted.key else df,
                compacted,
            )
            self._commit("fold", parts=[*older_parts, compacted])

    def _latest(self, parts: Sequence[Part], partition: str | None = None) -> DataFrame:
        """Return the rows in ``parts`` not superseded by a later merge, including tombstones."""
        key = _merge_key(parts)
        if not key or len(parts) == 1:
            return self._scan(parts, partition)
        merge_seqs = list(accumulate(int(bool(part.key)) for part in parts))
        df = merged_keys = None
        for merge_seq, group in groupby(
            zip(merge_seqs, parts), key=lambda pair: pair[0]
        ):
            group_parts = [part for _, part in group]
            group_df = self._scan(group_parts, partition).withColumn(
                "_merges", F.lit(merge_seq)
            )
            df = group_df if df is None else df.union(group_df)
            if merge_seq:
                keys = (
                    self._scan(group_parts[:1])
                    .dropna(subset=DELETED)
                    .select(*key, F.lit(merge_seq).alias("_merges"))
                )
                merged_keys = keys if merged_keys is None else merged_keys.union(keys)
        key_conditions = [
            F.col(f"row.{name}") == F.col(f"merged.{name}") for name in key
        ]
        is_superseded = [
            *key_conditions,
            F.col("row._merges") < F.col("merged._merges"),
        ]
        # AQE splits a skewed key in this join only if both sides come directly from a shuffle.
        distinct_keys = merged_keys.distinct().hint("rebalance").alias("merged")
        return (
            df.alias("row")
            .join(distinct_keys, is_superseded, "left_anti")
            .drop("_merges")
        )

    def _scan(self, parts: Sequence[Part], partition: str | None = None) -> DataFrame:
        schema = StructType.fromJson(self.version.schema).add(DELETED, "boolean")
        if parts[0].external:
            # External files may encode columns in folder names, and partition discovery requires a separate read.
            external_df = (
                self.spark.read.schema(schema)
                .parquet(parts[0].location)
                .selectExpr(*schema.names)
            )
            return (
                external_df.union(self._scan(parts[1:], partition))
                if parts[1:]
                else external_df
            )
        folders = []
        for part in parts:
            if partition is None or not part.partitioned:
                folders.append(self._folder(part))
            elif files.exists(
                self.spark, folder := f"{self._folder(part)}/{_PARTITION}={partition}"
            ):
                folders.append(folder)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def _write(self, rows: DataFrame, part: Part) -> None:
        partition_column = _PARTITION if part.partitioned else None
        rows.write.parquet(
            self._folder(part), partitionBy=partition_column, compression="snappy"
        )


def _merge_key(parts: Sequence[Part]) -> Sequence[str]:
    return next((part.key for part in parts if part.key), ())
