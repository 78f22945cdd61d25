"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway leaves nothing to read.
Here each write goes to a new folder and is committed by a small JSON manifest that lists the table's
folders and committed batches. Until that manifest exists, readers see the previous version.
Concurrent writers are not supported.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trustmart.operators.joins import filter_by_keys, split_by_bitmap
from trustmart.session import COMPRESSION
from trustmart.sources.files import Folder

_SUBFOLDER, _SLICE = "table_part", "table_slice"
# Subfolder for rows written in input order, regardless of partition.
_MIXED = "mixed_rows"

# Number of batch ids kept in the manifest; each older one is archived in its own file.
RECENT_BATCHES = 100
# Compaction threshold: once a subfolder has this many appends after its first write, they are rewritten as one.
MOST_ADDITIONS = 32


class MissingTableError(LookupError):
    """The table has never been written."""


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    ``folders`` maps each folder to its active partitions, and ``replaced`` to its logically deleted ones.
    ``batches`` maps each recent batch id to the version that committed it. ``notes`` is writer-defined metadata.
    """

    number: int = 0
    schema: dict | None = None
    description: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Writes with a ``batch`` id are idempotent: an already committed batch is skipped.

    ``partition_by`` gives each row a non-null label of letters, digits and dashes, which names its subfolder. Small
    partitions can share a subfolder (``2024-03/05`` is stored in ``2024-03``) and still be replaced individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        shared: bool = False,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._shared = shared
        self._folder = Folder(spark, path)
        self._latest = Version()

    @property
    def path(self) -> str:
        return self._folder.path

    def version(self, before_batch: str | None = None) -> Version:
        """Return the current version, or the last one before ``before_batch`` was committed."""
        self._latest = self.version_at(self._latest_number())
        batch_version = self._version_made_by(before_batch)
        return self.version_at(batch_version - 1) if batch_version else self._latest

    def version_at(self, number: int) -> Version:
        if number == self._latest.number:
            return self._latest
        return (
            Version(**self._folder.read_json(_version_file_path(number)))
            if number
            else Version()
        )

    def exists(self, before_batch: str | None = None) -> bool:
        return self.version(before_batch).number > 0

    def has_batch(self, batch: str | None) -> bool:
        return self.exists() and self._version_made_by(batch) is not None

    def read(
        self, partitions: Collection[str] | None = None, before_batch: str | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        return self.rows_of(self.version(before_batch), partitions)

    def rows_of(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a committed version or an uncommitted draft."""
        if version.schema is None:
            raise MissingTableError(f"There is no table at {self.path}.")
        schema, folders = StructType.fromJson(version.schema), version.folders
        if partitions is not None:
            folders = _prune_folders(folders, set(partitions))
        if not folders:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
                for f in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(StructType([*schema]).add(_SLICE, "string"))
        predicate = (
            f"NOT {_build_slice_predicate(version.replaced, 'false')}"
            if partitions is None
            else _build_slice_predicate(folders, "true")
        )
        return (
            reader.parquet(*[f"{self.path}/{name}" for name in folders])
            .filter(predicate)
            .drop(_SLICE)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of ``df``, sorted."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def draft(self, df: DataFrame, clustered: bool = False) -> Version:
        """Write ``df`` as an uncommitted draft, so that it can be validated before :meth:`commit`.

        For shared folders, input that is already ``clustered`` by partition is written without a shuffle or a sort.
        """
        write = self._write_as_read if clustered and self._shared else self._write
        return Version(schema=df.schema.jsonValue(), folders=write(df))

    def commit(
        self,
        draft: Version,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
        description: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the given partitions (all by default) and add the draft."""
        current = self.version()
        dropped = (
            current.folders
            if partitions is None
            else _prune_folders(current.folders, set(partitions))
        )
        remaining = {
            name: sorted({*labels} - {*dropped.get(name, ())})
            for name, labels in current.folders.items()
        }
        retained = self._gathered(
            {name: labels for name, labels in remaining.items() if labels}, draft.schema
        )
        batches = [
            *current.batches.items(),
            *([] if batch is None else [(batch, current.number + 1)]),
        ]
        for old_batch, number in batches[:-RECENT_BATCHES]:
            if not self._folder.exists(_batch_file_path(old_batch)):
                self._folder.create_json(_batch_file_path(old_batch), number)
        new_version = Version(
            number=current.number + 1,
            schema=draft.schema,
            description=description or current.description,
            folders=retained | draft.folders,
            replaced={
                name: deleted
                for name in retained
                if (deleted := current.replaced.get(name, []) + dropped.get(name, []))
            },
            batches=dict(batches[-RECENT_BATCHES:]),
            notes=notes or {},
        )
        self._folder.create_json(
            _version_file_path(new_version.number), asdict(new_version)
        )
        self._latest = new_version

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
        **metadata,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``; ``metadata`` takes the description and notes."""
        if not self.has_batch(batch):
            self.commit(self.draft(df), partitions, batch, **metadata)

    def append(self, df: DataFrame, batch: str | None = None, **metadata) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self.replace(df, (), batch, **metadata)

    def merge(
        self,
        df: DataFrame,
        delete_keys: DataFrame,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
        clustered: bool = False,
        **metadata,
    ) -> None:
        """Atomically delete the rows that match ``delete_keys`` and insert ``df``.

        The columns of ``delete_keys`` form a null-safe join key. If given, ``partitions`` must cover every
        row to delete; other partitions are neither read nor rewritten. In shared folders, nearly all
        retained rows are copied without a shuffle, as is ``df`` if it is already ``clustered`` by partition.
        """
        if self.has_batch(batch):
            return
        is_sliced = (
            self._shared and partitions and all("/" in label for label in partitions)
        )
        if self.exists() and is_sliced:
            candidates, unaffected = split_by_bitmap(self.read(partitions), delete_keys)
            retained = filter_by_keys(candidates, delete_keys, "left_anti")
            clustered_df = (
                self._grouped(retained).unionByName(df)
                if clustered
                else self._grouped(retained.unionByName(df))
            )
            df = unaffected.unionByName(clustered_df)
            clustered = True
        elif self.exists():
            df = filter_by_keys(
                self.read(partitions), delete_keys, "left_anti"
            ).unionByName(df)
        self.commit(self.draft(df, clustered), partitions, batch, **metadata)

    def register(self, database: str, name: str, columns: Collection[str]) -> None:
        """Create or replace a catalog view over ``columns`` of the current version, with table and column comments."""
        version = self.version()
        fields = [field for field in self.read().schema if field.name in columns]
        comments = ", ".join(
            f"`{f.name}` COMMENT {_quote_sql_string(f.metadata.get('comment'))}"
            for f in fields
        )
        if version.folders:
            select_exprs = [f"`{f.name}`" for f in fields]
            files = f"parquet.`{self._folder.uri}/{{{','.join(version.folders)}}}`"
            source_sql = f"FROM {files} WHERE NOT {_build_slice_predicate(version.replaced, 'false')}"
        else:
            select_exprs = [
                f"NULL::{f.dataType.simpleString()} AS `{f.name}`" for f in fields
            ]
            source_sql = "WHERE false"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` ({comments}) COMMENT {_quote_sql_string(version.description)} "
            f"AS SELECT {', '.join(select_exprs)} {source_sql}"
        )

    def unused_folders(self) -> list[str]:
        """List the folders left by earlier versions and uncommitted writes, for a retention job to remove."""
        referenced = {name.split("/")[1] for name in self.version().folders}
        existing = self._folder.names_in("data") if self._folder.exists("data") else []
        return [
            f"{self.path}/data/{name}" for name in existing if name not in referenced
        ]

    def _latest_number(self) -> int:
        number, stride = self._latest.number, 1
        while stride:
            if self._folder.exists(_version_file_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _version_made_by(self, batch: str | None) -> int | None:
        if (
            batch is not None
            and batch not in self._latest.batches
            and self._folder.exists(_batch_file_path(batch))
        ):
            return self._folder.read_json(_batch_file_path(batch))
        return self._latest.batches.get(batch)

    def _gathered(
        self, folders: dict[str, list[str]], schema: dict
    ) -> dict[str, list[str]]:
        """Compact the appends of any subfolder that has reached ``MOST_ADDITIONS``, and return the updated folders."""
        by_subfolder = defaultdict(list)
        for name in folders:
            by_subfolder[name.partition("=")[2]].append(name)
        to_compact = {
            name: folders[name]
            for _, *appends in by_subfolder.values()
            if len(appends) >= MOST_ADDITIONS
            for name in appends
        }
        if not to_compact:
            return folders
        df = self.rows_of(
            Version(schema=schema, folders=to_compact),
            {label for labels in to_compact.values() for label in labels},
        )
        return {
            name: labels for name, labels in folders.items() if name not in to_compact
        } | self._write(df)

    def _by_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, self.partition_by.cast("string")).hint(
            "rebalance", _SLICE
        )

    def _grouped(self, df: DataFrame) -> DataFrame:
        return self._by_label(df).sortWithinPartitions(_SLICE).drop(_SLICE)

    def _labels_in(self, path: str) -> list[str]:
        slices = (
            self.spark.read.schema(f"{_SLICE} string")
            .parquet(path)
            .select(_SLICE)
            .distinct()
            .collect()
        )
        return sorted(row[0].partition(":")[2] for row in slices)

    def _write_as_read(self, df: DataFrame) -> dict[str, list[str]]:
        target = f"data/{uuid.uuid4().hex}/{_SUBFOLDER}={_MIXED}"
        path = f"{self.path}/{target}"
        sliced_df = df.withColumn(
            _SLICE,
            F.concat(F.lit(_slice(target, "")), self.partition_by.cast("string")),
        )
        sliced_df.write.parquet(path, compression=COMPRESSION)
        labels = self._labels_in(path)
        return {target: labels} if labels else {}

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        target = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{target}"
        if self.partition_by is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {target: [""]}
        if self._shared:
            labelled_df = self._by_label(df).withColumn(
                _SUBFOLDER, F.substring_index(_SLICE, "/", 1)
            )
            sliced_df = labelled_df.withColumn(
                _SLICE, F.concat(F.lit(_slice(target, "")), _SLICE)
            )
            # Sort by slice so that readers can skip unrelated partitions using Parquet statistics.
            sorted_df = sliced_df.sortWithinPartitions(_SUBFOLDER, _SLICE)
            sorted_df.write.partitionBy(_SUBFOLDER).parquet(
                path, compression=COMPRESSION
            )
            labels = self._labels_in(path)
        else:
            labelled_df = df.withColumn(
                _SUBFOLDER, F.substring_index(self.partition_by.cast("string"), "/", 1)
            )
            labelled_df.write.partitionBy(_SUBFOLDER).parquet(
                path, compression=COMPRESSION
            )
            labels = [
                name.partition("=")[2]
                for name in self._folder.names_in(target)
                if "=" in name
            ]
        folders = defaultdict(list)
        for label in labels:
            folders[f"{target}/{_SUBFOLDER}={label.partition('/')[0]}"].append(label)
        return dict(folders)


def _prune_folders(
    folders: dict[str, list[str]], partitions: set[str]
) -> dict[str, list[str]]:
    return {
        name: matched
        for name, labels in folders.items()
        if (matched := sorted(partitions.intersection(labels)))
    }


def _slice(folder: str, label: str) -> str:
    """Build the slice id that identifies one write's rows for one partition in a shared folder."""
    return f"{folder.split('/')[1][:12]}:{label}"


def _build_slice_predicate(folders: dict[str, list[str]], default: str) -> str:
    slices = [
        f"'{_slice(name, label)}'"
        for name, labels in folders.items()
        for label in labels
        if "/" in label or name.endswith(f"={_MIXED}")
    ]
    return f"{_SLICE} IN ({', '.join(slices)})" if slices else default


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _batch_file_path(batch: str) -> str:
    return f"batches/{hashlib.sha256(batch.encode()).hexdigest()}.json"


def _quote_sql_string(text: str | None) -> str:
    return "'" + (text or "").replace("\\", "\\\\").replace("'", "\\'") + "'"
