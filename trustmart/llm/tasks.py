"""Helpers for running vectorised Python in Spark tasks and writing intermediate results to the shared workspace."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.llm.arrays import lengths_to_offsets, run_offsets
from trustmart.session import new_workspace_path

# Target chunk size. Kept small because processing a text takes dozens of times its size in memory.
CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is installed only on the driver."""
    with _distribution_lock:
        if spark.sparkContext.applicationId in _distributed_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, zip_path = _resolve_hadoop_path(spark, f"{new_workspace_path(spark)}.zip")
        stream = fs.create(zip_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
        _distributed_app_ids.add(spark.sparkContext.applicationId)


def chunk_bounds(
    *columns: pa.Array, size: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    """Return row ranges for evenly sized chunks of about ``size`` bytes or list items. Rows are never split."""
    lengths = [
        pc.list_value_length(c) if pa.types.is_list(c.type) else pc.binary_length(c)
        for c in columns
    ]
    row_overhead = 64
    offsets = lengths_to_offsets(
        sum(pc.fill_null(length, 0).to_numpy() for length in lengths) + row_overhead
    )
    split_points = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / size) + 1)
    return pairwise(sorted(set(np.searchsorted(offsets, split_points).tolist())))


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to its input in chunks of bounded size."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in chunk_bounds(batch):
                yield func(batch[start:end])

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing) + 1)
        if (name := f"_{prefix}_{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns of the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: nested[name][field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def shard_count(
    spark: SparkSession, num_entries: int, entries_per_shard: int = 1 << 20
) -> int:
    """Choose a shard count so that each shard fits in a task and, unless the input is tiny, every core is used."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(16 * num_entries / entries_per_shard),
    )
    return max(1, parallelism, math.ceil(num_entries / entries_per_shard))


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the indices at which it occurs."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_offsets(shard_ids[order])):
        yield int(shard_ids[order[start]]), order[start:end]


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage to survive executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    path = path or new_workspace_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large temporary table with :func:`stored` and delete it when the context exits."""
    path = new_workspace_path(df.sparkSession)
    try:
        yield stored(df, path)
    finally:
        fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)
