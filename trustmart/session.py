"""SparkSession setup for the CLI, and helpers for the working directory shared by jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COMPRESSION = "zstd"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Many jobs in a run reuse the staging plans; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("trustmart")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def _parse_bytes(size: str, default_unit: str) -> int:
    number, unit = re.match(r"(-?\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for a table of measured size; negative if broadcasts are disabled.

    Spark's own threshold is conservative because it is compared with estimates from compressed files. A measured table
    may be 16 times as large, capped at 1/16 of the driver or executor memory, whichever is smaller.
    """
    conf = spark.sparkContext.getConf()
    heap_sizes = [
        _parse_bytes(conf.get(f"spark.{role}.memory", "1g"), "m")
        for role in ("driver", "executor")
    ]
    return min(
        16 * _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), "b"),
        min(heap_sizes) // 16,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="trustmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return f"{get_shared_dir(spark)}/trustmart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to enable column pruning and accurate size statistics for joins."""
    path = f"{get_shared_dir(df.sparkSession)}/trustmart-scratch/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently, so that small jobs can use executors left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
