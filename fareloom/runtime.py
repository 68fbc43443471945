"""Shared scratch space, size checks and other helpers for running multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, Concatenate

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.folders import Folder
from fareloom.functions.numeric import quoted

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a DataFrame has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's size thresholds apply to on-disk size. The decoded size must also be within this multiple of the threshold.
TYPICAL_COMPRESSION_RATIO = 4
# Hex keys dominate the size of keyed tables. Spark's default codec cannot compress them, while zstd halves them.
PARQUET_CODEC = "zstd"

_scope_path: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that the session names in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fareloom-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a shared folder scoped to the enclosing `scratch_scope`, or to the application if there is none."""
    scope_path = _scope_path.get()
    return (
        Folder(spark, scope_path) if scope_path else get_checkpoint_folder(spark)
    ).new_temporary(purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. DataFrames that read them must not outlive it."""
    with get_checkpoint_folder(spark).temporary("scope") as scope_folder:
        token = _scope_path.set(scope_folder.path)
        try:
            yield
        finally:
            _scope_path.reset(token)


def in_scratch_scope[**P, T](
    job: Callable[Concatenate[DataFrame, P], T],
) -> Callable[Concatenate[DataFrame, P], T]:
    """Wrap a job in a `scratch_scope`. It must take a DataFrame first, and its result must not read scratch tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> T:
        with scratch_scope(rows.sparkSession):
            return job(rows, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared Parquet storage and read it back, so the result is stable even after executor loss."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    spark = rows.sparkSession
    path = (folder / "data").path
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and suits large binary values."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize `rows` bucketed by `keys`, so later joins on those keys do not shuffle this side."""
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    path = (create_scratch_folder(spark, "rows") / "data").path
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, path=path, compression=PARQUET_CODEC)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog entry, which can be dropped once the DataFrame is resolved.
        spark.sql(f"DROP TABLE {table_name}")


def list_input_files(rows: DataFrame) -> list[str]:
    """Return `DataFrame.inputFiles` using a single JVM call instead of one per file."""
    lines = (
        getattr(rows.sparkSession._jvm, "scala.Predef")
        .genericWrapArray(rows._jdf.inputFiles())
        .mkString("\n")
    )
    return lines.split("\n") if lines else []


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the inputs of `rows`. Spark reports a very large value if it is unknown."""
    return sum(map(_estimate_stored_bytes, _get_leaf_relations(rows)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether everything that `rows` reads is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _is_within_size_limit(
        rows, rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input of `rows` satisfies `is_broadcastable` and is too small for Spark to split on read."""
    sql_conf = rows.sparkSession._jconf
    return _is_within_size_limit(
        rows,
        min(sql_conf.autoBroadcastJoinThreshold(), sql_conf.filesOpenCostInBytes()),
    )


def _is_within_size_limit(rows: DataFrame, limit: int) -> bool:
    """Check the stored size and then the decoded size, since a small file can hold millions of rows."""
    sources = _get_leaf_relations(rows)
    if sum(map(_estimate_stored_bytes, sources)) > limit:
        return False
    return (
        sum(_estimate_decoded_bytes(rows.sparkSession, source) for source in sources)
        <= TYPICAL_COMPRESSION_RATIO * limit
    )


def _get_leaf_relations(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _estimate_stored_bytes(source) -> int:
    return int(str(source.stats().sizeInBytes()))


def _estimate_decoded_bytes(spark: SparkSession, source) -> int:
    """Estimate the decoded size as the sum of row widths. For non-file sources, Spark's statistics already give this."""
    if source.nodeName() != "LogicalRelation":
        return _estimate_stored_bytes(source)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    source_df = DataFrame(dataset_class.ofRows(spark._jsparkSession, source), spark)
    width_exprs = ["0L"]
    for name, dtype in source_df.dtypes:
        if dtype in ("string", "binary"):
            width_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        else:
            width_exprs.append(
                f"coalesce(octet_length(string({quoted(name)})), 0)"
                if "<" in dtype
                else "8"
            )
    return (
        source_df.coalesce(1)
        .selectExpr(f"coalesce(sum({' + '.join(width_exprs)}), 0)")
        .collect()[0][0]
    )


def repartition_small_input(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Repartition an input whose files are too small to split, to parallelize expensive per-row work.

    Larger inputs already have enough partitions and are returned without a shuffle.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, at_most or n_cores)
    if (
        rows.isStreaming
        or estimate_input_bytes(rows)
        > n_partitions * spark._jconf.filesOpenCostInBytes()
    ):
        return rows
    return rows.repartition(n_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, which gives it a known size and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within the block and restore the changed ones on exit."""
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
