"""Direct file listing and access from Spark tasks.

Spark's built-in file sources skip zero-byte files, fail on missing or unreadable ones, and offer no
control over output file names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_schema

from voltlake.session import runs_locally
from voltlake.storage.filesystem import SharedPath
from voltlake.storage.workspace import get_shared_root, repartition_for_parallelism

SHARED_MOUNT_SETTING = "spark.voltlake.sharedMount"

_LISTING_SCHEMA = pa.schema(
    {"folder": pa.string(), "name": pa.string(), "n_bytes": pa.int64()}
)


def resolve_shared_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a URI. On a cluster, a local path must be under the shared root or configured mount."""
    uri = SharedPath(spark, path).uri()
    if uri.startswith("file:") and not runs_locally(spark):
        mounts = filter(
            None, (get_shared_root(spark), spark.conf.get(SHARED_MOUNT_SETTING, None))
        )
        if not any(
            f"{uri}/".startswith(f"{SharedPath(spark, mount).uri().rstrip('/')}/")
            for mount in mounts
        ):
            raise ValueError(
                f"{uri} is local to each machine; if it is a shared mount, set {SHARED_MOUNT_SETTING}"
            )
    return uri


def connect(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))


def entries(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """List ``root``, or the given ``folders`` under it, as ``folder``, ``name`` and ``n_bytes`` (null for non-files)."""
    folders = (
        spark.range(1, numPartitions=1).select(lit(""))
        if folders is None
        else repartition_for_parallelism(folders)
    )
    return folders.toDF("folder").mapInArrow(
        partial(_list_folders, root), from_arrow_schema(_LISTING_SCHEMA)
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = connect(root)
    for batch in batches:
        records = [
            {
                "folder": folder,
                "name": info.base_name,
                "n_bytes": info.size if info.is_file else None,
            }
            for folder in batch["folder"].to_pylist()
            for info in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
            )
            if not info.base_name.startswith(".")
        ]
        yield pa.RecordBatch.from_pylist(records, _LISTING_SCHEMA)


def file_size(root: str, path: Column) -> Column:
    """Return the size in bytes of the file at ``path`` under ``root``, or null if it is missing or inaccessible."""

    def get_file_sizes(paths: pa.Array) -> pa.Array:
        filesystem, base_path = connect(root)
        return pa.array(
            [
                _get_file_size(filesystem, f"{base_path}/{path}")
                for path in paths.to_pylist()
            ],
            pa.int64(),
        )

    return arrow_udf(get_file_sizes, "long").asNondeterministic()(path)


def _get_file_size(filesystem: fs.FileSystem, path: str) -> int | None:
    try:
        info = filesystem.get_file_info(path)
    except OSError:
        return None
    return info.size if info.is_file else None
