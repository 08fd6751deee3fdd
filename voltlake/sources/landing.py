"""The landing zone: one JSON array file per fetched page, at ``<page_no>/pois_<CC>.json``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, when

from voltlake.functions.names import country_file_name, country_from_file_name
from voltlake.sources.array_files import OpenedArrays, open_arrays
from voltlake.sources.tables import read_table
from voltlake.sources.task_files import connect, entries, file_size, resolve_shared_uri
from voltlake.storage.filesystem import SharedPath
from voltlake.storage.workspace import repartition_for_parallelism

FILE_KEY = ("file_name", "page_no")

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,199}\z"


class LandingZone:
    """Reads and writes landing files under ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = resolve_shared_uri(spark, root)
        SharedPath(spark, root).make_folder()

    def listing(self) -> DataFrame:
        """Return each file's ``file_name``, ``page_no`` and ``n_bytes``. Page directories are listed in parallel."""
        pages = entries(self.spark, self.root).filter(
            "n_bytes IS NULL AND name = string(try_cast(name AS BIGINT))"
        )
        files = entries(self.spark, self.root, pages.select("name")).filter(
            "n_bytes IS NOT NULL"
        )
        return files.selectExpr(
            "name AS file_name", "bigint(folder) AS page_no", "n_bytes"
        )

    def country_files(self) -> DataFrame:
        """List the files named exactly ``pois_CC.json``, with the country code ``CC`` as their ``tag``."""
        return (
            self.listing()
            .withColumn("tag", country_from_file_name("file_name"))
            .filter("tag IS NOT NULL")
        )

    def open(self, files: DataFrame) -> OpenedArrays:
        """Read the files identified by ``file_name`` and ``page_no`` as JSON arrays."""
        return open_arrays(self.root, files, _relative_path())

    def with_landed(self, pages: DataFrame) -> DataFrame:
        """Add a ``landed`` flag: whether a file, valid or not, exists for the page (``source_key``, ``page_no``)."""
        files = repartition_for_parallelism(pages).withColumn(
            "file_name", country_file_name("source_key")
        )
        return files.withColumn(
            "landed", file_size(self.root, _relative_path()).isNotNull()
        ).drop("file_name")

    def write(self, files: DataFrame) -> int:
        """Write each row's ``content`` to a file and return the number of files created.

        Each write is atomic and existing files are skipped, so tasks are safe to retry.
        """
        payloads = repartition_for_parallelism(
            files.filter("content IS NOT NULL")
        ).select(_relative_path().alias("path"), "content")
        counts = payloads.mapInArrow(partial(_write_files, self.root), "n_files bigint")
        return counts.agg(F.sum("n_files")).first()[0] or 0


def restore_landing_zone(
    spark: SparkSession, data_dir: str, work_dir: str
) -> LandingZone:
    """Restore a job's landing zone from the files archived in the ``landing_files`` table."""
    zone = LandingZone(spark, f"{work_dir}/landing")
    zone.write(read_table(spark, data_dir, "landing_files"))
    return zone


def _relative_path() -> Column:
    """Build a file's relative path, hashing names that a filesystem might reject or that risk path traversal."""
    name = col("file_name")
    safe_name = when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        concat(lit("~"), sha2(name, 256))
    )
    return concat_ws("/", "page_no", safe_name)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = connect(root)
    n_files = sum(
        _write_file(filesystem, f"{base}/{path.as_py()}", content.as_buffer())
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
    )
    yield pa.record_batch({"n_files": pa.array([n_files], pa.int64())})


def _write_file(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> bool:
    if filesystem.get_file_info(path).is_file:
        return False
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    return True
