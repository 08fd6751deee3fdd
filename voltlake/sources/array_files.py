"""Splittable reader for arbitrarily large files that each contain one JSON array.

Each file is scanned in byte ranges. A task cannot tell whether its range starts inside a string, so it
reports the change in nesting depth and the shallowest comma for both cases. Cumulative sums over the file's
ranges then determine which case applies and which commas separate top-level elements. The file is split at
those commas. Once wrapped in brackets, every split of a valid file is a valid array, while an invalid file
has at least one invalid split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    expr,
    first,
    get,
    isnotnull,
    lead,
    lit,
    min_by,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from voltlake.functions.array_text import ERROR_STATUSES, OK, ArraySplitter, Element
from voltlake.operators.arrays import ELEMENT_TYPE
from voltlake.operators.extract import TAG_FIELD
from voltlake.sources.task_files import connect, file_size
from voltlake.storage.workspace import materialize, repartition_for_parallelism

RANGE_BYTES = 16 * 1024 * 1024

_SCAN_CASE_TYPE = pa.struct(
    {"rise": pa.int64(), "comma": pa.int64(), "comma_depth": pa.int64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_quotes": pa.int64(),
        "opens_object": pa.bool_(),
        "cases": pa.list_(_SCAN_CASE_TYPE),
    }
)
_ROW_TYPE = pa.struct(
    [
        ("status", pa.string()),
        ("n_docs", pa.int64()),
        ("pos", pa.int64()),
        *ELEMENT_TYPE,
    ]
)
_EMPTY_CONTAINER_PATTERN = re.compile(rb"\s*[\[{]\s*[\]}]\s*")


@dataclass(frozen=True)
class OpenedArrays:
    """The input ``files`` with ``n_bytes``, ``status`` and ``n_docs``, and the ``elements`` of the ``ok`` files.

    In order of precedence, the status is ``missing``, ``unreadable`` (invalid UTF-8 or a filesystem
    error), ``invalid_json``, ``not_array``, ``empty`` or ``ok``. Each element has its file's input
    columns, its array index ``pos`` and its JSON text ``doc``.
    """

    files: DataFrame
    elements: DataFrame


def open_arrays(
    root: str, files: DataFrame, path: Column, range_bytes: int = RANGE_BYTES
) -> OpenedArrays:
    """Read each of the distinct ``files`` once, at ``path`` under ``root``. A bad file does not fail the others."""
    file_columns = [name for name in files.columns if name != "n_bytes"]
    files = files.withColumn("_path", path)
    if "n_bytes" not in files.columns:
        files = repartition_for_parallelism(files).withColumn(
            "n_bytes", file_size(root, col("_path"))
        )
    splits = repartition_for_parallelism(
        _plan_file_splits(root, files, range_bytes).select(
            *file_columns, "n_bytes", "_path", "_start", "_end", "_in_object"
        )
    )
    schema = StructType([*splits.schema, *from_arrow_type(_ROW_TYPE)])
    rows = materialize(splits.mapInArrow(partial(_read_array_parts, root), schema))

    status_precedence = lit([*ERROR_STATUSES, OK])
    file_window = Window.partitionBy("_path")
    status = min_by("status", array_position(status_precedence, col("status"))).over(
        file_window
    )
    statuses = rows.where("status IS NOT NULL").withColumns(
        {
            "status": status,
            "n_docs": when(status == OK, F.sum("n_docs").over(file_window)).otherwise(
                0
            ),
            "_first_pos": F.sum("n_docs").over(file_window.orderBy("_start"))
            - col("n_docs"),
        }
    )
    # Only elements of files with multiple splits depend on the results of other tasks.
    is_whole_file = expr("_start = 0 AND _end IS NULL")
    valid_splits = statuses.where((col("status") == OK) & ~is_whole_file).select(
        "_path", "_start", "_first_pos"
    )
    element_rows = rows.where("status IS NULL").join(
        materialize(valid_splits), ["_path", "_start"], "left"
    )
    elements = element_rows.where(is_whole_file | isnotnull("_first_pos")).fillna(
        {"_first_pos": 0}
    )
    return OpenedArrays(
        statuses.where("_start = 0").select(
            *file_columns, "n_bytes", "status", "n_docs"
        ),
        elements.select(
            *file_columns, expr("int(_first_pos + pos) AS pos"), *Element._fields
        ),
    )


def _plan_file_splits(root: str, files: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per split with byte offsets ``_start`` and ``_end`` (null for a file's last split)."""

    def scan_ranges(paths: pa.Array, starts: pa.Array) -> pa.Array:
        filesystem, base = connect(root)
        ranges = zip(paths.to_pylist(), starts.to_pylist())
        return pa.array(
            [
                path and _survey(filesystem, f"{base}/{path}", offset, range_bytes)
                for path, offset in ranges
            ],
            _SCAN_RESULT_TYPE,
        )

    starts = expr(f"sequence(0L, greatest(n_bytes - 1, 0L), {range_bytes}L)")
    path_to_scan = when(col("n_bytes") > range_bytes, col("_path"))
    scan_result = arrow_udf(scan_ranges, from_arrow_type(_SCAN_RESULT_TYPE))(
        path_to_scan, "_range"
    )
    ordered_window = Window.partitionBy("_path").orderBy("_range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_string = (zeroifnull(F.sum("_survey.n_quotes").over(preceding_window)) % 2).cast(
        "int"
    )
    return (
        repartition_for_parallelism(files.withColumn("_range", explode(starts)))
        .withColumn("_survey", scan_result)
        .withColumn("_case", get("_survey.cases", in_string))
        .withColumn(
            "_in_object",
            first("_survey.opens_object", ignorenulls=True).over(file_window),
        )
        .withColumn(
            "_depth",
            F.sum("_case.rise").over(preceding_window) + col("_case.comma_depth"),
        )
        .where("_range = 0 OR _depth = 1")
        .withColumn("_start", expr("IF(_range = 0, 0, _case.comma + 1)"))
        .withColumn("_end", lead("_case.comma").over(ordered_window))
    )


def _find_unescaped_offset(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that is not preceded by a backslash."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, file.size())


def _survey(
    filesystem: pa.fs.FileSystem, path: str, offset: int, range_bytes: int
) -> tuple | None:
    try:
        with filesystem.open_input_file(path) as file:
            start = _find_unescaped_offset(file, offset)
            content = file.read_at(
                _find_unescaped_offset(file, offset + range_bytes) - start, start
            )
    except OSError:
        return None
    data = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    token_offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[data])
    tokens = data[token_offsets]
    n_quotes = np.cumsum(tokens == ord('"'))
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    cases = []
    for outside_string in (n_quotes % 2 == 0, n_quotes % 2 == 1):
        depth = np.cumsum(depth_deltas * outside_string)
        commas = np.flatnonzero((tokens == ord(",")) & outside_string)
        shallowest = commas[depth[commas].argmin()] if len(commas) else None
        comma = (
            (None, None)
            if shallowest is None
            else (start + token_offsets[shallowest], depth[shallowest])
        )
        cases.append((depth_deltas[outside_string].sum(), *comma))
    return (
        np.count_nonzero(tokens == ord('"')),
        tokens[0] == ord("{") if len(tokens) else None,
        cases,
    )


def _read_split(
    filesystem: pa.fs.FileSystem,
    path: str,
    start: int,
    end: int | None,
    in_object: bool | None,
) -> bytes:
    open_bracket, close_bracket = (b"{", b"}") if in_object else (b"[", b"]")
    with filesystem.open_input_file(path) as file:
        content = file.read_at((end or file.size()) - start, start)
    return b"".join(
        [open_bracket * (start > 0), content, close_bracket * (end is not None)]
    )


def _read_array_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each split, emit one row with its status and element count, and one null-status row per element."""
    (filesystem, base), splitter = connect(root), ArraySplitter(TAG_FIELD)

    def parse_split(
        path: str, start: int, end: int | None, in_object: bool | None
    ) -> tuple[str, list[Element]]:
        try:
            content = _read_split(filesystem, f"{base}/{path}", start, end, in_object)
        except OSError as error:
            return (
                "missing" if isinstance(error, FileNotFoundError) else "unreadable"
            ), []
        is_stray_comma = (start or end) and _EMPTY_CONTAINER_PATTERN.fullmatch(content)
        return ("invalid_json", []) if is_stray_comma else splitter.split(content)

    for batch in batches:
        rows, split_indices, n_chars = [], [], 0
        for index, split in enumerate(
            batch.select(["_path", "_start", "_end", "_in_object"]).to_pylist()
        ):
            status, elements = parse_split(*split.values())
            rows.append((status, len(elements), None, None, None, None))
            rows += [
                (None, None, pos, *element) for pos, element in enumerate(elements)
            ]
            split_indices += [index] * (len(elements) + 1)
            n_chars += sum(len(element.doc) for element in elements)
            if n_chars >= RANGE_BYTES // 2 or index == len(batch) - 1:
                parsed_batch = pa.RecordBatch.from_struct_array(
                    pa.array(rows, _ROW_TYPE)
                )
                names = batch.schema.names + parsed_batch.schema.names
                yield pa.record_batch(
                    batch.take(split_indices).columns + parsed_batch.columns, names
                )
                rows, split_indices, n_chars = [], [], 0
