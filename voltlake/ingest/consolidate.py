"""Consolidate the landing zone's country files into one dataset of country-tagged documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voltlake.functions.array_text import OK
from voltlake.ingest.reporting import warn_about
from voltlake.operators import arrays
from voltlake.operators.extract import mark_well_formed
from voltlake.operators.ranking import Precedence
from voltlake.schemas import Table, columns
from voltlake.sources.landing import FILE_KEY, LandingZone
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import run_concurrently

FILE_REPORT = "file_report"
FILE_STATUS_COLUMNS = (*FILE_KEY, "status", "n_docs")

# Stored as JSON Lines with ``doc`` as a nested object, which is read back as a string.
CONSOLIDATED = Table(
    "consolidated",
    columns(
        file_name="string", page_no="long", pos="integer", tag="string", doc="string"
    ),
    embedded="doc",
)
FILE_ORDER = Precedence(lowest=("tag", "page_no", "pos"))


def tag_documents(elements: DataFrame, *origin_columns: str) -> DataFrame:
    """Filter array elements to JSON objects and overwrite their country tag with the file's ``tag``."""
    objects = elements.filter(arrays.is_object())
    return mark_well_formed(
        objects.select(
            *origin_columns,
            "pos",
            "tag",
            arrays.tag_with_country_code(col("tag")).alias("doc"),
        )
    )


def stage_file_report(
    warehouse: Warehouse, files: DataFrame, name: str = FILE_REPORT
) -> StagedWrite:
    """Stage a status report for all opened files and log a warning for skipped ones."""
    report = warehouse.stage(name, files)
    warn_about(report.rows, "status", "files passed over", OK)
    return report


def consolidate(warehouse: Warehouse, landing_zone: LandingZone) -> DataFrame:
    """Overwrite the consolidated dataset with the landing zone's documents and return the source DataFrame.

    Files that are not UTF-8 JSON arrays are skipped; ``file_report`` records the status of each file.
    """
    array_files = landing_zone.open(landing_zone.country_files())
    documents = tag_documents(array_files.elements, *FILE_KEY)
    staged = run_concurrently(
        warehouse.spark,
        partial(warehouse.stage, CONSOLIDATED, documents),
        partial(
            stage_file_report, warehouse, array_files.files.select(*FILE_STATUS_COLUMNS)
        ),
    )
    warehouse.commit(replacements=staged)
    return documents
