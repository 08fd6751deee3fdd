"""Table metadata and the schemas of the site and connection tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType


def columns(**types: str) -> StructType:
    """Build a schema from ``name="type"`` pairs. Unlike parsing DDL, this needs no active Spark session."""
    schema = StructType()
    for name, data_type in types.items():
        schema.add(name, data_type)
    return schema


@dataclass(frozen=True)
class Table:
    """The schema and load metadata of a target table.

    Attributes:
        key: the merge key columns used to match incoming rows; empty for append-only tables.
        serial: a surrogate ID column that loads populate for new keys.
        foreign_digests: whether some ``payload_hash`` values were computed by another loader, in
            which case a hash mismatch does not prove that the content changed.
        format: the Spark file format of the table's data.
        embedded: if set, files are JSON Lines with this column embedded verbatim as JSON. Must be the last column.
        last_serial: an upper bound on all surrogate IDs ever issued (high-water mark), if known.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    serial: str | None = None
    foreign_digests: bool = False
    format: str = "parquet"
    embedded: str | None = None
    last_serial: int | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def identity(self) -> list[str]:
        """The columns that identify a row. With a surrogate ID, legacy rows may have duplicate or null keys."""
        return [self.serial] if self.serial else list(self.key)

    def adding(self, extra_fields: StructType) -> Table:
        return replace(self, schema=StructType([*self.schema, *extra_fields]))

    def dropping(self, *names: str) -> Table:
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name not in names]
            ),
        )


MAX_COUNTRY_LENGTH = 2

_METADATA_COLUMNS = columns(
    raw_json="string",
    created_at="timestamp_ntz",
    updated_at="timestamp_ntz",
    payload_hash="string",
)

SITES = Table(
    "pois",
    columns(
        poi_uuid="string",
        country_code="string",
        title="string",
        latitude="double",
        longitude="double",
    ),
    key=("poi_uuid",),
).adding(_METADATA_COLUMNS)

CONNECTIONS = Table(
    "connections",
    columns(
        id="long",
        poi_uuid="string",
        connection_id="long",
        connection_type="string",
        power_kw="double",
        voltage="integer",
        amperage="integer",
    ),
    key=("poi_uuid", "connection_id"),
    serial="id",
).adding(_METADATA_COLUMNS)

SITE_VALUE_COLUMNS = ("country_code", "title", "latitude", "longitude")
CONNECTION_VALUE_COLUMNS = ("connection_type", "power_kw", "voltage", "amperage")
