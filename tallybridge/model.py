"""Table definitions for a master-data migration: declared schemas, keys and code lists.

The storage layer enforces none of these constraints. Any column can be null and any key can be
duplicated; the library is responsible for detecting such violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed codes for the material type (mtart) and the procurement type (beskz).
MATERIAL_TYPES = ("FERT", "HALB", "ROH", "HAWA", "DIEN", "VERP")
PROCUREMENT_TYPES = ("E", "F", "X")

# Declared length of every string column, in code points.
DECLARED_LENGTHS = {
    "matnr": 18,
    "mtart": 4,
    "mbrsh": 1,
    "matkl": 9,
    "meins": 3,
    "ntgew": 20,
    "ersda": 10,
    "spras": 2,
    "maktx": 40,
    "werks": 4,
    "dismm": 2,
    "beskz": 1,
    "kunnr": 10,
    "name1": 50,
    "land1": 3,
    "ort01": 35,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with its declared schema and unenforced primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        """The display name used in reports."""
        return self.name.upper()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == StringType()]


def declare_table(name: str, columns: str, key: str = "", **types: DataType) -> Table:
    """Declare a table from space-separated column names, typed as string unless in ``types``."""
    fields = [StructField(c, types.get(c, StringType())) for c in columns.split()]
    return Table(name, StructType(fields), tuple(key.split()))


def _declare_source_extract(target: Table) -> Table:
    """Declare a source extract with the target's columns, all as raw strings."""
    return declare_table(
        f"src_{target.name}", " ".join(target.columns), " ".join(target.key)
    )


_MATERIAL_COLUMNS = "matnr mtart mbrsh matkl meins ntgew ersda"

MARA = declare_table("mara", _MATERIAL_COLUMNS, "matnr", ntgew=DoubleType())
MAKT = declare_table("makt", "matnr spras maktx", "matnr spras")
MARC = declare_table("marc", "matnr werks dismm beskz", "matnr werks")
KNA1 = declare_table("kna1", "kunnr name1 land1 ort01", "kunnr")

SRC_MARA = _declare_source_extract(MARA)
SRC_MAKT = _declare_source_extract(MAKT)
SRC_MARC = _declare_source_extract(MARC)
SRC_KNA1 = _declare_source_extract(KNA1)

TARGETS = (MARA, MAKT, MARC, KNA1)
SOURCES = (SRC_MARA, SRC_MAKT, SRC_MARC, SRC_KNA1)
MASTER_TABLES = SOURCES + TARGETS
SOURCE_OF = dict(zip(TARGETS, SOURCES))

EXTRACT_LINES = declare_table(
    "extract_lines",
    "file_name line_no table_name line",
    "file_name line_no",
    line_no=IntegerType(),
)

SRC_MARA_CHANGES = declare_table(
    "src_mara_changes",
    f"change_id op {_MATERIAL_COLUMNS} changed_at received_at",
    "change_id",
    change_id=LongType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
)

MARA_CHANGES = declare_table(
    "mara_changes",
    f"change_id src_change_id op {_MATERIAL_COLUMNS} changed_at received_at",
    "change_id",
    change_id=LongType(),
    src_change_id=LongType(),
    ntgew=DoubleType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
)

DQ_RULES = declare_table(
    "dq_rules",
    "rule_id dimension check_name table_name kind column_names allowed_values char_count"
    " parent_table",
    "rule_id",
    rule_id=LongType(),
    column_names=ArrayType(StringType()),
    allowed_values=ArrayType(StringType()),
    char_count=IntegerType(),
)
