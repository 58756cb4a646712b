"""The 15 standard migration checks, covering five data quality dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybridge.model import MASTER_TABLES, MATERIAL_TYPES, PROCUREMENT_TYPES
from tallybridge.operators.checks import Check, score
from tallybridge.operators.rules import (
    ExistsIn,
    InDomain,
    Matches,
    NotBlank,
    Positive,
    RowRule,
    TrimmedLength,
    Unique,
)
from tallybridge.sources.inputs import Inputs

COMPLETENESS = "Completeness"
VALIDITY = "Validity"
UNIQUENESS = "Uniqueness"
INTEGRITY = "Referential Integrity"
CONSISTENCY = "Consistency"

_MATNR = ("matnr",)

PRESENT_IN_TARGET = Check(
    CONSISTENCY,
    "Source MARA rows present in target",
    "MARA",
    ExistsIn("src_mara", _MATNR, "mara"),
)
WEIGHT_MATCHES = Check(
    CONSISTENCY,
    "MARA.NTGEW matches source",
    "MARA",
    Matches("mara", _MATNR, "src_mara", "ntgew"),
)

# Dashboards and the run history identify checks by these names.
STANDARD_CHECKS = (
    Check(COMPLETENESS, "MARA.MTART not null", "MARA", NotBlank("mara", "mtart")),
    Check(COMPLETENESS, "MARA.MEINS not null", "MARA", NotBlank("mara", "meins")),
    Check(COMPLETENESS, "MAKT.MAKTX not null", "MAKT", NotBlank("makt", "maktx")),
    Check(COMPLETENESS, "KNA1.NAME1 not null", "KNA1", NotBlank("kna1", "name1")),
    Check(
        VALIDITY,
        "MARA.MTART in allowed material types",
        "MARA",
        InDomain("mara", "mtart", MATERIAL_TYPES),
    ),
    Check(VALIDITY, "MARA.NTGEW positive number", "MARA", Positive("mara", "ntgew")),
    Check(
        VALIDITY,
        "MARC.BESKZ in (E,F,X)",
        "MARC",
        InDomain("marc", "beskz", PROCUREMENT_TYPES),
    ),
    Check(
        VALIDITY,
        "KNA1.LAND1 is 2-char ISO code",
        "KNA1",
        TrimmedLength("kna1", "land1", 2),
    ),
    Check(UNIQUENESS, "MARA.MATNR unique", "MARA", Unique("mara", _MATNR)),
    Check(
        UNIQUENESS,
        "MAKT (MATNR,SPRAS) unique",
        "MAKT",
        Unique("makt", ("matnr", "spras")),
    ),
    Check(UNIQUENESS, "KNA1.KUNNR unique", "KNA1", Unique("kna1", ("kunnr",))),
    Check(
        INTEGRITY, "MAKT.MATNR exists in MARA", "MAKT", ExistsIn("makt", _MATNR, "mara")
    ),
    Check(
        INTEGRITY, "MARC.MATNR exists in MARA", "MARC", ExistsIn("marc", _MATNR, "mara")
    ),
    PRESENT_IN_TARGET,
    WEIGHT_MATCHES,
)

ROW_CHECKS = tuple(
    check for check in STANDARD_CHECKS if isinstance(check.rule, RowRule)
)


def get_row_checks(table_name: str) -> list[Check]:
    """Return the completeness and validity checks for a target table."""
    return [check for check in ROW_CHECKS if check.rule.table == table_name]


MATERIAL_CHECKS = tuple(get_row_checks("mara"))


def score_inputs(
    inputs: Inputs, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return scorecard rows for checks on source or target tables, parsing weights as numbers."""
    required_tables = {name for check in checks for name in check.rule.tables()}
    return score(
        checks,
        {t.name: inputs.typed(t) for t in MASTER_TABLES if t.name in required_tables},
    )
