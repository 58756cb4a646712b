"""DuckDB reference queries for the end-to-end pipeline."""

from tallybridge.plans.merge.sql import REPAIRED_TARGET
from tallybridge.plans.quality.sql import DIMENSION_ROLLUP, OVERALL_SCORE, SCORECARD
from tallybridge.plans.reconcile.sql import (
    MISSING_MATERIALS,
    ROW_COUNTS,
    WEIGHT_MISMATCHES,
)
from tallybridge.plans.sql import TEXT_COLUMNS, quality_band, union

HEADLINE_METRICS = f"""
SELECT 'Overall quality' AS label, overall_quality_pct AS value, {quality_band("value")} AS band
FROM ({OVERALL_SCORE})
UNION ALL
SELECT 'Missing in target', count(*), if(count(*) > 0, 'bad', 'ok') FROM ({MISSING_MATERIALS})
UNION ALL
SELECT 'Value mismatches', count(*), if(count(*) > 0, 'bad', 'ok') FROM ({WEIGHT_MISMATCHES})
UNION ALL
SELECT 'Checks run', count(*), 'ok' FROM ({SCORECARD})"""

_DATASETS = {
    **{table: f"FROM {table}" for table in dict(TEXT_COLUMNS)},
    "checks": SCORECARD,
    "dimensions": DIMENSION_ROLLUP,
    "overall": OVERALL_SCORE,
    "rowcounts": ROW_COUNTS,
    "missing": MISSING_MATERIALS,
    "mismatches": WEIGHT_MISMATCHES,
}

PUBLISHED_ROW_COUNTS = union(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({query})"
    for name, query in _DATASETS.items()
)

SCORES_BEFORE_AND_AFTER_REPAIR = f"""
WITH repaired AS ({REPAIRED_TARGET})
SELECT 'loaded' AS run_name, * FROM ({SCORECARD})
UNION ALL
SELECT 'repaired', * FROM (WITH mara AS (FROM repaired) FROM ({SCORECARD}))"""
