"""DuckDB SQL equivalents of the `popularity` feature preparation queries."""

from tracklake.queries.inputs_sql import SILVER, format_per_feature

FEATURE_PROJECTION = f"""
WITH {SILVER} SELECT id, {format_per_feature("{f}")}, explicit, duration_ms, popularity FROM silver
"""

FILL_MISSING = f"""
SELECT id, coalesce(COLUMNS(* EXCLUDE (id, popularity))::DOUBLE, 0), popularity
FROM ({FEATURE_PROJECTION})
"""
