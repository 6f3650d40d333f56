"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

``DISTINCT_READINGS`` is a CTE: one row per reading with NaN turned into null.
"""

READING_COLUMNS_SQL = """reading_id, source_id, date_str, received_at,
    CASE WHEN isnan(value_a) THEN NULL ELSE value_a END AS value_a,
    CASE WHEN isnan(value_b) THEN NULL ELSE value_b END AS value_b,
    CASE WHEN isnan(value_c) THEN NULL ELSE value_c END AS value_c,
    CASE WHEN isnan(value_d) THEN NULL ELSE value_d END AS value_d,
    CASE WHEN isnan(value_e) THEN NULL ELSE value_e END AS value_e,
    category_a, category_b, category_c, status, quantity, score, priority, is_flagged, note"""

DISTINCT_READINGS = f"""WITH r AS (SELECT DISTINCT {READING_COLUMNS_SQL} FROM readings)
"""

# Feed order position of every distinct reading.
POSITIONED_READINGS = (
    DISTINCT_READINGS
    + """, p AS (SELECT *, (row_number() OVER (ORDER BY date_str, reading_id) - 1)::BIGINT AS row_id FROM r)
"""
)
