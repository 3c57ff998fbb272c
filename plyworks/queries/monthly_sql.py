"""DuckDB SQL equivalents of the `monthly` queries that do not require move replay."""

MERGED_STATS_AGGREGATES = (
    "sum(total)::BIGINT AS total, sum(result * total) / nullif(sum(total), 0) AS result"
)

MERGED_HISTORY = (
    f"SELECT position, {MERGED_STATS_AGGREGATES} FROM stats_history GROUP BY position"
)

MERGED_SELECTED_MONTHS = f"""
SELECT position, {MERGED_STATS_AGGREGATES}, count(DISTINCT month_key)::INT AS months
FROM stats_history WHERE month_key BETWEEN '2024-01' AND '2024-08' GROUP BY position
"""
