"""DuckDB SQL equivalents of the `positions` queries that are exact and do not require move replay."""

from plyworks.queries.labels_sql import with_boards_sql
from plyworks.queries.monthly_sql import MERGED_HISTORY, MERGED_STATS_AGGREGATES


def _material_sql(piece_symbols: str) -> str:
    return (
        "upper("
        + " || ".join(
            f"regexp_replace(board, '[^{symbol}]', '', 'g')" for symbol in piece_symbols
        )
        + ")"
    )


TOP_POSITIONS = f"""
SELECT (row_number() OVER (ORDER BY total DESC, position))::INT AS place, * FROM ({MERGED_HISTORY}) QUALIFY place <= 5
"""

MATERIAL_OUTCOMES = f"""
SELECT {_material_sql("KQRBNP")} AS white_men, {_material_sql("kqrbnp")} AS black_men, count(DISTINCT position) AS positions, {MERGED_STATS_AGGREGATES}
FROM ({with_boards_sql("FROM stats_history")}) WHERE board IS NOT NULL GROUP BY white_men, black_men
"""

POSITION_TRENDS = """
WITH monthly AS (
    SELECT position, month_key, sum(total) AS played, sum(result * total) AS points FROM stats_history GROUP BY ALL
)
SELECT position, month_key, played::BIGINT AS total, points / nullif(played, 0) AS result,
       played / nullif(sum(played) OVER (PARTITION BY month_key), 0) AS share,
       (sum(played) OVER so_far)::BIGINT AS running_total,
       sum(points) OVER so_far / nullif(sum(played) OVER so_far, 0) AS running_result
FROM monthly
WINDOW so_far AS (PARTITION BY position ORDER BY month_key)
QUALIFY sum(played) OVER (PARTITION BY position) > 10
"""

POSITION_GROWTH = """
WITH as_of AS (
    SELECT calendar.month_key, position, sum(total) AS total,
           min(stats.month_key) AS first_seen, max(stats.month_key) AS last_seen
    FROM (SELECT DISTINCT month_key FROM stats_history) AS calendar
    JOIN stats_history AS stats ON stats.month_key <= calendar.month_key
    GROUP BY ALL
)
SELECT month_key, count(*) FILTER (last_seen = month_key) AS positions,
       count(*) FILTER (first_seen = month_key) AS new_positions, count(*) AS known_positions,
       count(*) FILTER (total > 10) AS frequent_positions
FROM as_of GROUP BY month_key
"""
