"""DuckDB SQL for the final output of the streaming jobs that do not require game replay."""

from plyworks.queries.games_sql import game_metadata_sql, game_tags_sql
from plyworks.queries.labels_sql import LABELLED_RECORDS
from plyworks.queries.monthly_sql import MERGED_STATS_AGGREGATES
from plyworks.queries.players_sql import OUTCOME_AGGREGATES, player_games_sql
from plyworks.queries.scoring_sql import with_scores_sql

FIRST_COPIES = """
SELECT uuid, pgn, month_key, landed_at FROM raw_games WHERE uuid IS NOT NULL AND pgn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY landed_at, pgn DESC, month_key) = 1
"""

_ENDED_GAMES = f"""
WITH ends AS (
    SELECT uuid, max(tag_value) FILTER (tag = 'EndDate') || 'T' || max(tag_value) FILTER (tag = 'EndTime') AS written,
           try_strptime(written, '%Y.%m.%dT%H:%M:%S') AS ended
    FROM ({game_tags_sql(FIRST_COPIES)}) GROUP BY uuid
)
SELECT * FROM ({game_metadata_sql(FIRST_COPIES)}) JOIN ends USING (uuid) JOIN ({FIRST_COPIES}) USING (uuid)
WHERE strftime(ended, '%Y.%m.%dT%H:%M:%S') = written
"""

DAILY_RESULTS = f"""
SELECT ended::DATE AS end_date, {OUTCOME_AGGREGATES},
       count(*) FILTER (epoch_us(landed_at) > epoch_us(ended + INTERVAL 24 HOURS)) AS late_games
FROM ({_ENDED_GAMES}) GROUP BY end_date
"""

PLAYER_SESSIONS = f"""
WITH marked AS (
    SELECT *, ended > lag(ended) OVER (PARTITION BY player ORDER BY ended) + INTERVAL 30 MINUTES AS rested
    FROM ({player_games_sql(_ENDED_GAMES)})
)
SELECT player, to_timestamp(epoch(min(ended))) AS first_end, to_timestamp(epoch(max(ended))) AS last_end,
       count(*) AS games, count(*) FILTER (result = side) AS wins, count(*) FILTER (result = -side) AS losses
FROM (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY player ORDER BY ended) AS sitting FROM marked)
GROUP BY player, sitting
"""

MERGED_DELIVERIES = f"""
SELECT position, {MERGED_STATS_AGGREGATES}, min(batch_id) FILTER (so_far > 10) AS frequent_since_batch
FROM (SELECT *, sum(total) OVER (PARTITION BY position ORDER BY batch_id) AS so_far FROM stats_history)
GROUP BY position
"""

SCORED_RECORDS = f"SELECT file_id, record_no, score, score - result AS error FROM ({with_scores_sql(LABELLED_RECORDS)})"
