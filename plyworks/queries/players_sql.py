"""DuckDB SQL equivalents of the `players` queries that do not require move replay or iteration."""

from plyworks.operators.roster import TITLES
from plyworks.queries.collection_sql import TITLE_HOLDERS, normalize_name_sql
from plyworks.queries.games_sql import DISTINCT_GAMES, GAME_METADATA

OUTCOME_AGGREGATES = """
count(*) AS games, count(*) FILTER (result = 1) AS white_wins, count(*) FILTER (result = 0) AS draws,
count(*) FILTER (result = -1) AS black_wins
"""


def player_games_sql(metadata_query: str) -> str:
    """Build SQL that unpivots each game to one row per named `player`, with `side` 1 for White and -1 for Black."""
    return f"""
SELECT * FROM (
    SELECT *, unnest([{normalize_name_sql("white")}, {normalize_name_sql("black")}]) AS player, unnest([1, -1]) AS side FROM ({metadata_query})
)
WHERE player NOT IN ('', '?')
"""


MONTHLY_RESULTS = f"""
SELECT player, month_key, count(*) AS games, count(*) FILTER (side = 1) AS white_games,
       count(*) FILTER (result = side) AS wins, count(*) FILTER (result = 0) AS draws,
       count(*) FILTER (result = -side) AS losses,
       min(if(side = 1, white_elo, black_elo)) AS min_elo, max(if(side = 1, white_elo, black_elo)) AS max_elo,
       avg(if(side = 1, black_elo, white_elo)) AS mean_opponent_elo
FROM ({player_games_sql(GAME_METADATA)}) JOIN ({DISTINCT_GAMES}) USING (uuid)
GROUP BY player, month_key
"""

HEAD_TO_HEAD = f"""
WITH seats AS ({player_games_sql(GAME_METADATA)})
SELECT a.player AS player_a, b.player AS player_b, count(*) AS games,
       count(*) FILTER (a.result = a.side) AS a_wins, count(*) FILTER (a.result = 0) AS draws,
       count(*) FILTER (b.result = b.side) AS b_wins, count(*) FILTER (a.side = 1) AS a_white_games
FROM seats AS a JOIN seats AS b ON a.uuid = b.uuid AND a.player < b.player
GROUP BY ALL
"""

TITLE_MATCHUPS = f"""
WITH titles AS (
    SELECT {normalize_name_sql("username")} AS player, arg_min(title, list_position({list(TITLES)}, title)) AS title
    FROM ({TITLE_HOLDERS}) GROUP BY player
)
SELECT coalesce(w.title, 'none') AS white_title, coalesce(b.title, 'none') AS black_title, {OUTCOME_AGGREGATES}
FROM ({GAME_METADATA})
LEFT JOIN titles AS w ON w.player = {normalize_name_sql("white")}
LEFT JOIN titles AS b ON b.player = {normalize_name_sql("black")}
GROUP BY ALL
"""

RATING_GAP_OUTCOMES = f"""
SELECT (floor(gap / 50) * 50)::INT AS gap_band, count(*) AS games, count(*) FILTER (outcome = 0) AS draws,
       avg(outcome) AS result, avg(tanh(gap * ln(10) / 800)) AS expected_result
FROM (SELECT white_elo - black_elo AS gap, result AS outcome FROM ({GAME_METADATA}))
WHERE gap IS NOT NULL GROUP BY gap_band
"""
