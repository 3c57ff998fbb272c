"""DuckDB SQL equivalents of the `collection` queries, run against views named after the landing tables."""

from plyworks.queries.games_sql import DISTINCT_GAMES


def normalize_name_sql(name_expr: str) -> str:
    return f"lower(trim({name_expr}, ' ' || chr(9) || chr(10) || chr(13)))"


def _json_array_sql(field_name: str) -> str:
    """Build a SQL expression that extracts an array field from the JSON payload, or null if there is no such array."""
    field_expr = f"(CASE WHEN json_valid(payload) THEN payload END -> '$.{field_name}')"
    return (
        f"CASE WHEN json_type({field_expr}) = 'ARRAY' THEN {field_expr} -> '$[*]' END"
    )


TITLE_HOLDERS = f"""
WITH lists AS (SELECT *, {_json_array_sql("players")} AS names FROM title_lists),
latest AS (
    SELECT title, names FROM lists WHERE names IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, list_id DESC) = 1
)
SELECT title, name ->> '$' AS username
FROM (SELECT title, unnest(names) AS name FROM latest)
WHERE json_type(name) = 'VARCHAR' AND (name ->> '$') <> ''
"""

GRANDMASTER_ROSTER = (
    f"SELECT username, 0 AS c1, 0 AS c2 FROM ({TITLE_HOLDERS}) WHERE title = 'GM'"
)

ROSTER_NAMES = """
SELECT line_no,
       CASE WHEN starts_with(line, '"')
            THEN replace(regexp_replace(line, '(?s)^"((?:[^"]|"")*)"?([^,]*).*', '\\1\\2'), '""', '"')
            ELSE split_part(line, ',', 1) END AS username
FROM roster_lines WHERE line <> ''
"""

_ROSTER_PLAYERS = (
    f"SELECT DISTINCT {normalize_name_sql('username')} AS player FROM ({ROSTER_NAMES})"
)
_PARSED_ARCHIVES = f"SELECT *, {_json_array_sql('games')} AS games FROM player_archives"

ROSTER_ARCHIVES = f"""
SELECT fetch_id, username, month_key, fetched_at FROM player_archives WHERE {normalize_name_sql("username")} IN ({_ROSTER_PLAYERS})
"""

ARCHIVE_GAMES = f"""
SELECT fetch_id, game_no, username, month_key,
       CASE WHEN json_type(game, '$.uuid') = 'VARCHAR' THEN game ->> '$.uuid' END AS uuid,
       CASE WHEN json_type(game, '$.pgn') = 'VARCHAR' THEN game ->> '$.pgn' END AS pgn,
       CASE WHEN json_type(game, '$.rated') = 'BOOLEAN' THEN (game ->> '$.rated') = 'true' END AS rated,
       CASE WHEN json_type(game, '$.end_time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(game ->> '$.end_time' AS BIGINT) END AS end_time
FROM (
    SELECT fetch_id, username, month_key, unnest(games) AS game, (generate_subscripts(games, 1) - 1)::INT AS game_no
    FROM ({_PARSED_ARCHIVES})
)
"""

_RATED_GAMES = f"SELECT * FROM ({ARCHIVE_GAMES}) WHERE rated AND uuid IS NOT NULL AND pgn IS NOT NULL"

NUMBERED_ROSTER_GAMES = f"""
SELECT fetch_id, game_no, month_key, uuid, pgn FROM ({_RATED_GAMES}) WHERE {normalize_name_sql("username")} IN ({_ROSTER_PLAYERS})
"""

ROSTER_GAMES = f"SELECT month_key, uuid, pgn FROM ({NUMBERED_ROSTER_GAMES})"

RECENT_GAMES = f"""
SELECT fetch_id, game_no, uuid, pgn, end_time
FROM ({_RATED_GAMES}) JOIN player_archives USING (fetch_id)
WHERE end_time > floor(epoch_us(fetched_at) / 1e6) - 86400
"""

ARCHIVE_AUDIT = f"""
WITH responses AS (
    SELECT month_key, count(*) AS payloads, count(*) FILTER (games IS NULL) AS unusable,
           count(*) FILTER (len(games) = 0) AS without_games
    FROM ({_PARSED_ARCHIVES}) GROUP BY month_key
),
fates AS (
    SELECT month_key, CASE WHEN rated IS NOT TRUE THEN 'not_rated' WHEN pgn IS NULL THEN 'no_pgn'
                           WHEN uuid IS NULL THEN 'no_uuid' ELSE 'kept' END AS fate
    FROM ({ARCHIVE_GAMES})
)
SELECT month_key, payloads, unusable, without_games, count(fate) AS games,
       count(*) FILTER (fate = 'not_rated') AS not_rated, count(*) FILTER (fate = 'no_pgn') AS no_pgn,
       count(*) FILTER (fate = 'no_uuid') AS no_uuid, count(*) FILTER (fate = 'kept') AS kept
FROM responses LEFT JOIN fates USING (month_key)
GROUP BY ALL
"""

MISSING_ARCHIVES = f"""
WITH wanted AS (
    SELECT player, unnest((SELECT list(DISTINCT month_key) FROM player_archives)) AS month_key
    FROM ({_ROSTER_PLAYERS}) WHERE player <> ''
)
SELECT player AS username, month_key, count(fetch_id) AS failed_fetches, max(fetched_at) AS last_tried
FROM wanted LEFT JOIN (SELECT *, {normalize_name_sql("username")} AS player FROM ({_PARSED_ARCHIVES})) USING (player, month_key)
GROUP BY player, month_key
HAVING count(games) = 0
"""

UPSERTED_GAMES = f"""
WITH stored AS ({DISTINCT_GAMES}),
crawl AS (SELECT uuid, max(pgn) AS pgn, min(month_key) AS month_key FROM ({ROSTER_GAMES}) GROUP BY uuid)
SELECT uuid, coalesce(stored.month_key, crawl.month_key) AS month_key, coalesce(crawl.pgn, stored.pgn) AS pgn,
       CASE WHEN stored.pgn IS NULL THEN 'inserted' WHEN stored.pgn <> crawl.pgn THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN crawl USING (uuid)
"""
