"""DuckDB SQL equivalents of the `games` queries that do not require move replay."""


def _parts(games_query: str) -> str:
    return rf"""
SELECT uuid, regexp_extract(pgn, '^((\[[^\n]*|[ \t\r]*)(\n|$))*') AS header, pgn[length(header) + 1:] AS move_text
FROM ({games_query})
"""


def game_tags_sql(games_query: str) -> str:
    return rf"""
SELECT uuid, regexp_extract(line, '\w+') AS tag, arg_max(regexp_extract(line, '"(.*)"', 1), line_no) AS tag_value
FROM (
    SELECT uuid, unnest(split(header, chr(10))) AS line, generate_subscripts(split(header, chr(10)), 1) AS line_no
    FROM ({_parts(games_query)})
)
WHERE regexp_full_match(line, '\[\w+[ \t\r]+".*"\][ \t\r]*')
GROUP BY ALL
"""


def _main_lines_sql(games_query: str) -> str:
    return rf"""
WITH RECURSIVE peeled(uuid, rest) AS (
    SELECT uuid, regexp_replace(move_text, '\{{[^}}]*\}}?|;[^\n]*', ' ', 'g') FROM ({_parts(games_query)})
    UNION ALL
    SELECT uuid, regexp_replace(rest, '\([^()]*(\)|$)', ' ', 'g') FROM peeled WHERE contains(rest, '(')
),
worded AS (
    SELECT uuid,
           regexp_replace(rest, '[)!?]|\$[0-9]*', ' ', 'g') AS bare,
           regexp_extract_all(regexp_replace(bare, '(^|[ \t\r\n])[0-9]+\.+', ' ', 'g'), '[^ \t\r\n]+') AS words
    FROM peeled WHERE NOT contains(rest, '(')
)
SELECT uuid,
       [word FOR word IN words IF word NOT IN ('1-0', '0-1', '1/2-1/2', '*')] AS moves,
       len([word FOR word IN words IF word NOT IN ('1-0', '0-1', '1/2-1/2', '*')])::INT AS plies,
       [word FOR word IN words IF word IN ('1-0', '0-1', '1/2-1/2', '*')][-1] AS closing_result
FROM worded
"""


def game_metadata_sql(games_query: str) -> str:
    def tag_sql(tag_name: str, pattern: str) -> str:
        return f"max(tag_value) FILTER (tag = '{tag_name}' AND regexp_full_match(tag_value, '{pattern}'))"

    return f"""
SELECT uuid, {tag_sql("White", ".+")} AS white, {tag_sql("Black", ".+")} AS black,
       ({tag_sql("WhiteElo", "[0-9]{1,9}")})::INT AS white_elo, ({tag_sql("BlackElo", "[0-9]{1,9}")})::INT AS black_elo,
       (white_elo + black_elo) // 2 AS rating,
       CASE coalesce(nullif({tag_sql("Result", ".*")}, '*'), closing_result)
            WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 ELSE 0 END AS result
FROM ({_main_lines_sql(games_query)}) LEFT JOIN ({game_tags_sql(games_query)}) USING (uuid)
GROUP BY uuid, closing_result
"""


DISTINCT_GAMES = """
SELECT uuid, max(pgn) AS pgn, min(month_key) AS month_key
FROM raw_games WHERE uuid IS NOT NULL AND pgn IS NOT NULL GROUP BY uuid
"""

DUPLICATE_AUDIT = """
SELECT uuid, count(*) AS copies, count(DISTINCT username) AS owners, count(DISTINCT month_key) AS months,
       count(DISTINCT pgn) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM raw_games WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
"""

GAME_TAGS = game_tags_sql(DISTINCT_GAMES)
MAIN_LINES = _main_lines_sql(DISTINCT_GAMES)
GAME_METADATA = game_metadata_sql(DISTINCT_GAMES)
