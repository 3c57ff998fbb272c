"""DuckDB SQL equivalents of the `labels` queries that have exact, deterministic results."""

from plyworks.queries.monthly_sql import MERGED_HISTORY


def with_boards_sql(source_query: str) -> str:
    """Build SQL that adds a `board` column: the 64 squares of `position` starting at a1, or null if malformed."""
    placement_expr = "replace(split_part(spaced, ' ', 1), '~', '')"
    for empty_count in range(1, 9):
        placement_expr = (
            f"replace({placement_expr}, '{empty_count}', '{'.' * empty_count}')"
        )
    return rf"""
SELECT * EXCLUDE (spaced, ranks),
       CASE WHEN regexp_full_match(spaced, '([pnbrqkPNBRQK]~?|[1-8/])+'
                     || '( [wb]( (-|[KQA-H]{{0,2}}[kqa-h]{{0,2}})( (-|[a-h][1-8])( [0-9]+){{0,2}})?)?)?')
             AND NOT regexp_matches(split_part(spaced, ' ', 1), '[1-8][1-8]')
             AND [length(rank) FOR rank IN ranks] = [8, 8, 8, 8, 8, 8, 8, 8]
            THEN array_to_string(list_reverse(ranks), '') END AS board
FROM (
    SELECT *, trim(regexp_replace(position, '[ \t\r\n]+', ' ', 'g'), ' ') AS spaced, split({placement_expr}, '/') AS ranks
    FROM ({source_query})
)
"""


def with_features_sql(source_query: str) -> str:
    def feature_indices_sql(king: str, piece_planes: str, flip_mask: int) -> str:
        return f"""
CASE WHEN board IS NOT NULL THEN [
    ((64 - strpos(reverse(board), '{king}')) * 640 + (strpos('{piece_planes}', board[square + 1]) - 1) * 64
        + xor(square, {flip_mask}))::INT
    FOR square IN range(64) IF contains(board, '{king}') AND contains('{piece_planes}', board[square + 1])
] END"""

    white_expr = feature_indices_sql("K", "PpNnBbRrQq", 0)
    black_expr = feature_indices_sql("k", "pPnNbBrRqQ", 56)
    return f"SELECT *, {white_expr} AS white_idx, {black_expr} AS black_idx FROM ({with_boards_sql(source_query)})"


FREQUENT_POSITIONS = f"SELECT * FROM ({MERGED_HISTORY}) WHERE total > 10"

CLEANED_POSITIONS = f"SELECT * EXCLUDE (board) FROM ({with_boards_sql('FROM train_positions')}) WHERE board IS NOT NULL"

HALFKP_FEATURES = f"SELECT row_id, white_idx, black_idx FROM ({with_features_sql('FROM train_positions')})"

TRAINING_EXAMPLES = f"""
SELECT row_id, white_idx, black_idx, result::FLOAT AS label
FROM ({with_features_sql("FROM train_positions")})
WHERE isfinite(result) AND len(white_idx) > 0 AND len(black_idx) > 0
"""

FEATURE_USAGE = f"""
WITH examples AS ({TRAINING_EXAMPLES})
SELECT side, feature, count(*) AS examples, avg(label::DOUBLE) AS mean_label
FROM (
    SELECT 'white' AS side, unnest(white_idx) AS feature, label FROM examples
    UNION ALL SELECT 'black', unnest(black_idx), label FROM examples
)
GROUP BY side, feature
"""

LABEL_SUMMARY = """
SELECT count(*) AS n, avg(result) AS mean, stddev_samp(result) AS stddev, min(result) AS minimum,
       quantile_cont(result, 0.25) AS q25, quantile_cont(result, 0.5) AS q50, quantile_cont(result, 0.75) AS q75,
       max(result) AS maximum
FROM test_positions WHERE isfinite(result)
"""

LABEL_HISTOGRAM = """
WITH finite AS (SELECT result FROM test_positions WHERE isfinite(result)),
span AS (
    SELECT if(min(result) = max(result), 0.5, 0) AS margin, min(result) - margin AS lo, max(result) + margin AS hi
    FROM finite HAVING count(*) > 0
),
bins AS (
    SELECT bin, lo + bin * ((hi - lo) / 20) AS lower_edge,
           if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(result) AS n
FROM bins LEFT JOIN finite ON result >= lower_edge AND (result < upper_edge OR bin = 19)
GROUP BY ALL
"""

LABELLED_RECORDS = r"""
WITH files AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
               AS lines
    FROM labelled_files
),
records AS (
    SELECT file_id, record_no,
           [if(field[2] = '"', replace(regexp_replace(field, '^,"((?:[^"]|"")*)"?', '\1'), '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"?)?[^,]*')] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS record_no FROM files)
),
texts AS (
    SELECT file_id, record_no,
           nullif(fields[list_position(names, 'position')], '') AS position,
           trim(fields[list_position(names, 'total')], ' ' || chr(9) || chr(13)) AS total,
           trim(fields[list_position(names, 'result')], ' ' || chr(9) || chr(13)) AS result
    FROM records JOIN (SELECT file_id, fields AS names FROM records WHERE record_no = 0) USING (file_id)
    WHERE record_no > 0
)
SELECT file_id, record_no, position,
       CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN try_cast(total AS BIGINT) END AS total,
       CASE WHEN regexp_full_match(result, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(result AS DOUBLE)) THEN try_cast(result AS DOUBLE) END AS result
FROM texts
"""
