"""DuckDB SQL for the `scoring` queries that do not require game replay. The forward pass runs layer by layer."""

from plyworks.queries.labels_sql import with_features_sql


def with_scores_sql(source_sql: str, model: str = "main") -> str:
    """Return SQL that adds the `board` and `score` for each row's `position`."""

    def dense_layer_sql(layer_name: str, input_cte: str, activation: str) -> str:
        bias = (
            f"(SELECT weights FROM net WHERE tensor = '{layer_name}_bias')[row_no + 1]"
        )
        pre_activation = f"list_dot_product(vector, weights) + {bias}"
        return f"""
    SELECT board, list({activation.format(pre_activation)} ORDER BY row_no) AS vector
    FROM {input_cte} JOIN net ON tensor = '{layer_name}_weight' GROUP BY board
"""

    return f"""
WITH net AS (SELECT tensor, row_no, weights::DOUBLE[] AS weights FROM model_weights WHERE model_name = '{model}'),
featured AS ({with_features_sql(source_sql)}),
boards AS (SELECT DISTINCT board, white_idx, black_idx FROM featured WHERE board IS NOT NULL),
uses AS (
    SELECT board, 'white_embed' AS tensor, unnest(white_idx) AS row_no, 1 AS times FROM boards
    UNION ALL SELECT board, 'black_embed', unnest(black_idx), 1 FROM boards
    UNION ALL SELECT board, unnest(['white_embed', 'black_embed']), 0, 0 FROM boards
),
units AS (
    SELECT board, tensor, unit, sum(times * weight) AS total
    FROM (
        SELECT board, tensor, times, unnest(weights) AS weight, generate_subscripts(weights, 1) AS unit
        FROM uses JOIN net USING (tensor, row_no)
    )
    GROUP BY ALL
),
embedded AS (SELECT board, list(total ORDER BY tensor DESC, unit) AS vector FROM units GROUP BY board),
after_dense1 AS ({dense_layer_sql("dense1", "embedded", "greatest({}, 0)")}),
after_dense2 AS ({dense_layer_sql("dense2", "after_dense1", "greatest({}, 0)")}),
after_dense3 AS ({dense_layer_sql("dense3", "after_dense2", "{}")})
SELECT featured.*, vector[1] AS score FROM featured LEFT JOIN after_dense3 USING (board)
"""


def _scored_samples_sql(model: str = "main") -> str:
    scored_sql = with_scores_sql("FROM test_positions", model)
    return f"SELECT *, score - result AS error FROM ({scored_sql}) WHERE score IS NOT NULL AND isfinite(result)"


_ERROR_AGGREGATES = "avg(error * error) AS mse, avg(abs(error)) AS mae"

SCORED_POSITIONS = (
    f"SELECT row_id, position, score FROM ({with_scores_sql('FROM test_positions')})"
)

ERROR_SUMMARY = f"""
SELECT count(*) AS samples, (SELECT count(*) FROM test_positions) - count(*) AS bad_rows, {_ERROR_AGGREGATES} FROM ({_scored_samples_sql()})
"""

ERROR_BY_PIECE_COUNT = f"""
SELECT length(replace(board, '.', ''))::INT AS pieces, count(*) AS samples, avg(error) AS bias, {_ERROR_AGGREGATES}
FROM ({_scored_samples_sql()}) GROUP BY pieces
"""

CALIBRATION = f"""
SELECT floor(score * 10)::INT AS score_bin, count(*) AS samples, avg(score) AS mean_score, avg(result) AS mean_result
FROM ({_scored_samples_sql()}) GROUP BY score_bin
"""

WORST_PREDICTIONS = f"""
SELECT (row_number() OVER (ORDER BY abs(error) DESC, row_id))::INT AS place,
       row_id, position, result, score, abs(error) AS abs_error
FROM ({_scored_samples_sql()}) QUALIFY place <= 100
"""

CHECKPOINT_COMPARISON = f"""
WITH paired AS (
    SELECT unnest(['main', 'slim']) AS model_name,
           unnest([a.error, b.error]) AS error, unnest([b.error, a.error]) AS rival_error
    FROM ({_scored_samples_sql("main")}) AS a JOIN ({_scored_samples_sql("slim")}) AS b USING (row_id)
)
SELECT model_name, count(error) AS samples, {_ERROR_AGGREGATES}, count(*) FILTER (abs(error) < abs(rival_error)) AS closer
FROM (VALUES ('main'), ('slim')) AS models(model_name) LEFT JOIN paired USING (model_name)
GROUP BY model_name
"""

TENSOR_SUMMARY = """
SELECT model_name, tensor, count(DISTINCT row_no) AS n_rows, max(width)::INT AS width, count(*) AS n_values,
       count(*) FILTER (weight <> 0) AS n_nonzero, max(abs(weight)) AS max_abs, sqrt(sum(weight * weight)) AS l2_norm
FROM (SELECT model_name, tensor, row_no, len(weights) AS width, unnest(weights)::DOUBLE AS weight FROM model_weights)
GROUP BY model_name, tensor
"""
