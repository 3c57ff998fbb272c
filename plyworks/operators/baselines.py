"""Simple baseline models for benchmarking the evaluator.

Spark reduces the rows to fixed-size aggregates, so only small linear systems are solved on the driver.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import fen, halfkp
from plyworks.functions.halfkp import NUM_PIECE_SQUARES
from plyworks.functions.text import count_char
from plyworks.operators.examples import trainable
from plyworks.operators.players import count_outcomes_by_rating_gap
from plyworks.operators.rows import report
from plyworks.sources.scratch import checkpoint

PIECE_NAMES = {"P": "pawn", "N": "knight", "B": "bishop", "R": "rook", "Q": "queen"}
INTERCEPT_INDEX = NUM_PIECE_SQUARES  # The intercept follows the 640 piece-square terms


def fit_piece_values(labelled_df: DataFrame) -> DataFrame:
    """Fit the marginal value of each piece type by least squares, taking the minimum-norm solution if not unique."""
    material_diffs = [
        count_char("squares", piece) - count_char("squares", piece.lower())
        for piece in PIECE_NAMES
    ]
    terms = ["intercept", *PIECE_NAMES.values()]
    features_df = (
        trainable(labelled_df)
        .select(F.lit(1), *material_diffs, "result")
        .toDF(*terms, "label")
    )
    moment_aggs = [
        F.sum(a * b)
        for a, b in combinations_with_replacement(map(F.col, features_df.columns), 2)
    ]

    moments = np.zeros((len(features_df.columns),) * 2)
    moments[np.triu_indices_from(moments)] = [
        total or 0 for total in features_df.agg(*moment_aggs).first()
    ]
    moments += np.triu(moments, 1).T
    gram = moments[:-1, :-1]
    xty = moments[-1, :-1]
    num_examples = int(moments[0, 0])
    coefficients = np.linalg.lstsq(gram, xty, rcond=1e-13)[0]
    mse = (
        max(0.0, moments[-1, -1] - coefficients @ xty) / num_examples
        if num_examples
        else None
    )
    return report(
        labelled_df.sparkSession,
        [
            (term, coefficient, num_examples, mse)
            for term, coefficient in zip(terms, coefficients)
        ],
        "term string, coefficient double, examples bigint, train_mse double",
    )


def fit_piece_squares(labelled_df: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Fit a ridge regression with one `weight` per `term`: the 640 `piece_squares` and an unpenalized intercept.

    Each task accumulates the normal equations for its partition, and Spark sums them element-wise.
    """
    num_terms = NUM_PIECE_SQUARES + 1

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_terms + 1, num_terms))
        for batch in batches:
            features = np.zeros((len(batch), num_terms), np.float32)
            features[
                np.arange(len(batch)).repeat(batch["pieces"].value_lengths()),
                batch["pieces"].flatten(),
            ] = 1
            features[:, INTERCEPT_INDEX] = 1
            sums[:-1] += features.T @ features
            sums[-1] += batch["result"].to_numpy() @ features
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "sum": sums.take(nonzero_indices)}
        )

    features_df = trainable(labelled_df).select(
        halfkp.piece_squares("squares").alias("pieces"), "result"
    )
    partial_sums_df = features_df.mapInArrow(
        accumulate_normal_equations, "cell long, sum double"
    )
    cell_sums = partial_sums_df.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros((num_terms + 1, num_terms))
    sums.put(cell_sums["cell"].to_numpy(), cell_sums["sum"].to_numpy())
    gram = sums[:-1] + np.diag([penalty] * NUM_PIECE_SQUARES + [0])
    weights = np.linalg.solve(gram, sums[-1]) if len(cell_sums) else np.zeros(num_terms)
    return report(
        labelled_df.sparkSession, enumerate(weights), "term int, weight double"
    )


def piece_square_score(weights_df: DataFrame, position: Column | str) -> Column:
    """Score a FEN using the weights from `fit_piece_squares`. Returns null if the FEN is malformed."""
    weights = dict(weights_df.select("term", "weight").collect())
    weight_array = F.split(
        F.lit(" ".join(repr(weights[term]) for term in range(NUM_PIECE_SQUARES))), " "
    ).cast("array<double>")
    pieces = halfkp.piece_squares(fen.squares(position))
    return F.aggregate(
        pieces,
        F.lit(weights[INTERCEPT_INDEX]),
        lambda acc, term: acc + F.get(weight_array, term),
    )


def fit_outcome_from_ratings(
    metadata_df: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Fit a logistic regression predicting the winner of decisive games from rating gap / 400, with unit L2 penalty.

    Games are pre-aggregated by rating gap once, so each Newton step is a single aggregation over those counts.
    """
    gap_counts_df = checkpoint(count_outcomes_by_rating_gap(metadata_df))
    x = F.col("gap") / 400
    wins = F.col("white_wins")
    losses = F.col("black_wins")
    logit, games = F.col("logit"), wins + losses
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    win_prob = F.exp(logit - softplus)
    residual = games * win_prob - wins
    variance = games * win_prob * (1 - win_prob)
    terms = (
        games,
        games * softplus - wins * logit,
        residual,
        residual * x,
        variance,
        variance * x,
        variance * x * x,
    )
    sums = [F.sum(term) for term in terms]

    def evaluate_objective(
        params: np.ndarray,
    ) -> tuple[int, float, np.ndarray, np.ndarray]:
        """Return the game count, total log loss, and the gradient and Hessian of the penalized loss."""
        totals = (
            gap_counts_df.withColumn("logit", float(params[0]) + float(params[1]) * x)
            .agg(*sums)
            .first()
        )
        (
            count,
            loss,
            grad_intercept,
            grad_slope,
            hess_intercept,
            hess_cross,
            hess_slope,
        ) = (total or 0 for total in totals)
        return (
            count,
            loss,
            params + [grad_intercept, grad_slope],
            np.eye(2) + [[hess_intercept, hess_cross], [hess_cross, hess_slope]],
        )

    params = np.zeros(2)
    count, loss, gradient, hessian = evaluate_objective(params)
    step = np.linalg.solve(hessian, gradient)
    while abs(step).max() > tolerance:
        trial = evaluate_objective(params - step)
        if np.linalg.norm(trial[2]) < np.linalg.norm(gradient):
            params, (count, loss, gradient, hessian) = params - step, trial
            step = np.linalg.solve(hessian, gradient)
        else:
            step /= 2
    row = (count, *params, loss / count if count else None)
    return report(
        metadata_df.sparkSession,
        [row],
        "games bigint, intercept double, slope double, log_loss double",
    )
