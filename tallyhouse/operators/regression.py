"""Per-group least-squares regression at scale, and matrix factorization built on it.

Each fit needs only sums of products, which are aggregated map-side, so groups can be of any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from tallyhouse.functions.randomness import uniform
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import cached, stage


def fit_ridge_by_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    weight: str,
    reg_param: float,
) -> DataFrame:
    """Fit ``coefficients`` per key by minimizing weighted squared error plus an L2 penalty.

    ``features``, ``target`` and ``weight`` are SQL expressions. ``reg_param`` must be positive.
    """
    num_features = len(features)
    terms = [*features, target]
    # The normal equations are symmetric, so only the upper triangle is computed.
    upper_indices = [
        (row, column)
        for row in range(num_features)
        for column in range(row, num_features + 1)
    ]

    def build_sum_expr(row: int, column: int) -> str:
        ridge_term = f" + double('{reg_param}')" if row == column else ""
        return f"sum(({weight}) * ({terms[row]}) * ({terms[column]})){ridge_term} AS a0_{row}_{column}"

    # Gaussian elimination, where a{n}_{row}_{column} is a matrix entry after n steps. The L2 penalty
    # makes the system positive definite, so no pivot is zero.
    elimination_exprs = [
        f"a{n}_{row}_{column} - a{n}_{n}_{row} * a{n}_{n}_{column} / a{n}_{n}_{n}"
        f" AS a{n + 1}_{row}_{column}"
        for n in range(num_features)
        for row, column in upper_indices
        if row > n
    ]

    def back_substitute(n: int) -> str:
        solved_terms = "".join(
            f" - a{n}_{n}_{column} * x{column}" for column in range(n + 1, num_features)
        )
        return f"(a{n}_{n}_{num_features}{solved_terms}) / a{n}_{n}_{n} AS x{n}"

    normal_equations = expr(
        f"struct({', '.join(build_sum_expr(*index) for index in upper_indices)}) AS equations"
    )
    return (
        df.groupBy(key)
        .agg(normal_equations)
        .selectExpr(key, "equations.*")
        .selectExpr(
            key,
            *elimination_exprs,
            *map(back_substitute, reversed(range(num_features))),
        )
        .selectExpr(
            key,
            f"array({', '.join(f'x{n}' for n in range(num_features))}) AS coefficients",
        )
    )


class Factors(NamedTuple):
    """The ``bias`` and latent ``factors`` of each user and item.

    The prediction for a user-item pair is the sum of both biases and the factors' dot product.
    """

    users: DataFrame
    items: DataFrame


def factorize(
    ratings: DataFrame,
    user_col: str,
    item_col: str,
    rank: int,
    reg_param: float,
    num_iterations: int,
    seed: int,
) -> Factors:
    """Factorize ratings using alternating least squares (ALS).

    Expects one centred ``rating`` and its ``weight`` per user-item pair.

    MLlib's ALS collects all ratings for an item in one task and does not support weights, biases or
    64-bit IDs. Here ratings are partitioned by user once, and the item count bounds the rows per
    user. As long as the items can be broadcast, each iteration shuffles only per-item partial sums.
    """

    def fit_factors(id_col: str, training_df: DataFrame) -> DataFrame:
        features = ["1D", *(f"factors[{index}]" for index in range(rank))]
        coefficients = fit_ridge_by_group(
            training_df, id_col, features, "rating - bias", "weight", reg_param
        )
        select_exprs = [
            "coefficients[0] AS bias",
            f"slice(coefficients, 2, {rank:d}) AS factors",
        ]
        return coefficients.selectExpr(id_col, *select_exprs)

    random_factors = array(
        *(uniform(seed, f"factor {index}", [item_col]) - 0.5 for index in range(rank))
    )
    with cached(
        ratings.select(user_col, item_col, "rating", "weight").repartition(user_col)
    ) as user_ratings:
        initial_values = {"bias": lit(0.0), "factors": random_factors}
        item_factors = stage(
            user_ratings.select(item_col).distinct().withColumns(initial_values)
        )
        for _ in range(num_iterations):
            user_factors = fit_factors(
                user_col,
                lookup_join(
                    user_ratings, item_factors, [item_col], "inner", row_id=[user_col]
                ),
            )
            item_factors = stage(
                fit_factors(
                    item_col,
                    user_ratings.join(user_factors.hint("shuffle_hash"), user_col),
                )
            )
        user_factors = fit_factors(
            user_col,
            lookup_join(
                user_ratings, item_factors, [item_col], "inner", row_id=[user_col]
            ),
        )
        return Factors(stage(user_factors), item_factors)
