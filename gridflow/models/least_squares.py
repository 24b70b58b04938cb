"""Least squares for few features: Spark sums cross products, NumPy solves the normal equations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    covar_pop,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
)

# Variation below this fraction of a column's sum of squares is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-10


def fit_ridge_formulas(
    df: DataFrame,
    terms: Sequence[Column],
    target: Column,
    weight: Column,
    penalties: Sequence[float],
) -> list[Column]:
    """Fit a weighted ridge regression of ``target`` on ``terms``; return one formula per penalty.

    Terms are scaled to unit norm before the penalty is applied. Empty input gives a formula of 0.
    """
    columns = [column * sqrt(weight) for column in (*terms, target)]
    sums = sorted(_sum_cross_products(df, columns, None).collect())[:-1]
    if not sums:
        return [lit(0.0)] * len(penalties)
    products = np.array([row.products for row in sums])
    squares = [row.squares for row in sums]
    return [
        _linear_combination(terms, _solve_normal_equations(products, squares, penalty))
        for penalty in penalties
    ]


def fit_with_categories(
    df: DataFrame,
    terms: Sequence[Column],
    target: Column,
    group_col: str,
    category_col: str,
) -> tuple[Column, dict[str | None, float]]:
    """Regress ``target`` on ``terms`` and one-hot ``category_col``, with per-group intercepts.

    Returns the linear combination of the terms and each category's effect, without the intercepts
    for ``group_col``. Constant columns get a zero coefficient and collinear columns share theirs.
    The one-hot columns are never materialised: their cross products are derived from the category
    counts in each group.
    """
    columns = [*terms, target]
    sums = sorted(_sum_cross_products(df, columns, group_col).collect())[:-1]
    pairs = _category_cross_products(df, columns, group_col, category_col).collect()
    diagonal = sorted(
        (row for row in pairs if row.name == row.other), key=lambda row: repr(row.name)
    )
    category_index = {row.name: index for index, row in enumerate(diagonal)}
    category_gram = np.zeros((len(diagonal), len(diagonal)))
    for row in pairs:
        category_gram[category_index[row.name], category_index[row.other]] = row.overlap
    cross_block = np.array([row.crossed for row in diagonal])
    products = np.block(
        [
            [category_gram, cross_block],
            [cross_block[:, :-1].T, np.array([row.products for row in sums])],
        ]
    )
    weights = _solve_normal_equations(
        products, [row.squares for row in (*diagonal, *sums)]
    ).tolist()
    return _linear_combination(terms, weights[len(diagonal) :]), dict(
        zip(category_index, weights)
    )


def _solve_normal_equations(
    products: np.ndarray, squares: Sequence[float], penalty: float = 0.0
) -> np.ndarray:
    """Solve the normal equations, given ``products`` as the augmented matrix ``[X'X | X'y]``."""
    variation = products.diagonal()
    is_nonconstant = variation > _CONSTANT_TOLERANCE * np.array(squares)
    scale = is_nonconstant / np.sqrt(np.where(is_nonconstant, variation, 1.0))
    gram = products[:, :-1] * np.outer(scale, scale) + penalty * np.eye(len(scale))
    return (
        scale
        * np.linalg.lstsq(gram, products[:, -1] * scale, rcond=_COLLINEARITY_TOLERANCE)[
            0
        ]
    )


def _linear_combination(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        (term * float(w) for term, w in zip(terms, weights, strict=True)), lit(0.0)
    )


def _category_cross_products(
    df: DataFrame, columns: Sequence[Column], group_col: str, category_col: str
) -> DataFrame:
    """Compute the cross products of the one-hot columns, demeaned within each group.

    Each row holds the cross product (``overlap``) of two categories that co-occur in a group.
    Diagonal rows also hold the category's cross products with ``columns`` (``crossed``) and its sum
    of squares (``squares``).
    """
    group_window = Window.partitionBy(group_col)
    count = col("count")
    category_stats = df.groupBy(group_col, col(category_col).alias("name")).agg(
        F.count("*").cast("double").alias("count"),
        array(*map(F.sum, columns)).alias("sums"),
    )
    share = count / F.sum(count).over(group_window)
    sums = [col("sums")[index] for index in range(len(columns))]
    demeaned = category_stats.select(
        "name",
        share.alias("share"),
        array(
            *(total - share * F.sum(total).over(group_window) for total in sums)
        ).alias("sums"),
        collect_list(struct(col("name").alias("other"), count))
        .over(group_window)
        .alias("cells"),
    )
    is_diagonal = col("name").eqNullSafe(col("other")).cast("double")
    return (
        demeaned.select("name", "share", "sums", inline("cells"))
        .groupBy("name", "other")
        .agg(
            F.sum((is_diagonal - col("share")) * count).alias("overlap"),
            array(*(F.sum(is_diagonal * total) for total in sums)).alias("crossed"),
            F.sum(is_diagonal * count).alias("squares"),
        )
    )


def _sum_cross_products(
    df: DataFrame, columns: Sequence[Column], group_col: str | None
) -> DataFrame:
    """Return each column's ``index``, cross ``products`` with all columns and sum of ``squares``.

    If ``group_col`` is given, the cross products use values demeaned within each group.
    """
    indexes = range(len(columns))
    value = col("value")
    values = col("values")
    entries = posexplode("values").alias("index", "value")
    if group_col is None:
        partials = df.select(array(*columns).alias("values")).select("values", entries)
        products = [value * values[j] for j in indexes]
        squares = value * value
    else:
        demeaned_products = (
            covar_pop(value, values[j]) * F.count("*") for j in indexes
        )
        partials = (
            df.select(group_col, array(*columns).alias("values"))
            # Shuffle the raw rows, which are far smaller than per-group partial covariances.
            .repartition(group_col)
            .select("*", entries)
            .groupBy(group_col, "index")
            .agg(
                array(*demeaned_products).alias("products"),
                F.sum(value * value).alias("squares"),
            )
        )
        products = [col("products")[j] for j in indexes]
        squares = col("squares")
    return partials.groupBy("index").agg(
        array(*map(F.sum, products)).alias("products"), F.sum(squares).alias("squares")
    )
