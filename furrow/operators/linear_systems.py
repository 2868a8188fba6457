"""Distributed solver for symmetric positive definite linear systems with one row per unknown."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.workspace import materialize


def conjugate_gradient(
    equations_df: DataFrame,
    by: Sequence[str],
    variable_col: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-12,
    max_stalled_iterations: int | None = None,
) -> DataFrame:
    """Compute the ``solution`` of one linear system per ``by`` group using matrix-free conjugate gradient.

    ``equations_df`` has one row per unknown, identified by ``variable_col``, with its right-hand side in
    ``target`` and a positive preconditioner ``scale`` approximating its diagonal entry. ``matvec`` takes a
    ``value`` per unknown and returns the matrix-vector product as ``product``. Iteration stops once no
    residual exceeds ``tolerance`` times its scale.

    Raises ``ArithmeticError`` if a residual is not finite, or if the largest has not reached a new minimum for
    ``max_stalled_iterations``. The default is the number of unknowns plus one, which suffices in exact arithmetic.
    """
    keys = [*by, variable_col]
    residual, direction, product, scale = map(
        F.col, ("residual", "direction", "product", "scale")
    )
    curvature = F.sum(direction * product)
    step = F.zeroifnull(F.try_divide(F.sum(direction * residual), curvature))
    momentum = F.try_divide(
        step * F.sum(product * product / scale) - F.sum(residual * product / scale),
        curvature,
    )
    next_residual = residual - F.col("step") * product
    update_exprs = {
        "solution": F.col("solution") + F.col("step") * direction,
        "residual": next_residual,
        "direction": next_residual / scale + F.col("momentum") * direction,
    }

    initial_exprs = {
        "solution": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.col("target") / scale,
    }
    state_df = materialize(
        equations_df.withColumns(initial_exprs).select(*keys, "scale", *initial_exprs)
    )
    max_stalled_iterations = (
        state_df.count() + 1
        if max_stalled_iterations is None
        else max_stalled_iterations
    )
    best_residual, stalled_iterations = math.inf, 0
    while (
        not (
            max_residual := state_df.agg(
                F.zeroifnull(F.max(F.abs(residual) / scale))
            ).first()[0]
        )
        <= tolerance
    ):
        best_residual, stalled_iterations = (
            (max_residual, 0)
            if max_residual < best_residual
            else (best_residual, stalled_iterations + 1)
        )
        if (
            not math.isfinite(max_residual)
            or stalled_iterations >= max_stalled_iterations
        ):
            raise ArithmeticError(
                f"conjugate gradients stalled at a residual of {max_residual:g}"
            )
        with_product_df = materialize(
            state_df.join(
                matvec(state_df.select(*keys, direction.alias("value"))), keys
            )
        )
        coefficients_df = with_product_df.groupBy(*by).agg(
            step.alias("step"), F.zeroifnull(momentum).alias("momentum")
        )
        state_df = materialize(
            join_lookup(with_product_df, coefficients_df, by)
            .withColumns(update_exprs)
            .select(*state_df.columns)
        )
    return state_df.select(*keys, "solution")
