"""Distributed linear solver for a symmetric matrix stored as a weighted sum of outer products of sparse vectors.

The normal equations of a regression have this form. The matrix and the unknowns stay in DataFrames regardless of the
number of terms; only a few aggregates are collected to the driver per iteration.
"""

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_expressions
from rainroute.operators.relational import null_safe_join
from rainroute.runtime.scratch import ConvergenceError, loop_state

MAX_PASSES = 1000

# SQL templates for the solver's columns, where # stands for a variable name. #_image is the matrix times the
# preconditioned residual, and #_change is the matrix times the search direction.
_INITIAL_STATE_EXPRS = {
    "#_residual": "#",
    "#_effect": "0D",
    "#_direction": "0D",
    "#_change": "0D",
}
_AGGREGATE_EXPRS = {
    "#_error": "sum(pow(#_residual, 2) / scale)",
    "#_bend": "sum(#_image * #_residual / scale)",
}
_DIRECTION_UPDATE_EXPRS = {
    "#_direction": "#_residual / scale + {turn} * #_direction",
    "#_change": "#_image + {turn} * #_change",
}
_STEP_UPDATE_EXPRS = {
    "#_effect": "#_effect + {step} * #_direction",
    "#_residual": "#_residual - {step} * #_change",
}


def compute_explained_products(
    entries: DataFrame,
    terms: DataFrame,
    tolerances: Mapping[str, float],
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Compute ``B' inverse(M) B``, the part of the variables' cross products explained by the terms.

    ``entries`` represents ``M`` as (``vector``, ``weight``, ``term``, ``value``) rows. ``terms`` holds ``B``, with one
    column per key of ``tolerances``, and a positive preconditioner ``scale`` that approximates the diagonal of ``M``.
    The terms may be linearly dependent, as with a full set of indicators.

    All columns are solved together using the Chronopoulos and Gear (1989) variant of preconditioned conjugate
    gradients, which needs one aggregation per iteration. Stops when every scaled squared residual is within tolerance.
    """
    names = list(tolerances)
    thresholds = np.array(list(tolerances.values()))

    def expand_templates(
        templates: Mapping[str, str], **params: np.ndarray
    ) -> dict[str, str]:
        """Expand the templates per variable, substituting its name for ``#`` and its value for each parameter."""
        return {
            column.replace("#", name): sql.replace("#", name).format(
                **{key: f"double('{values[i]}')" for key, values in params.items()}
            )
            for column, sql in templates.items()
            for i, name in enumerate(names)
        }

    def apply_updates(
        df: DataFrame, templates: Mapping[str, str], **params: np.ndarray
    ) -> DataFrame:
        return df.withColumns(
            {
                column: F.expr(sql)
                for column, sql in expand_templates(templates, **params).items()
            }
        )

    def with_matvec(df: DataFrame) -> DataFrame:
        """Multiply the preconditioned residuals by the matrix."""
        by_vector = null_safe_join(entries, df, ["term"]).groupBy("vector")
        dot_products = by_vector.agg(
            *alias_expressions(
                expand_templates(
                    {"#_length": "sum(weight * value * #_residual / scale)"}
                )
            )
        )
        by_term = null_safe_join(entries, dot_products, ["vector"]).groupBy("term")
        matvec = by_term.agg(
            *alias_expressions(expand_templates({"#_image": "sum(value * #_length)"}))
        )
        return df.drop(*matvec.columns[1:]).join(matvec, "term")

    state = apply_updates(terms, _INITIAL_STATE_EXPRS)
    previous_error = np.full(len(names), np.inf)
    alpha = np.ones(len(names))
    with loop_state(terms.sparkSession, "effects") as save_state:
        for _ in range(max_passes):
            state, totals = save_state(
                with_matvec(state),
                *alias_expressions(expand_templates(_AGGREGATE_EXPRS)),
            )
            error, curvature = np.reshape(list(totals.values()), (2, -1))
            if not (unconverged := error > thresholds).any():
                # The second product cancels the first-order error, leaving an error quadratic in the residuals.
                cross_products = (
                    f"sum({a} * {b}_effect + {a}_effect * {b}_residual)"
                    for a, b in product(names, repeat=2)
                )
                return np.reshape(
                    state.selectExpr(*cross_products).first(), (len(names), -1)
                )
            beta = np.divide(
                error, previous_error, out=np.zeros(len(names)), where=unconverged
            )
            alpha = np.divide(
                error,
                curvature - beta * error / alpha,
                out=np.ones(len(names)),
                where=unconverged,
            )
            state, previous_error = (
                apply_updates(
                    apply_updates(state, _DIRECTION_UPDATE_EXPRS, turn=beta),
                    _STEP_UPDATE_EXPRS,
                    step=alpha * unconverged,
                ),
                error,
            )
    raise ConvergenceError(f"The effects have not settled after {max_passes} passes")
