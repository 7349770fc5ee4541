"""Ridge regression on two crossed categorical factors of arbitrary cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize_as_table, save_with_metrics

_TOLERANCE = 1e-13
_MAX_STEPS = 10_000


def fit_two_way_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Return the fitted ``effect`` and count ``n`` per ``factor`` (``a`` or ``b``) and ``level``.

    ``observations`` has string columns ``a`` and ``b`` and a numeric column ``y``. The effects
    minimise the squared residuals ``y - mean(y) - a - b`` plus an L2 term weighted by ``penalty``.

    One aggregation computes the count and sum per pair of levels, the sufficient statistics for
    the normal equations. These are solved by conjugate gradient, with a join per iteration.
    """
    cells = observations.groupBy("a", "b").agg(
        count("*").alias("n"), F.sum("y").alias("total")
    )
    cells, metrics = save_with_metrics(
        materialize_as_table, cells, n=F.sum("n"), total=F.sum("total")
    )
    mean = metrics["total"] / metrics["n"] if metrics["n"] else 0.0
    cells = cells.select(
        concat(lit("a"), "a").alias("a"),
        concat(lit("b"), "b").alias("b"),
        "n",
        (col("total") - col("n") * mean).alias("total"),
    )
    return _solve_conjugate_gradient(cells, penalty).selectExpr(
        "left(unknown, 1) AS factor", "substr(unknown, 2) AS level", "n", "x AS effect"
    )


def _solve_conjugate_gradient(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradient.

    Each unknown is a row with its solution ``x``, residual ``r`` and search direction ``p``.
    """
    off_diagonal = cells.selectExpr(
        "stack(2, a, b, b, a) AS (unknown, partner)", "n AS weight", "total"
    )
    x, r, p, q = map(col, "xrpq")
    diagonal = col("n") + penalty
    state = (
        off_diagonal.groupBy("unknown")
        .agg(F.sum("weight").alias("n"), F.sum("total").alias("r"))
        .withColumns({"x": lit(0.0), "p": r / diagonal})
    )
    initial_error = None
    for _ in range(_MAX_STEPS):
        directions = state.selectExpr("unknown AS partner", "p")
        off_diagonal_product = (
            skew_aware_join(off_diagonal, directions, "partner", spread_by=["unknown"])
            .groupBy("unknown")
            .agg(F.sum(col("weight") * p).alias("q"))
        )
        # These dot products also give the next residual norm, saving a second job per iteration.
        state, dot = save_with_metrics(
            materialize_as_table,
            state.drop("q")
            .join(off_diagonal_product, "unknown")
            .withColumn("q", diagonal * p + q),
            pq=F.sum(p * q),
            rr=F.sum(r * r / diagonal),
            rq=F.sum(r * q / diagonal),
            qq=F.sum(q * q / diagonal),
        )
        initial_error = initial_error or dot["rr"]
        if not initial_error or dot["rr"] <= initial_error * _TOLERANCE**2:
            return state
        alpha = dot["rr"] / dot["pq"]
        beta = (dot["rr"] - 2 * alpha * dot["rq"] + alpha**2 * dot["qq"]) / dot["rr"]
        state = state.withColumns({"x": x + alpha * p, "r": r - alpha * q})
        state = state.withColumn("p", r / diagonal + beta * p)
    raise ArithmeticError("the regression did not converge")
