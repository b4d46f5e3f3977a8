"""How an outcome changes with several measures at once, apart from the daily rhythm."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measures that are this close to a combination of others cannot be told apart.
_DEPENDENT = 1e-11


def hourly_adjusted_effects(rows: DataFrame, outcomes: list[str], metrics: list[str]) -> DataFrame:
    """``outcome, metric, readings, effect``: least-squares effect of each metric on each outcome.

    Each outcome is fitted over its rows with a constant of its own for every UTC
    hour of the day of ``event_time``, and one slope per metric for all rows; the
    slope is ``effect``. Rows whose outcome is null take no part; ``metrics`` are not null.
    All effects of an outcome are null where its rows do not determine them.

    Spark sums up the rows to one row of covariances per outcome and hour, taken
    around the hour's own means; the slopes follow from those few numbers.
    """
    stacked = rows.select(
        F.hour("event_time").alias("hour"),
        *[F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metrics)],
        F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y")) for o in outcomes])),
    ).where("y IS NOT NULL")
    size = len(metrics)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    hours = stacked.groupBy("outcome", "hour").agg(
        F.count("*").alias("n"),
        *[F.covar_pop(f"m{i}", f"m{j}").alias(f"c{i}_{j}") for i, j in pairs],
        *[F.covar_pop(f"m{i}", "y").alias(f"y{i}") for i in range(size)],
    )
    found = hours.collect()  # at most 24 rows per outcome
    out = []
    for outcome in outcomes:
        own = [h for h in found if h["outcome"] == outcome]
        among = np.zeros((size, size))
        with_outcome = np.zeros(size)
        for h in own:
            for i, j in pairs:
                among[i, j] += h["n"] * h[f"c{i}_{j}"]
                among[j, i] = among[i, j]
            with_outcome += [h["n"] * h[f"y{i}"] for i in range(size)]
        slopes = _solved(among, with_outcome)
        n = sum(h["n"] for h in own)
        out += [(outcome, metric, n, None if slopes is None else float(slopes[i])) for i, metric in enumerate(metrics)]
    return rows.sparkSession.createDataFrame(out, "outcome string, metric string, readings long, effect double")


def _solved(among: np.ndarray, with_outcome: np.ndarray) -> np.ndarray | None:
    """Slopes that satisfy the normal equations, or None if more than one set does."""
    spread = np.sqrt(np.diag(among))
    if not (spread > 0).all():
        return None
    scaled = among / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < _DEPENDENT:
        return None
    return np.linalg.solve(scaled, with_outcome / spread) / spread
