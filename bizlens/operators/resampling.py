"""Bootstrap totals: what sums would have been, had the observations been drawn anew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.ml import laid_out

ROWS_AT_ONCE = 1000


def resampled_sums(df: DataFrame, key: str, by: Sequence[str], weight: str, values: Sequence[str],
                   draws: int = 2000, seed: int = 0) -> DataFrame:
    """Sums of ``weight`` and of ``values`` per group ``by`` for every draw with replacement; draw 0 is the data as it is.

    A row stands for ``weight`` equal observations.  How often they are drawn follows a Poisson law with that mean, so each row
    decides alone and one pass over the data serves all draws.  Divide by the drawn weight rather than by a fixed size.  A task
    keeps ``draws`` sums per group, whatever the number of rows.  Reruns draw the same, since rows lie in an order that depends on
    the data only; ``key`` spreads them.  Rows with a null group are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums: dict = {}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                size = rows[weight].to_numpy("int64")
                times = np.column_stack([size, random.poisson(size[:, None], (len(size), draws))]).astype("float64")
                measures = np.column_stack([np.ones(len(size)), rows[list(values)].to_numpy("float64")])
                for group, places in rows.groupby(list(by)).indices.items():
                    sums[group] = sums.get(group, 0) + times[places].T @ measures[places]
        for group, totals in sums.items():
            out = pd.DataFrame(totals, columns=[weight, *values])
            for name, value in zip(by, group if isinstance(group, tuple) else (group,)):
                out[name] = value
            yield out.assign(draw=np.arange(draws + 1))[[*by, "draw", weight, *values]]

    rows = df.where(F.col(weight) > 0).select(key, *by, F.col(weight).cast("long").alias(weight),
                                              *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v) for v in values])
    types = ", ".join([*[f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in by], "draw int",
                       *[f"`{c}` double" for c in (weight, *values)]])
    return laid_out(rows, key).mapInPandas(run, types).groupBy(*by, "draw").agg(*[F.sum(c).alias(c) for c in (weight, *values)])
