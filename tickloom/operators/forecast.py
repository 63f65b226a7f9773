"""One price model for all symbols: the next return as a linear function of the returns before it.

Trained in a single distributed pass over sums (the normal equations), so the
driver only sees a few numbers, however many bars there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import time_bucket, trailing_window
from tickloom.operators.series import SERIES

#: Earlier bars that a forecast needs, and returns among them that it uses.
HISTORY, RETURNS = 20, 5
#: Returns beyond this count as this: one bad print must not bend the model.
LARGEST = 0.02


def with_returns(bars: DataFrame) -> DataFrame:
    """Bars that have a full history, with their latest earlier returns (``r1`` is the last) and the close before them."""
    keyed = bars.select("seq", "symbol", "time", "close", F.struct(*SERIES).alias("series"))
    past = trailing_window(keyed, "series", ["time"], time_bucket("time"), size=HISTORY, lags=["close"]).filter(F.col("hist_n") == HISTORY)

    def between(new, old):
        change = F.when((new > 0) & (old > 0), new / old - 1).otherwise(0.0)
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), change))

    lag = [F.col(f"lag_close_{k}") for k in range(1, RETURNS + 2)]
    returns = {f"r{k}": between(lag[k - 1], lag[k]) for k in range(1, RETURNS + 1)}
    return past.select("seq", "symbol", "time", "close", F.col("lag_close_1").alias("previous"), between(F.col("close"), lag[0]).alias("target"), *(c.alias(n) for n, c in returns.items()))


def train(examples: DataFrame, path: str) -> None:
    """Fit the model on rows of ``with_returns`` and save it.  Without any row, nothing is learnt from."""
    features = VectorAssembler(inputCols=[f"r{k}" for k in range(1, RETURNS + 1)], outputCol="features")
    regression = LinearRegression(labelCol="target", predictionCol="change", solver="normal", regParam=1e-6, standardization=False, fitIntercept=False)
    Pipeline(stages=[features, regression]).fit(examples).write().overwrite().save(path)


def forecast(examples: DataFrame, path: str) -> DataFrame:
    """The saved model's estimate of each close, from earlier bars alone."""
    change = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col("change")))
    return PipelineModel.load(path).transform(examples).select("seq", "symbol", "time", "close", (F.col("previous") * (1 + change)).alias("predicted_close"))
