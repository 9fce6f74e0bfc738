"""Linear trend forecasts of event counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def forecast_counts(
    events: DataFrame,
    key: Sequence[str],
    period_index: Column,
    num_periods: int,
    horizon: int,
) -> DataFrame:
    """Return each key's event ``count`` and its total ``forecast`` over the next ``horizon`` periods.

    The forecast extrapolates a least-squares fit to the key's counts in periods 0 to
    ``num_periods - 1``. The fit depends only on the number of events and the sum of their period
    indices, so empty periods are accounted for without zero-filling.
    """
    count = F.count("*")
    # Double the covariance sum so it stays an exact integer.
    covariance = 2 * F.sum(period_index.cast("decimal(20, 0)")) - count.cast(
        "decimal(20, 0)"
    ) * (num_periods - 1)
    slope = (
        6 * covariance.cast("double") / float(num_periods * (num_periods**2 - 1))
        if num_periods > 1
        else lit(0.0)
    )
    mean_forecast = count / num_periods + slope * (num_periods + horizon) / 2
    return events.groupBy(*key).agg(
        count.alias("count"), (horizon * mean_forecast).alias("forecast")
    )
