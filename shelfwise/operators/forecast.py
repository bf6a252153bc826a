"""Daily demand forecast per product and warehouse, to replace the flat sales rate.

The model is a smoothed level times a day-of-week profile, both plain aggregations over the
sales history (days without sales count as zero):

- level: exponentially weighted mean of daily units sold over the last `history_days` days,
  weight (1 - alpha)^(k - 1) for the day k days before `as_of`;
- profile: per weekday, mean units on that weekday over the overall daily mean, shrunk toward 1
  by `prior_weeks` pseudo-weeks of average demand so that sparse history stays flat.

The forecast for each of the next `horizon` days is level x profile(weekday). All of it is one
aggregation per (product, warehouse) plus one per (product, warehouse, weekday).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import day_before, ntz, to_datetime
from shelfwise.operators.ledger import SALE, dedupe_ledger


def weekday_occurrences(as_of, history_days: int) -> dict[int, int]:
    """How often each weekday (1 = Sunday .. 7 = Saturday, as Spark's dayofweek) occurs among
    the history days before `as_of`."""
    end = to_datetime(as_of)
    counts = {d: 0 for d in range(1, 8)}
    for k in range(1, history_days + 1):
        day = end - timedelta(days=k)
        counts[(day.isoweekday() % 7) + 1] += 1
    return counts


def daily_sales(ledger: DataFrame, as_of, history_days: int) -> DataFrame:
    """Units sold per (product, warehouse, day k before as_of) in the history window."""
    end = to_datetime(as_of)
    start = end - timedelta(days=history_days)
    sales = dedupe_ledger(
        ledger.where((F.col("transaction_type") == SALE)
                     & (F.col("created_at") >= ntz(start)) & (F.col("created_at") < ntz(end)))
        .select("id", "product_id", "warehouse_id", "quantity_change", "created_at")
    )
    return sales.groupBy(
        "product_id", "warehouse_id",
        day_before(F.col("created_at"), ntz(end)).alias("k"),
        F.dayofweek("created_at").alias("weekday"),
    ).agg((-F.sum("quantity_change")).cast("double").alias("units"))


def demand_forecast(ledger: DataFrame, as_of, history_days: int = 91, horizon: int = 14,
                    alpha: float = 0.2, prior_weeks: float = 2.0) -> DataFrame:
    """Forecast units per (product_id, warehouse_id, day) for the `horizon` days from `as_of`.

    Also returns `daily_rate`, the mean forecast over the horizon, a drop-in replacement for
    `total_sold / days` in the stockout estimate.
    """
    end = to_datetime(as_of)
    days = daily_sales(ledger, end, history_days).persist()
    decay = 1.0 - float(alpha)
    weight_sum = float(history_days) if decay == 1.0 else (1 - decay ** history_days) / (1 - decay)
    pairs = days.groupBy("product_id", "warehouse_id").agg(
        (F.sum(F.col("units") * F.pow(F.lit(decay), F.col("k") - 1)) / F.lit(weight_sum))
        .alias("level"),
        (F.sum("units") / F.lit(float(history_days))).alias("mean"),
    )
    occurrences = weekday_occurrences(end, history_days)
    n_d = F.create_map(*[x for d, n in occurrences.items() for x in (F.lit(d), F.lit(float(n)))])
    per_weekday = days.groupBy("product_id", "warehouse_id", "weekday").agg(
        F.sum("units").alias("weekday_units"))
    horizon_days = pairs.select(
        "product_id", "warehouse_id", "level", "mean",
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("j"),
    ).withColumn("day", F.date_add(F.to_date(ntz(end)), F.col("j") - 1)).withColumn(
        "weekday", F.dayofweek("day"))
    joined = horizon_days.join(per_weekday, ["product_id", "warehouse_id", "weekday"], "left")
    m = float(prior_weeks)
    weekday_sum = F.coalesce("weekday_units", F.lit(0.0))
    profile = F.when(
        F.col("mean") > 0,
        (weekday_sum + F.lit(m) * F.col("mean"))
        / ((n_d[F.col("weekday")] + F.lit(m)) * F.col("mean")),
    ).otherwise(F.lit(1.0))
    forecast = joined.select(
        "product_id", "warehouse_id", "day",
        F.greatest(F.col("level") * profile, F.lit(0.0)).alias("forecast_units"),
    )
    return forecast.withColumn(
        "daily_rate",
        F.avg("forecast_units").over(
            Window.partitionBy("product_id", "warehouse_id")),
    )


def stockout_days(alerts: DataFrame, demand: DataFrame) -> DataFrame:
    """Per alert, days until stockout at the forecast daily rate and at the flat sales rate.

    Alerts without a forecast keep their row with nulls; so do those with no demand ahead.
    """
    rates = demand.groupBy("product_id", "warehouse_id").agg(F.max("daily_rate").alias("daily_rate"))
    ahead = F.when(F.col("daily_rate") > 0, F.ceil(
        F.col("current_stock").cast("double") / F.col("daily_rate")).cast("long"))
    return alerts.join(rates, ["product_id", "warehouse_id"], "left").select(
        "company_id", "urgency_rank", "product_id", "warehouse_id", "current_stock",
        F.col("days_until_stockout").alias("flat_days"), "daily_rate", ahead.alias("forecast_days"),
        (ahead - F.col("days_until_stockout")).alias("difference"))


def accuracy(ledger: DataFrame, forecast: DataFrame, as_of, days: int = 30,
             horizon: int = 30) -> DataFrame:
    """How far `forecast`, made `horizon` days before `as_of`, and the flat sales rate of the `days`
    before that time each missed the units then sold, per product and warehouse."""
    end = to_datetime(as_of)
    cut = end - timedelta(days=horizon)
    sales = dedupe_ledger(ledger.where(
        (F.col("transaction_type") == SALE) & (F.col("created_at") < ntz(end))
        & (F.col("created_at") >= ntz(cut - timedelta(days=days)))
    ).select("id", "product_id", "warehouse_id", "quantity_change", "created_at"))
    since = F.col("created_at") >= ntz(cut)
    pair = ["product_id", "warehouse_id"]
    sold = sales.groupBy(*pair).agg(
        F.sum(F.when(since, -F.col("quantity_change")).otherwise(0)).cast("long").alias("actual_units"),
        F.abs(F.sum(F.when(~since, F.col("quantity_change")).otherwise(0))).alias("before"))
    expected = forecast.groupBy(*pair).agg(F.sum("forecast_units").alias("expected"))
    units = sold.join(expected, pair, "left").select(
        *pair, "actual_units", (F.col("before") * F.lit(float(horizon)) / F.lit(float(days)))
        .alias("flat_units"), F.coalesce("expected", F.lit(0.0)).alias("forecast_units"))
    return units.withColumns({
        "flat_error": F.abs(F.col("flat_units") - F.col("actual_units")),
        "forecast_error": F.abs(F.col("forecast_units") - F.col("actual_units"))})
