"""Learned views of the stock history: outflow forecasts, stock-out risk and
anomaly scores that adapt to each series instead of fixed thresholds.

All three are built from Spark aggregates and windows over the series key; the
classifier is Spark ML's logistic regression, trained on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.functions import strip_spaces
from stockwright.operators.dedup import largest_per_key
from stockwright.plans.history import history_base, with_movements
from stockwright.plans.levels import capture_defaults
from stockwright.plans.readings import outlier_report

DAY = "day_number"


def _day_number(c: str = "RecordDate") -> Column:
    return F.date_diff(F.col(c), F.lit("1970-01-01").cast("date"))


def _of_last_days(value: Column, days: int) -> Column:
    """Sum over the last ``days`` days of the series, this one included.

    It is the difference of two running totals, so a long span costs no more than a short one.
    """
    series = Window.partitionBy(*S.SERIES_KEY).orderBy(DAY)
    until_now = F.sum(value).over(series.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum(value).over(series.rangeBetween(Window.unboundedPreceding, -days))
    return F.greatest(until_now - F.coalesce(before, F.lit(0.0)), F.lit(0.0))


# --- outflow forecast ---------------------------------------------------------

def outflow_forecast(base: DataFrame, horizon_days: int = 120, fit_days: int = 365) -> DataFrame:
    """Per series: outflow expected over the next ``horizon_days`` days.

    The daily rate is the least-squares slope of cumulative outflow against the
    day number over the last ``fit_days`` days of the series, so readings taken
    at uneven intervals weigh by the time they span. A negative slope cannot
    happen (outflow only accumulates); a series with fewer than two readings in
    the fit window gets the rate of its whole history over its span.
    """
    moved = with_movements(base).withColumn(DAY, _day_number())
    series = Window.partitionBy(*S.SERIES_KEY)
    cumulative = F.sum(F.coalesce(F.col("outflow"), F.lit(0.0))).over(
        Window.partitionBy(*S.SERIES_KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow))
    moved = moved.withColumns({"cum_outflow": cumulative, "last_day": F.max(DAY).over(series)})
    in_fit = F.col(DAY) > F.col("last_day") - fit_days
    fitted = moved.groupBy(*S.SERIES_KEY).agg(
        F.max("RecordDate").alias("last_date"),
        F.max(F.struct("RecordDate", "OnHand")).getField("OnHand").alias("onhand"),
        F.regr_slope(F.when(in_fit, F.col("cum_outflow")), F.when(in_fit, F.col(DAY)))
        .alias("fit_rate"),
        F.count_if(in_fit).alias("fit_readings"),
        F.sum(F.coalesce(F.col("outflow"), F.lit(0.0))).alias("total_outflow"),
        (F.max(DAY) - F.min(DAY)).alias("span_days"),
    )
    whole = F.try_divide(F.col("total_outflow"), F.col("span_days"))
    rate = F.coalesce(F.when(F.col("fit_readings") >= 2, F.col("fit_rate")), whole, F.lit(0.0))
    rate = F.greatest(rate, F.lit(0.0))
    return fitted.select(*S.SERIES_KEY, "last_date", "onhand",
                         rate.alias("daily_outflow_rate"),
                         F.lit(horizon_days).alias("horizon_days"),
                         (rate * horizon_days).alias("forecast_outflow"),
                         F.col("fit_readings").alias("readings_used"),
                         F.when(rate > 0, F.col("onhand") / rate).alias("days_until_empty"))


def forecast_item_outflow(spark: SparkSession, folder: str, horizon_days: int = 120
                          ) -> DataFrame:
    """Expected outflow of each item in each warehouse over the next 120 days."""
    return outflow_forecast(history_base(tables.yearly_history(spark, folder)), horizon_days)


# --- stock-out risk -------------------------------------------------------------

FEATURES = ["onhand", "rate_30", "rate_90", "rate_365", "cover_90", "inflow_90", "restocks_365"]


def series_features(base: DataFrame) -> DataFrame:
    """Per reading: stock on hand and its recent use, from trailing day windows."""
    moved = with_movements(base).withColumn(DAY, _day_number())
    out = F.coalesce(F.col("outflow"), F.lit(0.0))
    inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
    feats = moved.withColumns({
        "onhand": F.col("OnHand"),
        "rate_30": _of_last_days(out, 30) / 30.0,
        "rate_90": _of_last_days(out, 90) / 90.0,
        "rate_365": _of_last_days(out, 365) / 365.0,
        "inflow_90": _of_last_days(inflow, 90) / 90.0,
        "restocks_365": _of_last_days((inflow > 0).cast("double"), 365),
    })
    return feats.withColumn("cover_90", _cover_feature())


def _days_of_cover() -> Column:
    """Days until the stock is used up at the rate of the last 90 days; null without use."""
    return F.try_divide(F.col("onhand"), F.col("rate_90"))


def _cover_feature() -> Column:
    """Days of cover as the model sees them: ten years stand for more, and for no use at all."""
    return F.least(F.coalesce(_days_of_cover(), F.lit(3650.0)), F.lit(3650.0))


def labelled_snapshots(base: DataFrame, lead_time_days: int = 120,
                       stockout_level: float = 5.0) -> DataFrame:
    """Month-end readings with features and whether stock ran out within the lead time.

    The label is 1 when a later reading within ``lead_time_days`` days is at or
    below ``stockout_level``; snapshots whose whole lead time is not yet in the
    history are left out.
    """
    feats = series_features(base)
    ahead = (Window.partitionBy(*S.SERIES_KEY).orderBy(DAY).rangeBetween(1, lead_time_days))
    series = Window.partitionBy(*S.SERIES_KEY)
    month = Window.partitionBy(*S.SERIES_KEY, F.trunc("RecordDate", "month"))
    feats = feats.withColumns({
        "future_min": F.min("OnHand").over(ahead),
        "last_day": F.max(DAY).over(series),
        "month_last": F.max(DAY).over(month),
    })
    snaps = feats.filter((F.col(DAY) == F.col("month_last"))
                         & (F.col(DAY) + lead_time_days <= F.col("last_day")))
    label = F.coalesce(F.col("future_min") <= stockout_level, F.lit(False)).cast("double")
    return snaps.select(*S.SERIES_KEY, "RecordDate", *FEATURES, label.alias("label"))


@dataclass(frozen=True)
class StockoutModel:
    """A fitted logistic regression: weights of ``FEATURES`` and an intercept."""

    coefficients: tuple[float, ...]
    intercept: float

    def risk(self) -> Column:
        """Probability of running out, as a column expression over the features."""
        margin = F.lit(self.intercept)
        for name, weight in zip(FEATURES, self.coefficients):
            margin = margin + F.lit(weight) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def train_stockout_model(snapshots: DataFrame) -> StockoutModel:
    """Fit a logistic regression of the run-out label on the stock features.

    Training runs on the cluster; the result is a handful of numbers, so
    scoring is a plain column expression and no model object is shipped to
    tasks.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[assembler, lr]).fit(snapshots).stages[-1]
    return StockoutModel(tuple(float(w) for w in fitted.coefficients.toArray()),
                         float(fitted.intercept))


def current_features(base: DataFrame, levels: DataFrame) -> DataFrame:
    """Features of each captured item and warehouse today, one row for each.

    The daily captures continue the series of the history, so a pair that the
    history lacks is judged by its captures. Stock on hand is the latest
    captured quantity. Where no capture has one, it is the latest of the
    history; without any, all features are null.
    """
    typed = capture_defaults(levels).withColumn("ItemCode", strip_spaces(F.col("ItemCode")))
    pairs = typed.groupBy(*S.SERIES_KEY).agg(
        F.max_by("OnHand", F.when(F.col("OnHand").isNotNull(), F.col("captured_at"))).alias("captured"))
    known = typed.filter(F.col("OnHand").isNotNull() & F.col("captured_at").isNotNull())
    days = known.select(*S.SERIES_KEY, F.to_date("captured_at").alias("RecordDate"), "OnHand")
    series = largest_per_key(base.select(*days.columns).unionByName(days), S.HISTORY_KEY)
    recent = series_features(series).groupBy(*S.SERIES_KEY).agg(
        F.max_by(F.struct(*FEATURES), DAY).alias("recent"))
    same = [pairs[k].eqNullSafe(recent[k]) for k in S.SERIES_KEY]
    current = pairs.join(recent, same, "left").select(*[pairs[k] for k in S.SERIES_KEY], "captured", "recent.*")
    current = current.withColumn("onhand", F.coalesce("captured", "onhand"))
    return current.withColumn("cover_90", F.when(F.col("onhand").isNotNull(), _cover_feature()))


def stockout_risk_model(spark: SparkSession, folder: str, lead_time_days: int = 120,
                        stockout_level: float = 5.0) -> DataFrame:
    """Risk that each captured item runs out in its warehouse within the sea-freight lead time.

    ``days_of_cover`` is null without outflow in the last 90 days; an item whose
    quantity was never readable has a null risk.
    """
    base = history_base(tables.yearly_history(spark, folder))
    model = train_stockout_model(labelled_snapshots(base, lead_time_days, stockout_level))
    scored = current_features(base, tables.stock_levels(spark, folder))
    risk = model.risk()
    return scored.select(*S.SERIES_KEY, "onhand", F.col("rate_90").alias("avg_daily_outflow"),
                         _days_of_cover().alias("days_of_cover"), risk.alias("risk"),
                         (risk >= 0.5).alias("at_risk"))


# --- anomaly scores ---------------------------------------------------------------

# Robust z-scores above this count as anomalies (Iglewicz and Hoaglin).
ANOMALY_SCORE = 3.5
# The median absolute deviation of a normal sample is 0.6745 standard deviations.
MAD_TO_SIGMA = 1.4826


def change_anomaly_scores(report: DataFrame, min_scale: float = 1.0,
                          threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score each day-on-day change against its own series' typical change.

    The score is |change - median change| / (1.4826 * MAD) of the series, with
    the scale floored at ``min_scale`` units so a perfectly flat series does
    not divide by zero. Median and MAD are window aggregates over the series,
    on the partitioning the report already has.
    """
    keys = S.YEAR_SERIES_KEY
    series = Window.partitionBy(*keys)
    changes = report.withColumn("change", F.col("value") - F.col("prev_value"))
    with_median = changes.withColumn(
        "median_change", F.percentile_approx("change", 0.5, 100000).over(series))
    deviation = F.abs(F.col("change") - F.col("median_change"))
    with_mad = with_median.withColumn("mad", F.percentile_approx(deviation, 0.5, 100000).over(series))
    scale = F.greatest(F.col("mad") * MAD_TO_SIGMA, F.lit(min_scale))
    scored = with_mad.withColumn("score", deviation / scale)
    return scored.select(*keys, "RecordDate", "value", "prev_value", "change", "median_change",
                         "mad", "score", F.coalesce(F.col("score") > threshold, F.lit(False))
                         .alias("is_anomaly"))


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Implausibility score of every cleaned reading, learned from its own series."""
    return change_anomaly_scores(outlier_report(spark, folder))
