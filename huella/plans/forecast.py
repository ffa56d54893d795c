"""Forecasts: linear trend with 95% intervals, seasonal ARIMA, and the forecast fact.

The linear model is fitted by Spark's regression aggregates (``regr_*``),
one partial aggregate per series key; the horizon is generated with
``explode(sequence(1, h))``. Only the t quantile is computed in Python, on
the handful of distinct degrees of freedom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.session import checkpoint_dir
from huella import constants as K
from huella.functions.stats import t975
from huella.operators.lookups import bounded_broadcast
from huella.plans.series import ANNUAL_KEY, MONTHLY_KEY, month_index


def _fit(points: DataFrame, keys, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series, with centred sums."""
    yy = F.col(y).cast("double")
    xx = F.col(x).cast("double")
    return points.groupBy(*keys).agg(
        F.regr_count(yy, xx).alias("_n"),
        F.regr_slope(yy, xx).alias("_b"),
        F.regr_intercept(yy, xx).alias("_a"),
        F.regr_sxx(yy, xx).alias("_sxx"),
        F.regr_sxy(yy, xx).alias("_sxy"),
        F.regr_syy(yy, xx).alias("_syy"),
        F.regr_avgx(yy, xx).alias("_xbar"),
        F.max(F.when(F.col(y).isNotNull(), F.col(x))).alias("_xlast"))


def _with_t(fits: DataFrame) -> DataFrame:
    """Attach t(0.975, n - 2), computed once per distinct n and broadcast."""
    quantiles = (fits.select("_n").distinct()
                 .select("_n", t975(F.col("_n") - 2).alias("_t")))
    return fits.join(F.broadcast(quantiles), "_n", "left")


def _bands(x):
    """Forecast and bounds at position ``x`` for a fitted row."""
    fc = F.col("_a") + F.col("_b") * x
    s2 = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0)) \
        / (F.col("_n") - 2)
    half = F.when(F.col("_n") <= 2, F.lit(0.0)).otherwise(
        F.col("_t") * F.sqrt(s2 * (1.0 / F.col("_n")
                                   + (x - F.col("_xbar")) * (x - F.col("_xbar")) / F.col("_sxx"))))
    half = F.when(F.isnan(half), F.lit(0.0)).otherwise(half)
    return fc, fc - half, fc + half


def forecast_annual_linear(series: DataFrame, horizon: int = K.FORECAST_YEARS,
                           min_points: int = K.MIN_ANNUAL_POINTS) -> DataFrame:
    """Ten-year linear forecasts for annual series of ``min_points`` or more.

    x is the position in year order (missing years squeezed out).
    """
    from huella.plans.series import with_positions
    pts = with_positions(series, ANNUAL_KEY).filter(F.col("n_puntos") >= min_points)
    fits = _with_t(_fit(pts, ANNUAL_KEY, "posicion", "co2eq")
                   .join(pts.groupBy(*ANNUAL_KEY).agg(F.max("anio").alias("_last")), ANNUAL_KEY))
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    x = F.col("_n") - 1 + F.col("_h")
    fc, lo, hi = _bands(x)
    return steps.select(*ANNUAL_KEY, (F.col("_last") + F.col("_h")).cast("int").alias("anio"),
                        fc.alias("pronostico"), lo.alias("inferior"), hi.alias("superior"))


def forecast_monthly_linear(grid: DataFrame, horizon: int = K.FORECAST_MONTHS) -> DataFrame:
    """120-month linear forecasts on grid positions; null months are skipped."""
    span = grid.groupBy(*MONTHLY_KEY).agg(
        F.max(month_index("anio", "mes")).alias("_lastm"), F.max("posicion").alias("_lastpos"))
    fits = _fit(grid, MONTHLY_KEY, "posicion", "co2eq").filter(F.col("_n") >= 2)
    fits = _with_t(fits.join(span, MONTHLY_KEY))
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    x = F.col("_lastpos") + F.col("_h")
    fc, lo, hi = _bands(x)
    m = F.col("_lastm") + F.col("_h")
    return steps.select(*MONTHLY_KEY, F.floor(m / 12).cast("int").alias("anio"),
                        (m % 12 + 1).cast("int").alias("mes"),
                        fc.alias("pronostico"), lo.alias("inferior"), hi.alias("superior"))


SARIMA_SCHEMA = ("gas_codigo string, sector string, anio int, mes int, pronostico double, "
                 "inferior double, superior double, orden string")


def forecast_sarima(grid: DataFrame, chosen: DataFrame,
                    horizon: int = K.FORECAST_MONTHS) -> DataFrame:
    """Seasonal ARIMA forecasts for the series in ``chosen``.

    Each series goes to one executor call as an Arrow batch; series that
    cannot be fitted (gaps, too short, no finite model) return no rows.
    """
    from huella.plans.sarima import fit_and_forecast
    rows = grid.join(F.broadcast(chosen.select(*MONTHLY_KEY)), MONTHLY_KEY)
    return (rows.groupBy(*MONTHLY_KEY)
            .applyInPandas(fit_and_forecast(MONTHLY_KEY, horizon), SARIMA_SCHEMA))


def forecast_monthly(grid: DataFrame, chosen: DataFrame,
                     horizon: int = K.FORECAST_MONTHS) -> DataFrame:
    """Seasonal ARIMA for the chosen series, linear for the rest and for failed fits."""
    checkpoint_dir(grid.sparkSession)
    arima = forecast_sarima(grid, chosen, horizon).checkpoint()  # used twice, fitted once
    fitted = arima.select(*MONTHLY_KEY).distinct()
    linear = (forecast_monthly_linear(grid, horizon)
              .join(F.broadcast(fitted), MONTHLY_KEY, "left_anti"))
    return (arima.drop("orden").withColumn("modelo", F.lit("ARIMA"))
            .unionByName(linear.withColumn("modelo", F.lit("LINEAL"))))


def fact_forecasts(monthly: DataFrame, annual: DataFrame, monthly_fc: DataFrame,
                   annual_fc: DataFrame, run_time=None,
                   min_points: int = K.MIN_ANNUAL_POINTS) -> DataFrame:
    """History and forecasts of every series in one table.

    History rows carry both bounds equal to the value and model
    'HISTORICO'; annual history is kept only for series long enough to be
    forecast.
    """
    from huella.plans.series import with_positions
    stamp = F.lit(run_time).cast("timestamp_ntz") if run_time is not None \
        else F.localtimestamp().cast("timestamp_ntz")
    hist_m = monthly.select(
        F.lit("EDGAR").alias("fuente_datos_codigo"), "gas_codigo", "sector",
        F.lit("").alias("subsector"), "anio", "mes", F.col("co2eq").cast("double").alias("valor"))
    hist_a = (with_positions(annual, ANNUAL_KEY).filter(F.col("n_puntos") >= min_points)
              .select(*ANNUAL_KEY, "anio", F.lit(0).alias("mes"),
                      F.col("co2eq").cast("double").alias("valor")))
    history = (hist_m.unionByName(hist_a)
               .select("*", F.col("valor").alias("inferior"), F.col("valor").alias("superior"),
                       F.lit(True).alias("es_historico"), F.lit("HISTORICO").alias("modelo")))
    fut_m = monthly_fc.select(
        F.lit("EDGAR").alias("fuente_datos_codigo"), "gas_codigo", "sector",
        F.lit("").alias("subsector"), "anio", "mes", F.col("pronostico").alias("valor"),
        "inferior", "superior", F.lit(False).alias("es_historico"), "modelo")
    fut_a = annual_fc.select(
        *ANNUAL_KEY, "anio", F.lit(0).alias("mes"), F.col("pronostico").alias("valor"),
        "inferior", "superior", F.lit(False).alias("es_historico"), F.lit("LINEAL").alias("modelo"))
    return (history.unionByName(fut_m).unionByName(fut_a)
            .withColumn("fecha_prediccion", stamp))


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Rows and CO2e (2 decimals) by source, model and history flag."""
    return (forecasts.groupBy("fuente_datos_codigo", "modelo", "es_historico")
            .agg(F.count(F.lit(1)).cast("bigint").alias("filas"),
                 F.round(F.sum("valor"), 2).alias("total_co2eq")))


def forecast_periods(forecasts: DataFrame) -> DataFrame:
    """Distinct (anio, mes) periods of the forecast rows, for the calendar."""
    return forecasts.filter(~F.col("es_historico")).select("anio", "mes").distinct()


def with_member_keys(forecasts: DataFrame, dim_time: DataFrame, dim_gas: DataFrame,
                     dim_sector: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Forecast rows with the keys of their period, gas, sector and source members.

    A series that pools the subsectors of a sector refers to the sector's member with a
    blank subsector or, where there is none, to the first one.
    """
    codes = F.create_map(*[F.lit(x) for code, origin in K.ORIGIN.items() for x in (origin, code)])
    members = dim_sector.select(
        F.try_element_at(codes, "clasificacion_origen").alias("fuente_datos_codigo"),
        "sector", "subsector", "sector_sk")
    pooled = members.groupBy("fuente_datos_codigo", "sector").agg(
        F.min_by("sector_sk", F.struct("subsector", "sector_sk")).alias("_pooled"))
    return (forecasts
            .join(bounded_broadcast(dim_time.select("anio", "mes", "id_tiempo")), ["anio", "mes"], "left")
            .join(bounded_broadcast(dim_gas.select("gas_codigo", "gas_sk")), "gas_codigo", "left")
            .join(bounded_broadcast(dim_source.select("fuente_datos_codigo", "fuente_datos_sk")),
                  "fuente_datos_codigo", "left")
            .join(bounded_broadcast(members), ["fuente_datos_codigo", "sector", "subsector"], "left")
            .join(bounded_broadcast(pooled), ["fuente_datos_codigo", "sector"], "left")
            .withColumn("sector_sk", F.when(F.col("subsector") == "", F.coalesce("sector_sk", "_pooled"))
                        .otherwise(F.col("sector_sk")))
            .drop("_pooled"))


def forecast_backtest(grid: DataFrame, holdout: int = 24, n_arima: int = K.ARIMA_SERIES) -> DataFrame:
    """Held-out accuracy of the monthly forecasts.

    The last ``holdout`` grid months of every series are hidden; the models
    are chosen and fitted on the months before them exactly as for the real
    forecast (seasonal ARIMA for the ``n_arima`` longest, linear for the
    rest and for failed fits) and forecast the hidden months. Per series and
    model: held-out months with a value, mean absolute error, root mean
    squared error, mean absolute percentage error (months with a non-zero
    value) and the share of values inside the 95% interval. The linear
    model's interval bounds the mean line, so its coverage of single months
    is low by design; the seasonal model's is a prediction interval. Series
    with fewer than two training values are not scored.
    """
    from pyspark.sql import Window
    from huella.plans.series import longest_series
    whole = Window.partitionBy(*MONTHLY_KEY)
    marked = grid.select("*", (F.col("posicion")
                               > F.max("posicion").over(whole) - holdout).alias("_held"))
    train = marked.filter(~F.col("_held")).drop("_held")
    actual = (marked.filter(F.col("_held") & F.col("co2eq").isNotNull())
              .select(*MONTHLY_KEY, "anio", "mes", F.col("co2eq").cast("double").alias("_y")))
    observed = train.filter(F.col("co2eq").isNotNull())
    chosen = longest_series(observed.select(*MONTHLY_KEY, "anio", "mes", "co2eq"), n_arima)
    predicted = forecast_monthly(train, chosen, holdout)
    scored = predicted.join(actual, [*MONTHLY_KEY, "anio", "mes"])
    err = F.col("pronostico") - F.col("_y")
    return scored.groupBy(*MONTHLY_KEY, "modelo").agg(
        F.count(F.lit(1)).cast("bigint").alias("meses"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("_y") != 0, F.abs(err) / F.abs(F.col("_y")))).alias("mape"),
        F.avg(F.col("_y").between(F.col("inferior"), F.col("superior")).cast("double"))
        .alias("cobertura"))
