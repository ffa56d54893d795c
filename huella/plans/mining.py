"""Mining over annual series: profiles, clusters, anomalies and a classifier.

Profiles and labels are Spark aggregates; clustering and the decision tree
are MLlib estimators; the Isolation Forest runs per series in a grouped-map
function. Series keys are (source, gas, sector, subsector).
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.lookups import bounded_broadcast
from huella.operators.selection import exact_median
from huella.plans.series import ANNUAL_KEY, with_positions

LABELS = ("ALTO", "BAJO")  # class 0 and class 1 of the classifier
FEATURES = ("gas_sk", "sector_sk", "anio")
RULES_SCHEMA = "rule_id int, rule_text string, accuracy decimal(5,2)"


def series_profile(series: DataFrame, min_points: int = K.MIN_ANNUAL_POINTS) -> DataFrame:
    """Mean level and relative linear trend of each series of ``min_points``+ years."""
    pts = with_positions(series, ANNUAL_KEY).filter(F.col("n_puntos") >= min_points)
    y = F.col("co2eq").cast("double")
    prof = pts.groupBy(*ANNUAL_KEY).agg(
        F.count(F.lit(1)).alias("n_puntos"), F.avg(y).alias("media"),
        F.regr_slope(y, F.col("posicion").cast("double")).alias("pendiente"))
    return prof.select(
        *ANNUAL_KEY, F.col("n_puntos").cast("bigint"), "media",
        F.when(F.col("media") > 0, F.col("pendiente") / F.col("media"))
         .otherwise(F.lit(0.0)).alias("tendencia"))


def standardize(profiles: DataFrame, cols=("media", "tendencia")) -> DataFrame:
    """z-scores using the population standard deviation (0 taken as 1)."""
    # Mean and deviation are scalars: fetched once, applied as literals.
    stats = profiles.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                         *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]).first()
    zs = []
    for c in cols:
        mean, sd = stats[f"_m_{c}"], stats[f"_s_{c}"]
        sd = 1.0 if sd == 0 else sd
        zs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).cast("double").alias(f"z_{c}"))
    return profiles.select(*profiles.columns, *zs)


def cluster_series(standardized: DataFrame, k: int = K.KMEANS_K, starts: int = K.KMEANS_STARTS,
                   seed: int = K.SEED) -> DataFrame:
    """K-Means on (z_media, z_tendencia), best of ``starts`` seeded runs.

    Cluster ids are renumbered 0..k-1 by ascending mean ``media`` and each
    cluster is labelled from its mean trend and level. Fewer than ``k``
    series give no rows.
    """
    schema = ("fuente_datos_codigo string, gas_codigo string, sector string, subsector string, "
              "cluster_id int, cluster_label string, emision_promedio decimal(18,6), "
              "tendencia decimal(18,6)")
    spark = standardized.sparkSession
    feats = VectorAssembler(inputCols=["z_media", "z_tendencia"], outputCol="features") \
        .transform(standardized).cache()
    if feats.count() < k:
        feats.unpersist()
        return spark.createDataFrame([], schema)
    def fit(i):
        model = KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-9).fit(feats)
        return model.summary.trainingCost, i, model

    # The starts are independent jobs; submitting them together lets the
    # scheduler overlap them. The lowest cost wins, the earliest seed on ties.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=starts) as pool:
        fits = list(pool.map(fit, range(starts)))
    best = min(fits, key=lambda f: (f[0], f[1]))
    assigned = best[2].transform(feats).drop("features")
    feats.unpersist()
    clusters = assigned.groupBy("prediction").agg(F.avg("media").alias("_cm"),
                                                  F.avg("tendencia").alias("_ct"))
    ranked = clusters.select("prediction", "_cm", "_ct",
                             (F.rank().over(_order_all("_cm")) - 1).cast("int").alias("cluster_id"))
    median = clusters.agg(F.median("_cm")).first()[0]
    label = (F.when(F.col("_ct") > K.TREND_HIGH, "CRECIMIENTO ALTO")
              .when(F.col("_ct") < -K.TREND_HIGH, "DECRECIENTE")
              .when(F.col("_cm") > F.lit(median), "ESTABLE ALTO")
              .otherwise("ESTABLE BAJO"))
    ranked = ranked.select("prediction", "cluster_id", label.alias("cluster_label"))
    return assigned.join(F.broadcast(ranked), "prediction").select(
        *ANNUAL_KEY, "cluster_id", "cluster_label",
        F.round(F.col("media"), 6).cast("decimal(18,6)").alias("emision_promedio"),
        F.round(F.col("tendencia"), 6).cast("decimal(18,6)").alias("tendencia"))


def _order_all(col: str):
    from pyspark.sql import Window
    return Window.orderBy(F.col(col), F.col("prediction"))


def label_by_median(series: DataFrame, min_rows: int = K.MIN_LABEL_ROWS) -> DataFrame:
    """ALTO when strictly above the median of all points, else BAJO.

    The median is exact (mean of the two middle values for an even count);
    fewer than ``min_rows`` points give no rows.
    """
    out = series.filter(F.lit(series.count() >= min_rows))
    median = exact_median(series, "co2eq")
    return out.select(
        *ANNUAL_KEY, "anio", F.col("co2eq").cast("decimal(18,6)").alias("emision_co2eq"),
        F.when(F.col("co2eq").cast("double") > F.lit(median), F.lit(LABELS[0]))
         .otherwise(F.lit(LABELS[1])).alias("nivel_emision"))


def with_feature_keys(features: DataFrame, dim_gas: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Add the gas and sector surrogate keys the classifier uses as numbers."""
    origin = F.create_map(*[x for k, v in K.ORIGIN.items() for x in (F.lit(k), F.lit(v))])
    sectors = dim_sector.select(F.col("clasificacion_origen").alias("_origin"), "sector",
                                "subsector", "sector_sk")
    return (features
            .join(bounded_broadcast(dim_gas.select("gas_codigo", "gas_sk")), "gas_codigo", "left")
            .withColumn("_origin", F.try_element_at(origin, F.col("fuente_datos_codigo")))
            .join(bounded_broadcast(sectors), ["_origin", "sector", "subsector"], "left")
            .drop("_origin"))


def train_tree(keyed: DataFrame, depth: int = K.TREE_DEPTH, min_leaf: int = K.TREE_MIN_LEAF,
               seed: int = K.SEED):
    """Decision tree of ALTO (0) / BAJO (1) on gas key, sector key and year.

    Returns (model, training accuracy, rows). ``maxBins`` covers every
    distinct feature value, so splits are exact.
    """
    data = (keyed.filter(F.col("gas_sk").isNotNull() & F.col("sector_sk").isNotNull())
            .select(*[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.when(F.col("nivel_emision") == LABELS[0], 0.0).otherwise(1.0).alias("label")))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data).cache()
    distinct = data.agg(*[F.countDistinct(c).alias(c) for c in FEATURES]).first()
    bins = max(32, *[int(distinct[c]) for c in FEATURES])
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed,
                                   maxBins=bins).fit(data)
    scored = model.transform(data)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    rows = data.count()
    data.unpersist()
    return model, accuracy, rows


def tree_text(model) -> str:
    """The tree as readable rules, with feature and class names put in."""
    import re
    # Drop the random model uid so the text repeats run after run.
    text = re.sub(r"uid=[^,]*, ", "", model.toDebugString)
    for i, name in enumerate(FEATURES):
        text = text.replace(f"feature {i} ", f"{name} ")
    for i, name in enumerate(LABELS):
        text = text.replace(f"Predict: {float(i)}", f"Predict: {name}")
    return text


def classification_report(spark: SparkSession, model, accuracy: float, rows: int) -> DataFrame:
    return spark.createDataFrame(
        [(rows, float(round(accuracy, 4)), model.depth, model.numNodes)],
        "filas bigint, accuracy double, profundidad int, nodos int")


def rules_table(spark: SparkSession, model, accuracy: float) -> DataFrame:
    from decimal import Decimal
    return spark.createDataFrame(
        [(1, tree_text(model), Decimal(str(round(accuracy, 2))))],
        RULES_SCHEMA)


def importance_table(spark: SparkSession, model) -> DataFrame:
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(name, float(imp[i])) for i, name in enumerate(FEATURES)],
                                 "feature string, importance double")


ANOMALY_SCHEMA = ("fuente_datos_codigo string, gas_codigo string, sector string, "
                  "subsector string, anio int, emision_real double, anomaly_score double, "
                  "es_anomalo boolean")


def detect_anomalies(series: DataFrame, min_points: int = K.MIN_ANNUAL_POINTS,
                     contamination: float = K.ANOMALY_CONTAMINATION,
                     seed: int = K.SEED) -> DataFrame:
    """Isolation Forest score and flag for every point of each non-constant series."""
    from huella.plans.isolation import score_series
    return (series.groupBy(*ANNUAL_KEY)
            .applyInPandas(score_series(ANNUAL_KEY, min_points, contamination, seed),
                           ANOMALY_SCHEMA))


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Points scored, anomalies and their percentage (denominator at least 1)."""
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("puntos"),
                      F.count_if(F.col("es_anomalo")).cast("bigint").alias("anomalias")) \
        .select("puntos", "anomalias",
                F.round(F.col("anomalias") * 100.0 / F.greatest(F.col("puntos"), F.lit(1)), 2)
                .alias("porcentaje"))
