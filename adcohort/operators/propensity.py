"""Payer propensity: which new devices will pay within 7 days.

A logistic regression (Spark ML, trained distributed) on what is known at
activation: platform, app, channel, winning tier and device model.
Training uses cohorts activated before a cutoff; devices activated on or after
it are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.functions.times import MICROS_PER_SECOND, day_of
from adcohort.session import materialize

LABEL_WINDOW_SECONDS = 7 * 86_400
# Known at activation.  The tier is crossed with the platform because tier
# numbers name different identifiers on Android and iOS.  The ad plan is left
# out by default: hundreds of plans with a few devices each add noise.
FEATURES = ["os", "app_id", "channel_id", "os_tier", "model"]
_KEY = ["os", "app_id", "device_id"]


def payer_labels(attribution: DataFrame, activations: DataFrame, payments: DataFrame) -> DataFrame:
    """Activations with their features and whether the device paid within 7 days."""
    models = activations.select(*_KEY, "model")
    window_end = F.timestamp_micros(F.unix_micros("active_ts")
                                    + F.lit(LABEL_WINDOW_SECONDS * MICROS_PER_SECOND))
    acts = attribution.join(models, _KEY, "left")
    paid = (acts.select(*_KEY, "active_ts")
            .join(payments.select(*_KEY, F.col("event_ts").alias("_pay_ts")), _KEY)
            .filter((F.col("_pay_ts") >= F.col("active_ts")) & (F.col("_pay_ts") <= window_end))
            .select(*_KEY).distinct().withColumn("label", F.lit(1.0)))
    return (acts.join(paid, _KEY, "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumn("active_date", day_of(F.col("active_ts"))))


def payer_propensity(labelled: DataFrame, cutoff_days: int = 15) -> DataFrame:
    """Scores in [0, 1] for devices activated on or after the cutoff date.

    Indexing, fitting and scoring all read the devices, so those are stored first.
    """
    labelled = materialize(labelled.withColumn("os_tier", F.concat_ws("-", F.col("os"), F.col("tier")))
                           .select(*dict.fromkeys([*_KEY, "label", "active_date", *FEATURES])), "labelled")
    first_day = labelled.agg(F.min("active_date").alias("d")).first()["d"]
    if first_day is None:
        return labelled.select(*_KEY, F.lit(None).cast("double").alias("score")).filter(F.lit(False))
    cutoff = F.date_add(F.lit(first_day), cutoff_days)
    data = labelled.select(
        *_KEY, "label", "active_date",
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(f"f_{c}") for c in FEATURES])
    train = data.filter(F.col("active_date") < cutoff)
    score = data.filter(F.col("active_date") >= cutoff)
    indexers = [StringIndexer(inputCol=f"f_{c}", outputCol=f"i_{c}", handleInvalid="keep")
                for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in FEATURES],
                            outputCols=[f"v_{c}" for c in FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"v_{c}" for c in FEATURES], outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(regParam=0.05, elasticNetParam=0.0,
                                                maxIter=50)]).fit(train)
    return (model.transform(score)
            .select(*_KEY, vector_to_array("probability")[1].alias("score")))
