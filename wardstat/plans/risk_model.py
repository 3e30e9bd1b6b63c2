"""30-day readmission risk: a logistic regression over encounter attributes.

Each encounter of the cleaned layer (copies collapsed) gets its department,
stay and admission code as standardized, and the age band and insulin status of
its latest raw line. The label is readmitted = '<30'; rows with a NULL outcome
are scored but not trained on. A hash of the encounter id holds out a fixed
share of encounters to measure the model on rows it never saw.

Training is distributed (pyspark.ml gathers gradient sums with tree
aggregation); only the fitted coefficients, one per feature level, reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.measures import readmitted_within_30_days
from wardstat.functions.text import fill_missing, trim_spaces
from wardstat.operators.versions import pick_versions
from wardstat.plans.encounters import encounter_key, standardize_encounters, valid_raw_lines

CATEGORICAL = ("age_band", "insulin_status", "department", "admission_type")
# Share of encounters (by id hash, in 1/100ths) held out from training.
HOLDOUT_PERCENT = 20


def department_level() -> F.Column:
    """The department as a model level. Blank names and merged lines, which run over several fields, have one level each."""
    name = F.col("medical_specialty")
    return F.when(name == "", "(blank)").when(name.contains(","), "(merged line)").otherwise(name)


def encounter_features(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per encounter id with model inputs, the label and the holdout flag."""
    std = standardize_encounters(clean.dropDuplicates(["encounter_id"]))
    latest = pick_versions(
        valid_raw_lines(raw).select(
            encounter_key().alias("encounter_id"),
            "ingested_at",
            "file_id",
            trim_spaces("age").alias("age"),
            fill_missing("insulin").alias("insulin"),
        ),
        "encounter_id",
        order=("ingested_at", "file_id"),
        values=("age", "insulin"),
        latest="v",
    ).select("encounter_id", F.col("v.age").alias("age"), F.col("v.insulin").alias("insulin"))
    rows = std.join(latest, "encounter_id", "left")
    return rows.select(
        "encounter_id",
        "medical_specialty",
        "age",
        F.coalesce("insulin", F.lit("Unknown")).alias("insulin"),
        "time_in_hospital",
        "admission_type_id",
        "readmitted",
        F.coalesce("age", F.lit("Unknown")).alias("age_band"),
        F.coalesce("insulin", F.lit("Unknown")).alias("insulin_status"),
        department_level().alias("department"),
        F.coalesce(F.col("admission_type_id").cast("string"), F.lit("none")).alias("admission_type"),
        F.coalesce("time_in_hospital", F.lit(0.0)).alias("stay_days"),
        F.col("time_in_hospital").isNull().cast("double").alias("stay_missing"),
        readmitted_within_30_days().cast("double").alias("label"),
        (F.pmod(F.xxhash64("encounter_id"), F.lit(100)) < F.lit(HOLDOUT_PERCENT)).alias("holdout"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=[*encoded, "stay_days", "stay_missing"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled encounters outside the holdout."""
    training = features.where(~F.col("holdout") & F.col("readmitted").isNotNull())
    return risk_pipeline().fit(training)


def holdout_auc(model: PipelineModel, features: DataFrame) -> float | None:
    held = features.where(F.col("holdout") & F.col("readmitted").isNotNull())
    scored = model.transform(held)
    if scored.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def model_terms(model: PipelineModel, features: DataFrame) -> list[tuple[str, float]]:
    """(term, coefficient) for every slot of the feature vector, plus the intercept.

    Slot names come from the assembled vector's attribute metadata, e.g.
    'insulin_status=Up' for the one-hot slot of that level.
    """
    assembled = model.transform(features.limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in assembled.values():
        for attr in group:
            name = attr["name"]
            for col in CATEGORICAL:
                prefix = f"{col}_vec_"
                if name.startswith(prefix):
                    name = f"{col}={name[len(prefix):]}"
            names[attr["idx"]] = name
    lr = model.stages[-1]
    coefficients = lr.coefficients.toArray().tolist()
    return [*((names.get(i, f"slot_{i}"), c) for i, c in enumerate(coefficients)), ("intercept", float(lr.intercept))]


def risk_model_summary(features: DataFrame) -> DataFrame:
    """Coefficients and odds ratios of the fitted model, with its held-out AUC and row counts."""
    spark = features.sparkSession
    features = features.persist()
    try:
        model = fit_risk_model(features)
        auc = holdout_auc(model, features)
        counts = features.where(F.col("readmitted").isNotNull()).groupBy("holdout").count().collect()
        by_split = {r["holdout"]: r["count"] for r in counts}
        terms = model_terms(model, features)
    finally:
        features.unpersist()
    rows = [(t, c, auc, by_split.get(False, 0), by_split.get(True, 0)) for t, c in terms]
    summary = spark.createDataFrame(
        rows, "term string, coefficient double, holdout_auc double, training_rows bigint, holdout_rows bigint"
    )
    return summary.select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio"), "holdout_auc", "training_rows", "holdout_rows"
    )


def score_encounters(model: PipelineModel, features: DataFrame, deciles: int = 10) -> DataFrame:
    """Every encounter with its predicted 30-day risk and risk decile, highest risk first.

    Deciles come from approximate quantiles of the scores (nine numbers on the
    driver); tied scores share the higher decile. `follow_up` marks the top one.
    """
    scored = model.transform(features).withColumn("risk", vector_to_array("probability")[1])
    cuts = scored.approxQuantile("risk", [i / deciles for i in range(1, deciles)], 0.001)
    decile = F.lit(1)
    for c in cuts:
        decile = decile + F.when(F.col("risk") >= F.lit(c), 1).otherwise(0)
    return (
        scored.select(
            "encounter_id",
            "medical_specialty",
            "age",
            "insulin",
            "time_in_hospital",
            "admission_type_id",
            "readmitted",
            "risk",
        )
        .withColumn("risk_decile", decile.cast("int"))
        .withColumn("follow_up", F.col("risk_decile") == F.lit(deciles))
        .orderBy(F.desc("risk"), F.asc("encounter_id"))
    )
