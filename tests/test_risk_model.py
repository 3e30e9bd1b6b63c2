"""Readmission risk model: held-out accuracy on a planted signal, and whole scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import clean_rows, raw_rows
from wardstat import entrypoints as q
from wardstat.plans import risk_model


def test_learns_a_planted_signal_on_held_out_rows(spark):
    # Made-up encounters: insulin 'Up' is readmitted within 30 days, others are not.
    n = 3000
    clean = clean_rows(
        spark,
        [
            {"encounter_id": i, "readmitted": "<30" if i % 3 == 0 else "NO", "medical_specialty": "Cardiology"}
            for i in range(n)
        ],
    )
    raw = raw_rows(
        spark,
        [{"encounter_id": str(i), "insulin": "Up" if i % 3 == 0 else "Steady", "age": "[50-60)"} for i in range(n)],
    )
    features = risk_model.encounter_features(clean, raw)
    model = risk_model.fit_risk_model(features)
    assert risk_model.holdout_auc(model, features) > 0.95
    summary = {r.term: r.coefficient for r in risk_model.risk_model_summary(features).collect()}
    assert summary["insulin_status=Up"] > summary["insulin_status=Steady"]


def test_every_encounter_is_scored_once(spark, sf001):
    scored = q.risk_scored_encounters(spark, sf001)
    encounters = q.standardized_encounters(spark, sf001).select("encounter_id").distinct().count()
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("encounter_id").alias("ids"),
        F.min("risk").alias("lo"),
        F.max("risk").alias("hi"),
        F.count_if("follow_up").alias("follow"),
    ).first()
    assert stats.rows == stats.ids == encounters
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert 0 < stats.follow < stats.rows


def test_model_summary_reports_every_level(spark, sf001):
    rows = q.readmission_risk_model(spark, sf001).collect()
    terms = {r.term for r in rows}
    assert "intercept" in terms and "stay_days" in terms
    assert any(t.startswith("age_band=") for t in terms)
    assert rows[0].training_rows > rows[0].holdout_rows > 0
    assert rows[0].holdout_auc is None or 0.0 <= rows[0].holdout_auc <= 1.0
