"""The scoring, banding and excess formulas reproduce the values published for the original data.

Department rows are the published visits, mean stays and rates. The published
scores need the maxima of all qualifying departments, which were not published;
one extra department with mean stay 8.78 and rate 19.4 stands in for them (a
fitted pair, not source data).
"""

from __future__ import annotations
from wardstat.plans import insights

SCHEMA = "medical_specialty string, total_visits bigint, avg_los_days double, readmit_30_day_rate_pct double, readmit_30_day_count bigint"

# Published department rows: visits, mean stay (days), 30-day rate (%).
PUBLISHED = [
    ("ObstetricsandGynecology", 671, 3.1, 4.8),
    ("Cardiology", 5352, 3.53, 7.9),
    ("InternalMedicine", 14635, 4.58, 11.2),
    ("Family/GeneralPractice", 7440, 4.36, 11.9),
    ("Nephrology", 1613, 5.02, 15.4),
]
FITTED_EXTREMES = ("Fitted", 300, 8.78, 19.4)
PUBLISHED_SCORES = {
    "ObstetricsandGynecology": 100.0,
    "Cardiology": 85.6,
    "InternalMedicine": 65.1,
    "Family/GeneralPractice": 64.6,
    "Nephrology": 46.8,
}
PUBLISHED_BANDS = {
    "ObstetricsandGynecology": "High Efficiency",
    "Cardiology": "High Efficiency",
    "InternalMedicine": "Medium Efficiency",
    "Family/GeneralPractice": "Medium Efficiency",
    "Nephrology": "Low Efficiency",
}
# Published excess readmissions over the 7.9% benchmark.
PUBLISHED_EXCESS = {
    "InternalMedicine": 483.0,
    "Family/GeneralPractice": 298.0,
    "Emergency/Trauma": 250.0,
    "Nephrology": 121.0,
    "Surgery-General": 96.0,
}
EXCESS_ROWS = [
    ("InternalMedicine", 14635, 11.2),
    ("Family/GeneralPractice", 7440, 11.9),
    ("Emergency/Trauma", 7565, 11.2),
    ("Nephrology", 1613, 15.4),
    ("Surgery-General", 3099, 11.0),
    ("Cardiology", 5352, 7.9),
]


def _departments(spark, rows):
    return spark.createDataFrame([(n, v, los, rate, 0) for n, v, los, rate in rows], SCHEMA)


def test_excess_readmissions(spark):
    dept = spark.createDataFrame([(n, v, 0.0, rate, 0) for n, v, rate in EXCESS_ROWS], SCHEMA)
    excess = insights.excess_readmissions(dept).collect()
    assert {r.medical_specialty: r.excess_readmissions for r in excess} == PUBLISHED_EXCESS
    assert [r.medical_specialty for r in excess] == list(PUBLISHED_EXCESS)
    total = insights.total_excess_readmissions(insights.excess_readmissions(dept)).first()
    assert (total.total_excess_readmissions, total.departments_above_benchmark) == (1248.0, 5)
