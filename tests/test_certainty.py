"""Bootstrap limits of department rates and scores against resampling row by row, on made-up encounters."""

from __future__ import annotations

import random

import numpy as np

from tests.builders import clean_rows, raw_rows
from wardstat.plans import encounters, kpis
from wardstat.plans.certainty import readmission_rate_intervals


def test_limits_match_resampling_whole_encounters(spark):
    rng = random.Random(3)
    rows = []
    for i in range(420):
        department = rng.choice("AABC")
        row = {"encounter_id": i, "medical_specialty": department, "time_in_hospital": rng.choice(["1", "2.5", "7" if department == "B" else "3", "?"])}
        row["readmitted"] = "<30" if rng.random() < {"A": 0.1, "B": 0.3, "C": 0.2}[department] else "NO"
        rows += [row] * rng.choice([1, 1, 1, 6])
    weighted = encounters.enriched_weights(encounters.standardize_encounters(clean_rows(spark, rows)), raw_rows(spark, []), ())
    departments = kpis.readmission_by_department(weighted, min_visits=1)
    found = {r.medical_specialty: r for r in readmission_rate_intervals(departments, weighted).collect()}
    again = {r.medical_specialty: r for r in readmission_rate_intervals(departments, weighted.repartition(5)).collect()}
    assert found == again and set(found) == set("ABC")

    sums = np.zeros((420, 3, 4))
    for r in rows:
        stay = None if r["time_in_hospital"] == "?" else float(r["time_in_hospital"])
        sums[r["encounter_id"], "ABC".index(r["medical_specialty"])] += [1, r["readmitted"] == "<30", stay is not None, stay or 0]
    picks = np.random.default_rng(5).multinomial(420, np.full(420, 1 / 420), 6000)
    visits, back, stays, days = np.einsum("re,eds->srd", picks, sums)
    rate, stay = 100 * back / visits, days / stays
    scaled = [(x - x.min(1, keepdims=True)) / np.ptp(x, 1, keepdims=True) for x in (rate, stay)]
    score = 100 * (1 - sum(scaled) / 2)
    for i, name in enumerate("ABC"):
        for values, low, high in ((rate, "rate_low", "rate_high"), (score, "score_low", "score_high")):
            least, low_top, high_least, most = np.percentile(values[:, i], [0.5, 5, 95, 99.5])
            assert least - 1e-6 <= found[name][low] <= low_top + 1e-6 and high_least - 1e-6 <= found[name][high] <= most + 1e-6


def test_a_single_department_has_no_score(spark):
    rows = [{"encounter_id": i, "medical_specialty": "A", "time_in_hospital": "2", "readmitted": "NO"} for i in range(5)]
    weighted = encounters.enriched_weights(encounters.standardize_encounters(clean_rows(spark, rows)), raw_rows(spark, []), ())
    (row,) = readmission_rate_intervals(kpis.readmission_by_department(weighted, min_visits=1), weighted).collect()
    assert row.rate_low == row.rate_high == 0 and row.efficiency_score is row.score_low is row.score_high is None
    assert readmission_rate_intervals(kpis.readmission_by_department(weighted), weighted).count() == 0
