"""Edge cases of the cleaning and KPI rules, on rows built inside each test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import admission_lookup, clean_rows, raw_rows
from wardstat.plans import encounters, insights, kpis


def _std(spark, rows):
    return encounters.standardize_encounters(clean_rows(spark, rows))


def _weighted_from_clean(spark, rows):
    """Enriched counted form where every cleaned row matches no raw line."""
    std = _std(spark, rows)
    return encounters.enriched_weights(std, raw_rows(spark, []))


def test_department_standardization_checks_sentinel_before_trim(spark):
    values = [None, "?", " ? ", "", " A ", "Unknown", "\tB", " C", "d"]
    got = [r.medical_specialty for r in _std(spark, [{"medical_specialty": v} for v in values]).collect()]
    assert got == ["Unknown", "Unknown", "?", "", "A", "Unknown", "\tB", " C", "d"]


def test_stay_and_admission_code_parsing(spark):
    stays = ["3", " 3", "3.0", "-1", "99", "?", "4 days", None, "\t3", "3 "]
    got = [r.time_in_hospital for r in _std(spark, [{"time_in_hospital": s} for s in stays]).collect()]
    assert got == [3.0, 3.0, 3.0, -1.0, 99.0, None, None, None, None, 3.0]
    codes = ["1", " 1", "01", "1.0", "9", "?", None, "admission_type_id"]
    got = [r.admission_type_id for r in _std(spark, [{"admission_type_id": c} for c in codes]).collect()]
    assert got == [1, 1, 1, None, 9, None, None, None]


def test_outcome_counting_rules(spark):
    outcomes = ["<30", ">30", "NO", None, "no"]
    weighted = _weighted_from_clean(spark, [{"readmitted": o, "age": None} for o in outcomes])
    row = kpis.readmission_risk_profile(weighted, min_patients=1).collect()[0]
    assert (row.total_patients, row.readmit_30_day_count, row.any_readmit_count) == (5, 1, 3)
    assert (row.readmit_30_day_rate_pct, row.any_readmit_rate_pct) == (20.0, 60.0)


def test_mean_skips_unparsed_stays_but_visits_count_them(spark):
    std = _std(spark, [{"time_in_hospital": s} for s in ("2", "4", "?")])
    row = kpis.avg_length_of_stay_by_department(std).collect()[0]
    assert (row.avg_length_of_stay_days, row.total_visits) == (3.0, 3)


def test_mean_rounds_half_up_from_decimal_text(spark):
    # 23 of 40 stays of 1 day and 17 of 0 days: mean 0.575 rounds to 0.58.
    std = _std(spark, [{"time_in_hospital": "1"}] * 23 + [{"time_in_hospital": "0"}] * 17)
    assert kpis.avg_length_of_stay_by_department(std).collect()[0].avg_length_of_stay_days == 0.58


def test_rare_admission_types_bucketed_once(spark):
    rows = [{"admission_type_id": "1"}] * 500 + [{"admission_type_id": "2"}] * 499 + [{"admission_type_id": "9"}]
    got = {r.admission_type_bucketed: r.total_visits for r in kpis.patient_volume_by_admission_type(_std(spark, rows), admission_lookup(spark)).collect()}
    assert got == {"Emergency": 500, "Other": 500}
    rows = [{"admission_type_id": "9"}] * 500 + [{"admission_type_id": "2"}]
    got = {r.admission_type_bucketed: r.total_visits for r in kpis.patient_volume_by_admission_type(_std(spark, rows), admission_lookup(spark)).collect()}
    assert got == {None: 500, "Other": 1}


def _department(name, visits, stay="3", r30=0):
    return [{"medical_specialty": name, "time_in_hospital": stay, "readmitted": "<30" if i < r30 else "NO"} for i in range(visits)]


def test_zero_stay_range_gives_null_scores_and_low_band(spark):
    rows = _department("A", 200, "3") + _department("B", 200, "3") + _department("C", 200, "3", r30=20)
    dept = kpis.readmission_by_department(_weighted_from_clean(spark, rows))
    assert [r.efficiency_score for r in dept.collect()] == [None, None, None]
    bands = insights.efficiency_bands(dept, min_visits=1).collect()
    assert {r.efficiency_band for r in bands} == {"Low Efficiency"}


def test_visit_thresholds_and_unrescaled_scores(spark):
    rows = (
        _department("A", 199, "2")
        + _department("B", 200, "2", r30=10)
        + _department("C", 499, "5", r30=100)
        + _department("D", 500, "3", r30=40)
    )
    dept = kpis.readmission_by_department(_weighted_from_clean(spark, rows))
    scores = {r.medical_specialty: r.efficiency_score for r in dept.collect()}
    assert set(scores) == {"B", "C", "D"}
    banded = insights.efficiency_bands(dept).collect()
    assert [(r.medical_specialty, r.efficiency_score) for r in banded] == [("D", scores["D"])]


def test_excess_uses_rounded_rate_and_strict_benchmark(spark):
    schema = "medical_specialty string, total_visits bigint, readmit_30_day_rate_pct double, readmit_30_day_count bigint"
    dept = spark.createDataFrame(
        [("A", 1000, 7.9, 79), ("B", 1000, 8.0, 80), ("C", 2783, 9.68, 269)], schema
    )
    got = {r.medical_specialty: r.excess_readmissions for r in insights.excess_readmissions(dept).collect()}
    # (9.68 - 7.9) / 100 * 2783 is 49.53..., and B's 0.1% of 1000 is 1.0.
    assert got == {"B": 1.0, "C": 50.0}
    none = insights.total_excess_readmissions(insights.excess_readmissions(dept.where("medical_specialty = 'A'"))).collect()
    assert [tuple(r) for r in none] == [(None, 0)]


def test_excess_follows_double_operation_order(spark):
    schema = "medical_specialty string, total_visits bigint, readmit_30_day_rate_pct double, readmit_30_day_count bigint"
    # (11.2 - 7.9) / 100 * 1500 is 49.49999999999998 in doubles, so it rounds to 49.
    dept = spark.createDataFrame([("A", 1500, 11.2, 168)], schema)
    assert insights.excess_readmissions(dept).collect()[0].excess_readmissions == 49.0


def test_enrichment_multiplies_and_fills(spark):
    std = _std(spark, [{"encounter_id": 1}, {"encounter_id": 2}, {"encounter_id": 3}])
    raw = raw_rows(
        spark,
        [
            {"encounter_id": "1", "age": " [20-30) ", "insulin": " Up "},
            {"encounter_id": "1", "age": "[20-30)", "insulin": None},
            {"encounter_id": " 2", "age": None, "insulin": "?"},
            {"encounter_id": "encounter_id"},
        ],
    )
    rows = sorted((r.encounter_id, r.age, r.insulin) for r in encounters.enriched_encounters(std, raw).collect())
    assert rows == [(1, "[20-30)", "Unknown"), (1, "[20-30)", "Up"), (2, None, "?"), (3, None, "Unknown")]
    weighted = encounters.enriched_weights(std, raw)
    assert weighted.agg(F.sum("weight")).collect()[0][0] == 4


def test_cohort_minimum_only_in_risk_profile(spark):
    rows = [{"encounter_id": i} for i in range(59)]
    std = _std(spark, rows)
    raw = raw_rows(
        spark,
        [{"encounter_id": str(i), "age": "[40-50)", "insulin": "Up" if i < 29 else "Down"} for i in range(59)],
    )
    weighted = encounters.enriched_weights(std, raw)
    assert [(r.insulin, r.total_patients) for r in kpis.readmission_risk_profile(weighted).collect()] == [("Down", 30)]
    assert [r.total_patients for r in kpis.readmission_by_age(weighted).collect()] == [59]


def test_top_cohorts_break_ties_by_age_then_insulin(spark):
    schema = "age string, insulin string, total_patients bigint, readmit_30_day_count bigint, any_readmit_count bigint, readmit_30_day_rate_pct double, any_readmit_rate_pct double"
    ages = [f"[{10 * i}-{10 * i + 10})" for i in range(6)]
    data = [(a, s, 100, 10, 20, 10.0, 20.0) for a in ages for s in ("Up", "Down")][:11]
    top = insights.highest_risk_cohorts(spark.createDataFrame(data, schema)).collect()
    expected = sorted([(a, s) for a, s, *_ in data])[:10]
    assert [(r.age, r.insulin) for r in top] == expected


def test_repartitioning_changes_no_result(spark, sf001):
    from wardstat.sources.tables import EncounterTables

    t = EncounterTables(spark, sf001)
    std = encounters.standardize_encounters(t.clean())
    a = kpis.readmission_by_department(encounters.enriched_weights(std, t.raw())).collect()
    b = kpis.readmission_by_department(
        encounters.enriched_weights(std.repartition(3), t.raw().repartition(17))
    ).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_counts_add_up_to_inputs(spark, sf001):
    from wardstat import entrypoints as q

    rows = {r.table_name: r for r in q.reconcile_kpi_counts(spark, sf001).collect()}
    assert len(rows) == 4 and all(r.balanced for r in rows.values())
    for r in kpis.readmission_risk_profile(q._weighted(spark, sf001)).collect():
        assert 0 <= r.readmit_30_day_count <= r.any_readmit_count <= r.total_patients
    for r in q.readmission_by_department(spark, sf001).collect():
        assert r.efficiency_score is None or 0.0 <= r.efficiency_score <= 100.0
