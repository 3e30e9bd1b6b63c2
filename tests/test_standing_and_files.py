"""Departments over time and ranked fairly, senders' worst stretches, patient sketches, counts per landed file and SQL answers, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, clean_rows, raw_rows
from wardstat.plans import answers, audits, encounters, insights, jobs, patients, running_counts, standing
from wardstat.sources.csv import read_csv
from wardstat.sources.tables import EncounterTables

UTC = dt.timezone.utc


def random_lines(rng, count, files=6):
    """Lines of few encounters over several files, with resent, repeated, invalid and oddly written ones."""
    lines = []
    for _ in range(count):
        file_id = rng.randrange(files)
        lines.append({
            "encounter_id": rng.choice([f"{rng.randrange(25)}", f" {rng.randrange(25)} ", None, "x"] if rng.random() < 0.2 else [f"{rng.randrange(25)}"]),
            "medical_specialty": rng.choice([None, "?", "A", " A", "B"]), "time_in_hospital": rng.choice(["1", "2", "2.5", "?", None]),
            "admission_type_id": rng.choice(["1", " 1", "2", "9", None]), "readmitted": rng.choice(["<30", ">30", "NO", None]),
            "age": rng.choice(["[0-10)", " [0-10)", None]), "insulin": rng.choice(["Up", None]), "file_id": file_id,
            "ingested_at": BASE_TIME + dt.timedelta(days=20 * file_id, minutes=rng.randrange(3)),
        })
    return lines + lines[:5]


def test_kpis_as_of_count_versions_in_force(spark):
    raw = raw_rows(spark, random_lines(random.Random(1), 150))
    history = encounters.encounter_history(raw)
    moments = [BASE_TIME - dt.timedelta(days=1), BASE_TIME, *(BASE_TIME + dt.timedelta(days=d, minutes=1) for d in (0, 20, 50, 300))]
    found = {(r.as_of, r.medical_specialty): (r.total_visits, r.readmit_30_day_count) for r in standing.department_kpis_as_of(history, moments + moments[:2]).collect()}
    expected = Counter()
    rows = history.withColumn("d", F.expr("CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown' ELSE trim(medical_specialty) END")).collect()
    for m in moments:
        for r in rows:
            if r.valid_from <= m and (r.valid_to is None or m < r.valid_to):
                expected[m, r.d] += 1
    assert {k: v[0] for k, v in found.items()} == dict(expected)
    last = sum(v[0] for (m, _), v in found.items() if m == moments[-1])
    assert last == encounters.latest_encounter_versions(raw).count()
    assert standing.department_kpis_as_of(history, []).isEmpty() and standing.month_starts(raw_rows(spark, [])) == []


def test_month_starts_include_a_line_on_the_first_instant(spark):
    times = [dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1, 0, 0, 1)]
    raw = raw_rows(spark, [{"encounter_id": str(i), "ingested_at": t} for i, t in enumerate(times)])
    assert standing.month_starts(raw) == [dt.datetime(2026, m, 1, tzinfo=UTC) for m in (1, 2, 3, 4)]


def _likelihood(k, n, mean, spread):
    a, b, g = mean * spread, (1 - mean) * spread, math.lgamma
    return sum(g(a + x) - g(a) + g(b + y - x) - g(b) - g(a + b + y) + g(a + b) for x, y in zip(k, n))


def test_shrunken_rates_maximize_the_likelihood():
    rng = np.random.default_rng(3)
    n = np.r_[rng.integers(2, 900, 40), np.ones(60, int)]
    k = rng.binomial(n, rng.beta(4, 30, len(n)))
    mean, spread = standing.fit_beta(k.astype(float), n.astype(float), np.ones(len(n)))
    best = _likelihood(k, n, mean, spread)
    assert all(_likelihood(k, n, mean * u, spread * v) < best for u, v in [(0.99, 1), (1.01, 1), (1, 0.97), (1, 1.03), (0.99, 0.97)])


def test_shrunken_rates_of_departments_that_do_not_differ(spark):
    same = [{"medical_specialty": d, "readmitted": "<30" if i < 2 else "NO"} for d in ("A", "B", "C") for i in range(10)]
    rows = standing.shrunken_department_rates(encounters.standardize_encounters(clean_rows(spark, [*same, {"medical_specialty": "?"}]))).collect()
    assert [(r.medical_specialty, r.shrunken_rate) for r in rows] == [(d, pytest.approx(0.2)) for d in "ABC"]
    apart = [{"medical_specialty": d, "readmitted": r} for d, r in (("A", "<30"), ("B", "NO")) for _ in range(5)]
    rows = standing.shrunken_department_rates(encounters.standardize_encounters(clean_rows(spark, apart))).collect()
    assert [r.shrunken_rate for r in rows] == [pytest.approx(1.0), pytest.approx(0.0)], "the limit when departments are all or nothing"
    assert standing.shrunken_department_rates(encounters.standardize_encounters(clean_rows(spark, []))).isEmpty()


def test_worst_stretches_match_all_stretches(spark):
    rng = random.Random(7)
    lines, files = [], []
    for file_id in range(40):
        landed = BASE_TIME + dt.timedelta(days=rng.randrange(15))
        files.append((file_id, f"site-{file_id % 4}", landed))
        for _ in range(rng.randrange(0, 6)):
            lines.append({"encounter_id": "1", "file_id": file_id, "medical_specialty": rng.choice(["?", "A", "A", "A,B"]), "time_in_hospital": rng.choice(["1", "?"])})
    landing = spark.createDataFrame(files, "file_id bigint, sender string, landed_at timestamp")
    found = {(r.sender, r.measure): r for r in audits.sender_change_points(raw_rows(spark, [*lines, {"file_id": 999}]), landing).collect()}
    faulty = {"missing_specialty_share": lambda x: x["medical_specialty"] == "?", "unparsed_stay_share": lambda x: x["time_in_hospital"] == "?",
              "merged_share": lambda x: "," in x["medical_specialty"], "truncated_share": lambda x: False}
    assert len(found) == 16
    for (sender, measure), row in found.items():
        own = [(at, i, [x for x in lines if x["file_id"] == i]) for i, s, at in files if s == sender]
        own = [(at, sum(map(faulty[measure], xs)), len(xs)) for at, i, xs in sorted(own, key=lambda f: f[:2]) if xs]
        c, n = sum(f[1] for f in own), sum(f[2] for f in own)
        runs = [(sum(f[1] - Fraction(f[2] * c, n) for f in own[i:j]), -i, -j) for i in range(len(own)) for j in range(i + 1, len(own) + 1)]
        excess, i, j = max(runs)
        if excess <= 0:
            assert tuple(row)[2:] == (None, None, 0.0, None, None)
            continue
        part = own[-i : -j]
        inside, held = sum(f[1] for f in part), sum(f[2] for f in part)
        other = (c - inside) / (n - held) if n > held else None
        assert tuple(row)[2:] == (part[0][0], part[-1][0], pytest.approx(float(excess)), pytest.approx(inside / held), other if other is None else pytest.approx(other))


def test_patient_sketches_merge_over_groups(spark, scratch):
    rows = [{"encounter_id": str(i), "patient_nbr": str(i % 700) if i % 50 else None, "medical_specialty": "AB"[i % 2], "ingested_at": BASE_TIME + dt.timedelta(days=40 * (i % 3))} for i in range(4000)]
    latest = encounters.latest_encounter_versions(raw_rows(spark, rows)).persist()
    stored = patients.store_patient_summaries(spark, latest, scratch, "patients_test")
    exact = latest.withColumn("month_start", F.date_trunc("month", "ingested_at")).cube("medical_specialty", "month_start").agg(F.count(F.lit(1)), F.count_distinct("patient_nbr"))
    exact = {tuple(r)[:2]: tuple(r)[2:] for r in exact.collect()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in patients.distinct_patients_any_group(stored).collect()}
    assert found.keys() == exact.keys() and all(found[k] == (v[0], pytest.approx(v[1], rel=0.05)) for k, v in exact.items())
    some = patients.distinct_patients(stored.where("medical_specialty = 'A' and month_start < '2026-02-01'")).first()
    assert some.distinct_patients_estimate == pytest.approx(latest.where("medical_specialty = 'A' and ingested_at < '2026-02-01'").select("patient_nbr").distinct().count(), rel=0.05)


def _counts_over(raw, lookup):
    """Counts of all groups, computed anew from the lines given."""
    lines = encounters.valid_raw_lines(raw).select(*encounters.cleaned_columns(raw), "file_id", "ingested_at", F.trim("age").alias("age"), F.coalesce(F.trim("insulin"), F.lit("Unknown")).alias("clean_insulin"))
    found = Counter()
    labels = {r.code: r.label for r in lookup.where("code_set = 'admission_type'").collect()}
    for r in lines.groupBy("encounter_id").agg(F.max(F.struct(*running_counts.VERSION)).alias("v")).select("v.*").collect():
        code = r.admission_type_id and r.admission_type_id.strip()
        department = "Unknown" if r.medical_specialty in (None, "?") else r.medical_specialty.strip(" ")
        for group in (("department", department, None), ("admission_type", labels.get(int(code)) if code else None, None), ("cohort", r.age, r.clean_insulin)):
            found[(*group, "all")] += 1
            found[(*group, "30")] += r.readmitted == "<30"
            found[(*group, "any")] += r.readmitted not in (None, "NO")
    return {g[:3]: tuple(found[(*g[:3], m)] for m in ("all", "30", "any")) for g in found}


def test_counts_after_each_file_equal_a_full_count(spark, sf001, scratch):
    lookup = EncounterTables(spark, sf001).code_lookup()
    raw = raw_rows(spark, random_lines(random.Random(5), 160)).persist()
    at_once = {tuple(r) for r in running_counts.apply_landed_files(spark, raw, lookup, f"{scratch}/once").collect()}
    running_counts.apply_landed_files(spark, raw.where("file_id < 2"), lookup, f"{scratch}/steps")
    running_counts.apply_landed_files(spark, raw.where("file_id < 5"), lookup, f"{scratch}/steps")
    for _ in range(2):
        stepwise = running_counts.apply_landed_files(spark, raw, lookup, f"{scratch}/steps").collect()
        assert len(stepwise) == len(at_once) and {tuple(r) for r in stepwise} == at_once
    state = {}
    for file_id in range(6):
        state |= {r[1:4]: r[4:] for r in at_once if r[0] == file_id}
        assert {k: v for k, v in state.items() if any(v)} == _counts_over(raw.where(F.col("file_id") <= file_id), lookup)
    stored = {tuple(r)[:3]: tuple(r)[3:] for r in running_counts.current_counts(spark, f"{scratch}/steps").collect()}
    assert stored == state
    assert running_counts.apply_landed_files(spark, raw.limit(0), lookup, f"{scratch}/none").isEmpty()


def test_sql_answers_equal_the_questions(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    jobs.operational_kpi_job(spark, t.clean(), t.code_lookup(), f"{scratch}/c", "asked_test")
    jobs.readmission_kpi_job(spark, t.clean(), t.raw(), f"{scratch}/c", "asked_test")
    own = {**answers.STATEMENTS, "bad_column": "SELECT nothing FROM readmission_by_age", "not_a_query": "DROP TABLE readmission_by_age"}
    report = {r.statement_name: r for r in answers.answer_statements(spark, own, "asked_test", f"{scratch}/a", "answers_test").collect()}
    assert {n for n, r in report.items() if r.status == "failed"} == {"bad_column", "not_a_query"}
    for name in answers.STATEMENTS:
        stored, expected = spark.table(f"answers_test.{name}"), insights.ask(spark, "asked_test", name)
        assert stored.columns == expected.columns and report[name].row_count == expected.count()
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    assert spark.catalog.currentDatabase() == "default" and spark.table("asked_test.readmission_by_age").count() > 0


def test_distinct_moments_count_apart_in_any_time_zone(spark):
    """01:30 happens twice when summer time ends."""
    times = [dt.datetime(2026, 11, 1, h, 30) for h in (5, 6)]
    raw = raw_rows(spark, [{"encounter_id": "1", "ingested_at": t} for t in times])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.column_name: r.distinct_count for r in audits.column_profile(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found["ingested_at"] == 2


def test_csv_values_keep_line_breaks_and_headers_are_checked(spark, scratch):
    spark.createDataFrame([('a,b\n1,"two\nlines"\n3,4',)], "value string").coalesce(1).write.text(f"{scratch}/breaks")
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/breaks").collect()] == [("1", "two\nlines"), ("3", "4")]
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{scratch}/breaks", spark.createDataFrame([], "b string, a string").schema).collect()
