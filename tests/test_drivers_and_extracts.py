"""Case mix, column associations, the snapshot audit and CSV extracts, against plain Python over rows made up here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import clean_rows, raw_rows
from wardstat.plans import audits, drivers, encounters, jobs
from wardstat.sources.tables import RAW_TEXT_COLUMNS


def test_case_mix_agrees_in_total(spark):
    rng = random.Random(1)
    rows = [
        {"encounter_id": i, "medical_specialty": rng.choice(["A", "A", "B", "?", "C"]), "readmitted": rng.choice(["<30", "NO", ">30", None, "<30 "])}
        for i in range(400)
    ]
    lines = [{"encounter_id": str(i), "age": rng.choice(["[50-60)", "[70-80)", None]), "insulin": rng.choice(["Up", "No"])} for i in range(0, 500, 2)]
    lines += lines[:20]  # lines that landed twice count twice
    enriched = encounters.enriched_encounters(encounters.standardize_encounters(clean_rows(spark, rows)), raw_rows(spark, lines)).collect()
    visits, hits = Counter(), Counter()
    for r in enriched:
        visits[r.age, r.insulin] += 1
        hits[r.age, r.insulin] += r.readmitted == "<30"
    expected, actual, total = defaultdict(float), Counter(), Counter()
    for r in enriched:
        expected[r.medical_specialty] += hits[r.age, r.insulin] / visits[r.age, r.insulin]
        actual[r.medical_specialty] += r.readmitted == "<30"
        total[r.medical_specialty] += 1
    weighted = encounters.enriched_weights(encounters.standardize_encounters(clean_rows(spark, rows)), raw_rows(spark, lines))
    found = {r.medical_specialty: r for r in drivers.case_mix_adjusted_readmission(weighted, min_visits=100).collect()}
    assert set(found) == {d for d, n in total.items() if n >= 100 and d != "Unknown"}
    for name, r in found.items():
        assert (r.total_visits, r.readmit_30_day_count) == (total[name], actual[name])
        assert r.expected_readmissions == pytest.approx(expected[name]) and r.observed_to_expected == pytest.approx(actual[name] / expected[name])


def _association(pairs):
    """Bias-corrected Cramér's V of (category, outcome) pairs, from observed and expected cell counts."""
    sizes = Counter(c for c, _ in pairs)
    pairs = [(c if sizes[c] >= 30 else "merged", o) for c, o in pairs]
    n, rows, columns, cells = len(pairs), Counter(c for c, _ in pairs), Counter(o for _, o in pairs), Counter(pairs)
    if len(rows) < 2 or len(columns) < 2:
        return len(rows), None
    chi2 = sum((cells[c, o] - rows[c] * columns[o] / n) ** 2 / (rows[c] * columns[o] / n) for c in rows for o in columns)
    r = len(rows) - 1
    return len(rows), math.sqrt(max(0, chi2 / n - r / (n - 1)) / min(r - r * r / (n - 1), 1 - 1 / (n - 1)))


def test_column_associations(spark):
    rng = random.Random(2)
    lines = []
    for i in range(600):
        bad = rng.random() < 0.3
        lines.append({"readmitted": "<30" if bad else rng.choice(["NO", None]), "insulin": rng.choice(["Up", " Up"] if bad else ["Up", "No"]),
                      "race": rng.choice([None, "?", "x"]), "diag_1": str(rng.randrange(40)), "gender": "Female"})
    raw = raw_rows(spark, [*lines, {"encounter_id": "encounter_id"}, {"encounter_id": None}])
    found = {r.column_name: r for r in drivers.readmission_driver_ranking(raw).collect()}
    assert len(found) == 30 and next(iter(found)) == "insulin" and found["insulin"].in_cleaned_layer is False and found["gender"].in_cleaned_layer
    for name in ("insulin", "race", "diag_1", "gender"):
        value = lambda line: line[name] and line[name].strip(" ")
        categories, v = _association([(value(line), line["readmitted"] == "<30") for line in lines])
        assert found[name].categories == categories and found[name].association == (v if v is None else pytest.approx(v))
    nothing = drivers.readmission_driver_ranking(raw_rows(spark, [])).collect()
    assert len(nothing) == 30 and all(r.categories == 0 and r.association is None for r in nothing)


def test_snapshot_audit_finds_values_no_line_has(spark):
    clean = clean_rows(spark, [
        {"encounter_id": 1, "readmitted": "NO"}, {"encounter_id": 1, "readmitted": "NO"}, {"encounter_id": 2, "gender": None},
        {"encounter_id": 3, "time_in_hospital": " 3"}, {"encounter_id": 4}, {"encounter_id": None},
    ])
    lines = [{"encounter_id": "1", "readmitted": ">30"}, {"encounter_id": "2", "gender": None}, {"encounter_id": "3", "time_in_hospital": "3"},
             {"encounter_id": " 2 ", "gender": "Male"}, {"encounter_id": "9" * 30}]
    for raw in (lines, lines * 2):
        found = {r.column_name: (r.compared_rows, r.differing_rows, r.differing_share) for r in audits.cleaned_snapshot_audit(clean, raw_rows(spark, raw)).collect()}
        assert len(found) == 14 and found["readmitted"] == (4, 2, 0.5) and found["time_in_hospital"] == (4, 1, 0.25)
        assert all(f == (4, 0, 0.0) for c, f in found.items() if c not in ("readmitted", "time_in_hospital"))
    empty = audits.cleaned_snapshot_audit(clean, raw_rows(spark, [])).collect()
    assert {(r.compared_rows, r.differing_rows, r.differing_share) for r in empty} == {(0, 0, None)}


def test_snapshot_audit_sends_whole_rows_not_cells(spark, capsys):
    audits.cleaned_snapshot_audit(clean_rows(spark, [{}]), raw_rows(spark, [{}])).explain()
    below_the_cells = capsys.readouterr().out.rsplit("Generate explode", 1)[1]
    assert "Exchange hashpartitioning(encounter_id" in below_the_cells


def test_csv_extracts_come_back_exactly(spark, scratch):
    texts = [None, "", "?", " ? ", "\tA", " A", 'a "quoted", merged,,line', '"', "\\", 'x\\"', " padded ", "'", "#1"]
    rows = [{"medical_specialty": t, "readmitted": texts[-i], "file_id": i % 3} for i, t in enumerate(texts)]
    rows += [rows[3], {c: c for c in RAW_TEXT_COLUMNS}, {"encounter_id": None}]
    cell = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    for file_id in range(3):
        folder = f"{scratch}/extracts/file_id={file_id}"
        lines = [",".join(RAW_TEXT_COLUMNS)] + [",".join(cell(r[c]) for c in RAW_TEXT_COLUMNS) for r in raw_rows(spark, rows).collect() if r.file_id == file_id]
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    raw = raw_rows(spark, rows)
    expected = encounters.valid_raw_lines(raw).select(*encounters.cleaned_columns(raw), "file_id")
    for _ in range(2):
        built = jobs.landed_csv_to_cleaned_layer(spark, f"{scratch}/extracts", f"{scratch}/out", "csv_test")
        assert built.columns == expected.columns and built.count() == len(texts) + 1
        assert built.exceptAll(expected).isEmpty() and expected.exceptAll(built).isEmpty()
