"""Frequent diagnosis and medication patterns against a direct count, on made-up encounter lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from math import comb
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, raw_rows
from wardstat.plans.patterns import DIAGNOSES, MEDICATIONS, chance_of_at_least, diagnosis_patterns
from wardstat.session import shared_dir


def exact_chance(hits, drawn, marked, total):
    return sum(comb(marked, x) * comb(total - marked, drawn - x) for x in range(hits, min(drawn, marked) + 1)) / comb(total, drawn)


@pytest.mark.parametrize("hits, drawn, marked, total", [(0, 5, 3, 9), (3, 5, 3, 9), (4, 5, 3, 9), (2, 7, 5, 9), (40, 300, 90, 1000), (10, 300, 90, 1000), (5200, 10_000, 10_000, 20_000)])
def test_chance_of_hits(hits, drawn, marked, total):
    assert chance_of_at_least(hits, drawn, marked, total) == pytest.approx(exact_chance(hits, drawn, marked, total), rel=1e-7)


def test_patterns_match_a_direct_count(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(160):
        file_id = rng.randrange(3)
        line = {"encounter_id": rng.choice([f"{rng.randrange(70)}", f" {rng.randrange(70)}", "x"]), "readmitted": rng.choice(["<30", "<30 ", "NO", None])}
        line |= {c: rng.choice(["250", " 250 ", "428", "401", "?", "", None]) for c in DIAGNOSES}
        line |= {c: rng.choice(["No", "No", "Up", " No ", "Steady", None]) for c in MEDICATIONS}
        lines.append(line | {"file_id": file_id, "ingested_at": BASE_TIME + dt.timedelta(days=file_id // 2)})
    latest = {}
    for line in lines:
        if line["encounter_id"].strip().isdigit():
            latest.setdefault(int(line["encounter_id"]), {}).setdefault((line["ingested_at"], line["file_id"]), []).append(line)
    held, back, readmitted = Counter(), Counter(), 0
    for versions in latest.values():
        newest = versions[max(versions)]
        items = {f"diagnosis {v.strip()}" for n in newest for c in DIAGNOSES if (v := n[c]) and v.strip() not in ("", "?")}
        items |= {f"{c} {v.strip()}" for n in newest for c in MEDICATIONS if (v := n[c]) and v.strip() != "No"}
        hit = any(n["readmitted"] == "<30" for n in newest)
        readmitted += hit
        for size in range(2, len(items) + 1):
            for pattern in combinations(sorted(items), size):
                held[pattern] += 1
                back[pattern] += hit
    expected = {p: (n, back[p]) for p, n in held.items() if n >= 6}
    rows = diagnosis_patterns(raw_rows(spark, lines + lines[:9]), min_encounters=6).collect()
    assert {tuple(r["items"]): (r.encounters, r.readmit_30_day_count) for r in rows} == expected and len(rows) == len(expected) > 20
    assert max(map(len, expected)) > 2
    for r in rows:
        assert r.readmit_30_day_rate == r.readmit_30_day_count / r.encounters
        assert r.adjusted_p == pytest.approx(min(1, len(rows) * exact_chance(r.readmit_30_day_count, r.encounters, readmitted, len(latest))), rel=1e-7)


def test_steps_keep_only_items_that_may_follow(spark):
    """Made-up lines, all with the same four items: after the first step three at most are left, and one set has none to come."""
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    diagnosis_patterns(raw_rows(spark, [{"insulin": "Up"}] * 40), min_encounters=30)
    kept = [spark.read.parquet(str(p)).select(F.size("rest").alias("left")).collect() for p in set(folder.iterdir()) - before if p.name.startswith("held-sets")]
    assert sorted(sorted({r.left for r in rows}) for rows in kept) == [[], [1], [1, 2], [1, 2, 3]]


def test_no_lines_give_no_patterns(spark):
    assert diagnosis_patterns(raw_rows(spark, [])).count() == 0
