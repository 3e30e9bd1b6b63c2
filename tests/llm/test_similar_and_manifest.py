"""Similar documents, periodic runs and the Merkle manifest against brute force, on invented rows."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardstat.llm import jaccard, merkle, repeats

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, size string, place int, tree string, bits int"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, "t", 2) for r in rows], COLUMNS)


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def components(sets, percent=90):
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: find(d) for d in sets}


def test_similar_documents_match_all_pairs(spark, monkeypatch):
    """Chains of edits, a crowd of near copies that shares its rarest shingles, and borders at exactly 90%; stretches and nodes are small."""
    monkeypatch.setattr(jaccard, "STRETCH", 4)
    monkeypatch.setattr(jaccard, "FAN_BITS", 1)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "ONE two"]
    for _ in range(6):
        words_now = rng.choices(words, k=rng.choice([12, 60, 140]))
        for _ in range(9):
            texts.append(" ".join(words_now))
            words_now = list(words_now)
            words_now[rng.randrange(len(words_now))] = rng.choice(words)
    base = rng.choices(words, k=100)
    for _ in range(40):
        own = list(base)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(100)] = f"x{rng.randrange(500)}"
        texts.append(" ".join(own))
    texts += [" ".join(f"a{i}" for i in range(n)) for n in (92, 101, 102, 103)]  # 90, 99, 100 and 101 shingles
    rng.shuffle(texts)
    rows = [(i, None, None, None, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in jaccard.similar_document_classes(table(spark, rows)).collect()}
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}
    assert {d: r.component_id for d, r in found.items()} == components(sets)


def test_documents_linked_by_less_overlap_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choice(base) if rng.random() < rate else w for w in base) for rate in (0, 0.05, 0.1, 0.2, 0.5) for _ in range(6)]
    rows = [(i, None, None, None, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r.component_id for r in jaccard.similar_document_classes(table(spark, rows), percent=60).collect()}
    assert found == components({i: shingle_set(t) for i, t in enumerate(texts)}, 60)


def test_sets_that_overlap_enough_share_the_key_of_a_part():
    rng = np.random.default_rng(5)
    for size in [9, 10, 18, 19, 27, 100, *rng.integers(9, 3000, 300)]:
        whole = np.unique(rng.integers(0, 1 << 63, int(size), np.uint64) * np.uint64(2))
        spare = len(whole) * 10 // 100  # shingles that only one of the two has, at most
        lost = rng.permutation(len(whole))[:spare]
        mine = rng.random(spare) < rng.choice([0, 0.5, 1])
        one, other = np.delete(whole, lost[mine]), np.delete(whole, lost[~mine])
        if spare:
            assert set(jaccard.part_keys(one, 90)) & set(jaccard.part_keys(other, 90))


def test_documents_that_share_common_passages_are_not_compared(spark):
    """Each has 12 of 60 passages: no shingle is rare, but no two documents are alike."""
    rng = random.Random(4)
    passages = [" ".join(f"p{p}w{i}" for i in range(60)) for p in range(60)]
    rows = [(i, None, None, None, " ".join(passages[p] for p in sorted(rng.sample(range(60), 12)))) for i in range(40)]
    sets = jaccard.shingle_sets(table(spark, rows), "doc_id", "text", 3)
    lists = jaccard._lists(sets, 90)
    assert lists.groupBy(lists.columns[0]).count().where("count > 1").count() < 40


def test_only_sets_to_be_compared_are_shuffled(spark):
    ids = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(20_000)]
    sets = spark.createDataFrame([(i,) for i in ids], "set_id long")
    pairs = spark.createDataFrame(list(zip(ids[:300], ids[300:600])), "a long, b long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        marked = jaccard._marked(sets, pairs)
        found = [r.set_id for r in marked.collect()]
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert set(ids[:600]) <= set(found) and len(found) < 620


def test_repeated_sets_are_listed_once(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(i, None, None, None, " ".join([*words[:-1], f"x{i % 3}"])) for i in range(9)]
    sets = jaccard.shingle_sets(table(spark, rows).repartition(9, "doc_id"), "doc_id", "text", 3)
    listed = jaccard._lists(sets.union(sets), 90)
    assert listed.count() == listed.distinct().count() > 0


def test_similar_documents_of_odd_rows(spark):
    rows = [(None, None, None, None, "a b c d"), (7, None, None, None, "a b c d"), (7, None, None, None, "a b c d"), (None, None, None, None, "p q r"), (None, None, None, None, None)]
    found = sorted(map(tuple, jaccard.similar_document_classes(table(spark, rows)).collect()), key=str)
    assert found == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard.similar_document_classes(table(spark, rows).limit(0)).isEmpty()


def runs_by_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[at : end + q]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((at, len(part), q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_all_stretches():
    rng = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(60):
            words += [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 5))] * rng.choice([1, 1, 3, 5])
        assert [tuple(r) for r in repeats.find_runs(words)] == runs_by_force(words)


def test_long_runs_and_odd_texts(spark):
    texts = ["x " * 300_000, " ".join(f"w{i % 9000}" for i in range(45_000)), None, "", "\t", "a b a b a b a c", "no run here"]
    rows = [(i, None, None, None, t) for i, t in enumerate(texts)] + [(None, None, None, None, "z z z z z z end")] * 2
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.repeated_runs(table(spark, rows)).collect()]
    assert found[0] == (0, [(0, 300_000, 1)], "x") and found[1][1] == [(0, 45_000, 9000)] and found[1][2].endswith("w8999")
    assert [f[1:] for f in found[2:]] == [([], ""), ([], ""), ([], ""), ([], "a b a b a b a c"), ([], "no run here"), *[([(0, 6, 1)], "z end")] * 2]
    assert repeats.repeated_runs(table(spark, rows).limit(0)).isEmpty()


def digest(text):
    return sha256(text.encode()).hexdigest()


def grown(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("generations", [1, 2, 6])
def test_proofs_match_a_tree_built_in_one_place(spark, monkeypatch, generations):
    monkeypatch.setattr(merkle, "GENERATIONS", generations)
    monkeypatch.setattr(merkle, "SPAN", 3**generations)
    sizes = {None: 5, "": 1, "a": 28, "b": 9, "ä": 3, "Z": 10}
    rows = [(s, n) for s, size in sizes.items() for n in range(size)]
    random.Random(1).shuffle(rows)
    rows = [(i, s, None if i % 3 else "en", i or None, [None, "", "line\nline", f"text {i} é"][i % 4]) for i, (s, _) in enumerate(rows)]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest("".join(map(value, r)))
    by_source = {s: [r for r in rows if r[1] == s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: grown([leaf(r) for r in sorted(own, key=lambda r: r[0])]) for s, own in by_source.items()}
    top = grown([t[-1][0] for t in trees.values()])
    found = {r.doc_id: r for r in merkle.prove_rows(table(spark, rows), found={"text": F.replace("text", F.lit("\n"), F.lit(" "))}).collect()}
    assert len(found) == len(rows)
    for nth, (source, own) in enumerate(by_source.items()):
        for place, row in enumerate(sorted(own, key=lambda r: r[0])):
            proof, got = [], found[row[0]]
            for levels, at in ((trees[source], place), (top, nth)):
                for level in levels[:-1]:
                    run = level[at // 3 * 3 : at // 3 * 3 + 3]
                    proof.append((at % 3, "".join(run[: at % 3] + run[at % 3 + 1 :])))
                    at //= 3
            assert [tuple(s) for s in got.proof] == proof
            assert (got.leaf, got.subroot, got.root) == (leaf(row), trees[source][-1][0], top[-1][0])
            assert got.verified == (row[4] is None or "\n" not in row[4]) == (got.folded_root == got.root)


def test_manifest_of_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, None, None, None, None), (3, "a", None, None, "x"), (3, "a", None, None, "y")]
    found = merkle.prove_rows(table(spark, rows)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    alone = merkle.prove_rows(table(spark, rows[2:3])).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert merkle.prove_rows(table(spark, rows).limit(0)).isEmpty()
