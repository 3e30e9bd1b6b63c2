"""The corpus operators against brute force, exact round trips or other libraries, on rows made up here. All texts, addresses and numbers are invented."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from wardstat.llm import components, hamming, mixing, pieces, ppm, quality, simhash, surrogates, toxicity, vptree, warc
from wardstat.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
WORDS = "the river runs past old mills while farmers carry grain over wooden bridges to distant markets every autumn morning".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, and odd rows: null, empty and blank texts, null and repeated ids, one long text; `size` clashes with an own column."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(5, 80)) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", prose(rng, 20_000)]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], rows[1], (None, "lost id", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (200, 200), (7, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("block", [1 << 18, 7])
def test_components_of_shuffled_chains(spark, monkeypatch, block):
    """Small blocks leave chains that only the steps over the whole table join."""
    monkeypatch.setattr(components, "BLOCK", block)
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: min(chain) for chain in chains for n in chain}


def test_any_four_positions_hold_a_triple():
    triples = simhash.position_triples()
    assert len(set(triples)) == 20 and all(any(set(t) <= set(q) for t in triples) for q in combinations(range(8), 4))


@pytest.mark.parametrize("short_list", [48, 2])
def test_fingerprint_links_match_all_pairs(spark, monkeypatch, short_list):
    """With short lists of two, crowded fingerprints go through the fourth byte and midpoints."""
    monkeypatch.setattr(simhash, "SHORT_LIST", short_list)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for start in list(prints)[:8]:
        for _ in range(6):
            prints.add(start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in map(tuple, links.collect()))
    found = dict(map(tuple, connected_components(links).collect()))
    root = {p: p for p in signed}
    for _ in signed:
        for a, b in combinations(signed, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    assert {p: found.get(p, p) for p in signed} == root


def test_near_duplicate_classes(docs, nothing):
    rows = simhash.near_duplicate_classes(docs).collect()
    of = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count() and of[60] == of[61] == 0 and of[62] == of[63] == of[64] == 62
    assert simhash.near_duplicate_classes(nothing).count() == 0


def test_mix_reaches_its_targets_and_repeats(spark, docs, nothing):
    rows = [(i, " ".join(["w"] * (1 + i % 30)), f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = lambda t: mixing.mix_sources(t, mixing.rotating_weights(t))
    by_source = mix(table).groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 30 and r.most <= 3 for r in by_source)
    assert sum(r.target for r in by_source) == pytest.approx(sum(1 + i % 30 for i in range(2000)))
    key = lambda df: sorted(map(str, df.select("doc.doc_id", "copies").collect()))
    assert key(mix(docs)) == key(mix(docs.repartition(7))) and mix(docs).count() == docs.count()
    assert mixing.repeat_documents(mix(docs)).columns == docs.columns and mix(nothing).count() == 0


def test_surrogates_keep_type_format_and_identity(spark, docs, nothing):
    text = "Mrs. Anna Smith (a.smith@corp.com) rang +1 (248) 555-6359. Smith paid with 4111 1111 1111 1111 from 10.2.3.4. A.SMITH@CORP.COM"
    new, found = surrogates.replace_entities(text, {})
    assert found == 8 and not any(old in new for old in ("Smith", "Anna", "smith@", "248", "4111 1111", "10.2.3.4", "SMITH@"))
    mails = [w.strip("().") for w in new.split() if "@" in w]
    assert mails[0].upper() == mails[1] and new.split()[2] in new.split(". ", 2)[2]
    done = surrogates.replace_personal_data(docs)
    assert done.columns == [*docs.columns, "replaced"] and done.where("replaced = 0").drop("replaced").exceptAll(docs).isEmpty()
    assert surrogates.replace_personal_data(nothing).count() == 0


@pytest.mark.parametrize("before", ['"', "“", "(", "[", "by:", "and/", "–", "-", ""])
def test_names_are_found_after_punctuation(before):
    """The person is made up for this test."""
    new, found = surrogates.replace_entities(f"He met {before}Mary Smith yesterday.", {})
    assert found == 2 and "Mary" not in new and "Smith" not in new


def test_clashing_surrogates_draw_again(spark, monkeypatch):
    first = surrogates.surrogate
    monkeypatch.setattr(surrogates, "SOUNDS", {"latin": ["ba"], "cyrillic": ["ба"]})
    monkeypatch.setattr(surrogates, "ENDINGS", {s: {"family": ["x", "y"], "given": ["z"]} for s in ("latin", "cyrillic")})
    assert first("family neutral latin", "smith", 0, b"k") in ("babax", "babay")
    monkeypatch.undo()
    entities = spark.createDataFrame([("given female latin", f"name{i}") for i in range(3000)], "kind string, value string")
    settled = surrogates.settle_surrogates(entities)
    assert settled.count() == settled.select("surrogate").distinct().count() == 3000 and settled.where("attempt > 0").count() > 0


def test_byte_probabilities_add_up():
    keys, _ = ppm.strings([b"abracadabra", b"abcabc", b""])
    levels = ppm.build_trie(*np.unique(keys, return_counts=True))
    for context in (b"\0\0\0\0\0", b"racad", b"zzabr", b"zzzzz"):
        following = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** ppm.byte_scores(levels, following)).sum() == pytest.approx(1, abs=1e-5)


def test_text_likelihood(docs, nothing):
    scored = ppm.score_texts(docs, F.col("doc_id") % 7 != 2)
    rows = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == docs.count() and rows[62].n_tokens == rows[63].n_tokens == 1
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in rows.values())
    total = rows[0].train_tokens
    vocabulary = {w for r in docs.collect() if r.doc_id is not None and r.doc_id % 7 != 2 for w in (r.text or "").lower().split()}
    ends = sum(1 for r in docs.collect() if r.doc_id is not None and r.doc_id % 7 != 2)
    assert rows[63].base_score == pytest.approx(math.log10((ends + 1) / (total + len(vocabulary) + 2)))
    assert ppm.score_texts(nothing, F.lit(True)).count() == 0


def test_likelihood_uses_every_string(spark):
    """More different strings than tasks hold; the texts are random letters made up for this test."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 117, 100_000, np.uint8).tobytes().decode() for _ in range(45)] + ["abcabc \u00e9t\u00e9"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    score = {r.doc_id: r.score for r in ppm.score_texts(table, F.col("doc_id") < 44).collect()}
    whole = ppm.build_trie(*np.unique(ppm.strings([t.encode() for t in texts[:44]])[0], return_counts=True))
    for i in (0, 43, 44, 45):
        assert score[i] == pytest.approx(ppm.byte_scores(whole, ppm.strings([texts[i].encode()])[0]).sum(), rel=1e-6)


def test_tokens_equal_the_library(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["", " ", "  a  b\nThe x é\t 漢𝄞", "aaaaaaaaaaaaa", "Привет, мир", *("".join(rng.choices("abcdethe  in\né,.", k=40)) for _ in range(400))]
    ids, counts = pieces.Encoder(pieces.load_model(path)).encode(texts)
    ends = np.cumsum(counts)
    assert [ids[e - n : e].tolist() for n, e in zip(counts, ends)] == library.encode(texts)
    encoded = pieces.encode_documents(docs, path)
    assert encoded.where("decodes").count() == docs.count() and pieces.encode_documents(nothing, path).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(i, f"http://{h}.example.com/{i % 5}", page if i % 3 else page[:300]) for i, h in enumerate("cab" * 10)] + [(90, None, None), (91, "http://a\nb", "")]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, payload string").withColumn("captured_at", F.timestamp_seconds("record_id"))
    warc.write_archives(captures.repartition(4), f"{scratch}/archives")
    merged = warc.merge_indexes(warc.read_archives(spark, f"{scratch}/archives")).collect()
    stored = max(i for i, _, p in rows if p == page)
    assert {r.record_id: (r.payload_bytes, r.refers_to) for r in merged} == {i: (len((p or "").encode()), stored if p == page and i != stored else None) for i, _, p in rows}
    order = [(r.url_key.encode(), r.captured_at, r.record_id) for r in merged]
    assert order == sorted(order)


def test_merge_of_sorted_runs():
    rng = random.Random(1)
    runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(9))) for _ in range(7)]
    assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run) and list(warc.merge_runs([])) == []


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, a repeated one, and rows that take no part."""
    rng = np.random.default_rng(0)
    points = (rng.standard_normal((8, 16))[rng.integers(0, 8, 600)] + 0.4 * rng.standard_normal((600, 16))).round(4)
    points[50:90] = points[50]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [])]
    return points, spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "id bigint, vector array<double>")


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (vptree.FACTOR, 0.9)])
def test_vector_search(vectors, factor, least):
    points, table = vectors
    found = vptree.nearest_neighbours(table, table.where("id % 20 = 0"), factor=factor, rows_per_shard=200).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(600), distance))[:10]) & set(rows["found_id"]))
    assert found["query_id"].nunique() == 30 and hits >= least * 300


def test_repeated_vectors_count_once(vectors):
    _, table = vectors
    twice = table.union(table)
    found = vptree.nearest_neighbours(twice, twice.where("id = 20"), rows_per_shard=200).collect()
    assert len({r.found_id for r in found}) == len(found) == 10


def test_code_search_is_exact(spark):
    rng = random.Random(4)
    codes = [rng.getrandbits(64) for _ in range(300)] + [5] * 30
    codes += [c ^ 1 << rng.randrange(64) for c in codes[:100]]
    table = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id bigint, code bigint")
    found = hamming.nearest_codes(table, table.where("id % 20 = 0"), rows_per_shard=150).collect()
    for query in range(0, len(codes), 20):
        expected = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != query)[:10]
        assert sorted((r.distance, r.found_id) for r in found if r.query_id == query) == expected


def test_quality_and_toxicity_of_held_out_texts(spark, nothing):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        bad, rude = i % 5 == 0, i % 4 == 1
        text = prose(rng, rng.randint(20, 120))
        if rude:
            text = text.replace(" the ", " scoundrel ").replace(" old ", " nitwit ") + " nitwit"
        rows.append((i, " ".join([text.split()[0]] * 60) if bad else text, "en", f"s{i % 3}", len(text), None, int(not bad), int(rude and not bad)))
    rows += [(1000, None, None, None, None, None, None, None), (1001, " ", "en", "s1", 1, None, None, None)]
    table = spark.createDataFrame(rows, DOCS + ", quality int, toxic int")
    docs, learnt = table.drop("quality", "toxic"), table.where("doc_id % 7 <> 0")
    scored = quality.score_quality(docs, quality.fit_classifier(docs, learnt.select("doc_id", "quality")))
    score = {r[0]: r[1] for r in scored.select("doc.doc_id", "score").collect()}
    held = range(0, 900, 7)
    assert all((score[i] >= 0.5) == (i % 5 != 0) for i in held) and score[1000] == score[1001] == 0
    model = toxicity.fit_model(docs, learnt.select("doc_id", "toxic"))
    toxic = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model, spark)).collect()}
    assert sum((toxic[i] >= 0.5) == (i % 4 == 1 and i % 5 != 0) for i in held) >= 0.95 * len(held) and toxic[1000] == toxic[1001] == 0
    assert quality.fit_classifier(nothing, learnt.select("doc_id", "quality")) is None
    assert toxicity.fit_model(nothing, learnt.select("doc_id", "toxic")) is None
