"""Operators that judge, group or search documents, on small tables made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import decontamination, quality, secret_scan, simhash, toxicity, url_rules
from isobar.llm.boosting import fit
from isobar.llm.components import connected_components
from isobar.llm.words import word_codes


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)]


def lowest_reachable(nodes: list, linked) -> dict:
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.fixture(scope="module")
def copies(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one", "one two"]
    for _ in range(12):
        base = words(rng, 300)
        texts.append(" ".join(base))
        for _ in range(4):
            changed = list(base)
            changed[rng.randrange(300)] = "changed"
            texts.append(" ".join(changed))
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int"), texts


def test_groups_match_all_pairs(copies):
    docs, texts = copies
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in enumerate(texts)}
    expected = lowest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert len(set(expected.values())) < len(texts) - 5
    assert simhash.drop_near_duplicates(docs).count() == len(set(expected.values()))


def test_long_lists_lose_no_link(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(63) for _ in range(40)}
    prints |= {p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in prints}
    table = spark.createDataFrame([(i, p) for i, p in enumerate(sorted(prints))], "node long, fingerprint long")
    links = [{(r.a, r.b) for r in simhash.fingerprint_links(table, long_list=n).collect()} for n in (0, 1000)]
    assert links[0] == links[1] and len(links[0]) >= 40


def test_components_of_a_chain(spark):
    chain = list(range(60))
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (70, 71), (70, 70), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(60)}, 70: 70, 71: 70} or found == {**{n: 0 for n in range(1, 60)}, 71: 70}


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/f", "block"), ("net", "/f", "block")]
    urls = [
        None, "", "no scheme", "http://A.com/en/1?x=/", "http://www.a.com/en/", "http://b.net/fr/2", "http://b.net/g", "http://com", "x://com/?a",
        "http://notcom/", "http://x.a.com/enx", "http://a.com#/en/", "http://a.com/en/../", "http://a.com/en/1?x=/",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path = re.fullmatch(r"(?:.*?://([^/?#]*)([^?#]*).*)?|.*", urls[row.page_id] or "").groups()
        host, path = (host or "").lower(), path or ""
        fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == ((max(fits)[2], max(fits)[1]) if fits else (None, "allow"))


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join([*words(rng, 30), *(["Nasty!", "vile"] if toxic else ["kind"]), *words(rng, 30)]), int(toxic)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0 and toxic is not None]
    assert sum(held) >= 0.95 * len(held)
    assert len(model.slots) < 5000


def test_statistics_by_hand():
    text = "a b c a b c d\n x|\n\n x|\na $é"
    counts, _ = quality.statistics(text)
    assert counts == [11, 14, 3, 1, 6]
    assert quality.statistics(None)[0] == [0] * 5
    assert quality.repeated_words([b"a"] * 5) == 5


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(5)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] < 0.5) ^ (rng.random(2000) < 0.1)).astype(float)
    model = fit(rows[:1500], labels[:1500], np.array([-1, 0, 1]))
    assert ((model.predict(rows[1500:]) > 0.5) == (rows[1500:, 0] < 0.5)).mean() > 0.95
    line = np.tile(rng.random(3), (200, 1))
    for feature, direction in ((0, -1), (2, 1)):
        grid = line.copy()
        grid[:, feature] = np.linspace(0, 1, 200)
        assert (direction * np.diff(model.predict(grid)) >= -1e-12).all()


def test_quality_keeps_rows_whole(spark):
    rng = random.Random(6)
    good = [" ".join(words(rng, 80)) for _ in range(60)]
    poor = [" ".join(w + "***" for w in words(rng, 80)) for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate([*good, *poor, None, "", "too short"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    kept = {r.doc_id for r in quality.judge_documents(docs, model).where("kept").collect()}
    assert kept <= set(range(60)) and len(kept) >= 57
    assert {tuple(r) for r in quality.keep_good(docs, model).collect()} == {r for r in rows if r[0] in kept}
    assert quality.keep_good(docs.where("false"), model).count() == 0


def test_benchmark_items_with_edits(spark):
    rng = random.Random(7)
    items = [" ".join(words(rng, n)) for n in (1, 4, 9, 12, 20, 45, 300)] + [None, "..."]
    rows = []
    for i, item in enumerate(items[:7]):
        own = item.split()
        edited = list(own)
        for place in rng.sample(range(len(own)), len(own) // 10):
            edited[place] = "other"
        for copy in (own, edited):
            rows.append((len(rows), i, " ".join([*words(rng, rng.randint(0, 30)), *copy, *words(rng, 30)]).upper()))
    rows += [(100, None, None), (101, None, ""), (102, None, " ".join(words(rng, 500)))]
    docs = spark.createDataFrame(rows, "doc_id long, item_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, i, _ in rows if i is not None}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {100, 101, 102}
    assert decontamination.find_benchmark_items(docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("length", [5, 8, 12, 19, 20, 22, 25, 30])
def test_most_passages_with_all_allowed_edits_are_found(length):
    rng = random.Random(length)
    items = [words(rng, length) for _ in range(200)]
    texts = []
    for item in items:
        edited = list(item)
        for place in rng.sample(range(length), length // 5):
            edited[place] = "other"
        texts.append(word_codes(" ".join([*words(rng, rng.randint(0, 30)), *edited, *words(rng, 20)])))
    codes = [word_codes(" ".join(item)) for item in items]
    near = {(n, n) for n, text in enumerate(texts) if decontamination.fewest_edits(codes[n], text)[0] <= length // 5}
    assert len(near) == len(items)
    index = decontamination.ItemIndex(list(range(len(items))), codes, 0.2)
    found = {(text, n) for text, n, *_ in index.passages(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))}
    assert len(found & near) >= 0.9 * len(near)


def test_fewest_edits_by_hand():
    item, region = word_codes("a b c d"), word_codes("x a b y c d z")
    assert decontamination.fewest_edits(item, region) == (1, 6)
    assert decontamination.fewest_edits(item, region[:0]) == (4, 0)


def test_secret_scan_tells_secrets_from_numbers(spark):
    # The keys and numbers are made up for this test.
    rng = random.Random(8)
    rows = []
    for i in range(80):
        secret = i % 2 == 0
        value = "".join(rng.choices("0123456789abcdef", k=32)) if secret else "".join(rng.choices("0123456789", k=18))
        rows.append((i, f"é {'api_key = ' if secret else 'number '}{value} end", None, int(secret)))
    rows += [(100, None, "a", None), (101, "", "b", None)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs, "source")
    assert found.count() == 80
    assert all(rows[r.id][1][r.start : r.end] == r.value for r in found.collect())
    label = F.when(F.col("id") < 40, (F.col("id") % 2 == 0).cast("int"))
    model = secret_scan.train(found.withColumn("label", label))
    for row in secret_scan.score_candidates(found.where("id >= 40"), model).collect():
        assert (row.score >= 0.5) == (row.id % 2 == 0)
