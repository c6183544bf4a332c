"""Quality scores, near copies, leaks, licence notices and vector search on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from geoledger.llm import contamination, graphs, licenses, quality, similarity, vectors


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies that differ in a few words, shared passages and odd rows."""
    rng = random.Random(4)
    passage, rows = sentence(rng, 60), [(None, None), (900, ""), (901, " \n"), (902, "two words"), (903, "Two  WORDS"), (904, None)]
    for group in range(40):
        words = sentence(rng, rng.randint(4, 200)).split()
        for copy in range(rng.choice([1, 1, 2, 5])):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = "changed"
            text = " ".join(changed) + (f"\n{passage}" if group % 3 == 0 else "")
            rows.append((group * 10 + copy, text))
    rows += [rows[20], rows[20], (rows[20][0], "another text of the same id altogether"), (None, "text without an id is here")]
    return rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force_groups(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 80 * len(left | right):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sets, group


def frame(spark, rows):
    return spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, root long, set_id int")


@pytest.mark.parametrize("unit", [similarity.UNIT_SHINGLES, 300])
def test_near_copies_equal_brute_force(spark, corpus, monkeypatch, unit):
    monkeypatch.setattr(similarity, "UNIT_SHINGLES", unit)  # the small unit compares clusters block by block
    sets, group = brute_force_groups(corpus)
    least = defaultdict(lambda: None)
    for (doc_id, _), g in zip(corpus, group):
        if doc_id is not None:
            least[g] = doc_id if least[g] is None else min(least[g], doc_id)
    wanted = Counter((doc_id, len(s), least[g] if s else doc_id) for (doc_id, _), s, g in zip(corpus, sets, group))
    found = similarity.link_documents(frame(spark, corpus)).drop("row_key", "group_id")
    assert Counter(map(tuple, found.collect())) == wanted


def test_one_of_each_group_stays(spark, corpus):
    sets, group = brute_force_groups(corpus)
    kept = similarity.one_of_each(frame(spark, corpus))
    assert kept.columns == ["doc_id", "text", "root", "set_id"]
    rows = [(row.doc_id, row.text) for row in kept.collect()]
    alone = {(doc_id, text) for (doc_id, text), s in zip(corpus, sets) if not s}
    assert sorted(map(str, rows)) == sorted(map(str, set(rows)))
    assert alone <= set(rows) and len(rows) == len(alone) + len({g for g, s in zip(group, sets) if s})


def test_columns_named_like_helpers_are_kept(spark):
    rows = [(1, "one two three four five six", "a", "b"), (2, "one two three four five six", "c", "d"), (3, None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Row_Key string, row_key_ string")
    assert sorted(map(tuple, similarity.one_of_each(docs).collect())) == [rows[0], rows[2]]
    items = spark.createDataFrame([(9, "two three four five six")], "item_id long, text string")
    assert [tuple(row) for row in contamination.without_leaks(docs, items).collect()] == [rows[2]]


@pytest.mark.parametrize("with_sides", [False, True])
def test_large_clusters_equal_brute_force(with_sides):
    rng = np.random.default_rng(8)
    sets = []
    for centre in range(3):  # groups whose sets change step by step, so that some are linked through others only
        now = rng.choice(1000, 40, replace=False)
        for _ in range(60):
            now = np.append(rng.permutation(now)[:-2], rng.choice(np.setdiff1d(np.arange(1000), now), 2, replace=False))
            sets.append(np.sort(now).astype(np.uint64))
    sets += [sets[0][:9], sets[0][:10], np.append(sets[5][:35], np.uint64(5000))]
    sides = rng.integers(0, 2, len(sets)) if with_sides else None

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == wanted) for wanted in group}

    def similar(a, b):
        overlap = len(np.intersect1d(sets[a], sets[b]))
        return 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)

    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sides is None or sides[a] != sides[b]]
    links = similarity.similar_pairs(sets, sides)
    assert all(similar(a, b) and (sides is None or sides[a] != sides[b]) for a, b in links)
    assert groups(links) == groups(pair for pair in pairs if similar(*pair))


def test_sets_are_compared_with_all_others_at_once(monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.choice(10_000, 200, replace=False)
    changed = [np.where(rng.random(200) < 0.08, rng.integers(10_000, 10**6, 200), base) for _ in range(200)]  # most pairs just miss the limit
    calls, search = [], np.searchsorted
    monkeypatch.setattr(similarity.np, "searchsorted", lambda *args, **options: calls.append(1) or search(*args, **options))
    similarity.similar_pairs([np.unique(one).astype(np.uint64) for one in changed])
    assert len(calls) <= len(changed) + similarity.NEIGHBOUR_TURNS


def test_near_copies_of_nothing(spark):
    assert similarity.link_documents(frame(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(50).selectExpr("id as a", "id + 1 as b").unionAll(spark.createDataFrame([(90, 80), (80, 90)], "a long, b long"))
    assert {tuple(row) for row in graphs.components(links).collect()} == {(i, 0) for i in range(51)} | {(80, 80), (90, 80)}


def test_leaks_by_hand(spark):
    rng = random.Random(5)
    item, long_text = sentence(rng, 20), sentence(rng, 3000)
    changed = item.split()
    changed[1] = "changed"  # two of sixteen shingles differ
    broken = item.split()
    broken[10] = "changed"  # five of sixteen do
    docs = [
        (1, f"{long_text} {item.upper()} {long_text}"), (2, long_text), (3, " \n".join(changed)), (4, " ".join(broken)), (None, item),
        (5, None), (6, ""), (7, "it is short here"), (8, f"{item} {item}"), (8, f"{item} {item}"), (8, "a clean text of the same id"),
    ]
    benchmark = [(10, item), (11, None), (12, ""), (13, "is short"), (14, item)]
    table = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, hash string")
    items = spark.createDataFrame([(*row, 0) for row in benchmark], "item_id long, text string, doc_id int")
    found = Counter((row.doc_id, row.item_id, round(row.containment, 3)) for row in contamination.find_leaks(table, items).collect())
    leaky = [(1, 1.0), (3, 0.875), (None, 1.0), (8, 1.0)]
    assert found == Counter([(doc_id, item_id, share) for doc_id, share in leaky for item_id in (10, 14)] + [(7, 13, 1.0)])
    kept = contamination.without_leaks(table, items)
    assert kept.columns == table.columns and sorted(row.doc_id for row in kept.collect()) == [2, 4, 5, 6, 8]
    assert contamination.find_leaks(table, items.limit(0)).count() == 0
    assert contamination.find_leaks(table.limit(0), items).count() == 0


def test_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    good = [(i, sentence(rng, 80), 1) for i in range(0, 600, 2)]
    bad = [(i, " ".join(f"{w}$$$" for w in sentence(rng, 80).split()), 0) for i in range(1, 600, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality").where("doc_id < 400").unionAll(spark.createDataFrame([(None, 1), (3, None)], "a long, b int"))
    model = quality.fit_quality(rows.drop("quality"), labels)
    odd = spark.createDataFrame([(700, None, None), (701, "", None), (702, "x" * 2_500_000, None)], rows.schema)
    scored = rows.unionAll(odd).withColumn("score", quality.quality_score("text", model)).where("doc_id >= 400").collect()
    assert len(scored) == 203 and all(0 <= row.score <= 1 for row in scored)
    assert np.mean([(row.score >= 0.3) == row.quality for row in scored if row.quality is not None]) > 0.97


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_score("text", model)).first()[0] == 0.5


def test_isotonic_pools_what_falls():
    raw, level = quality.isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert raw.tolist() == [1.0, 2.5, 4.0] and level.tolist() == [0.0, 0.5, 1.0]


def test_notices_by_hand(spark):
    padding = "some words of no meaning " * 100
    docs = [
        (1, "text\nLicensed under CC BY-NC 4.0.\nmore"), (2, "licensed under the apache license version 2.0"), (3, None), (4, ""),
        (5, "This driving license expired."), (6, padding + "All rights reserved. " + padding), (7, "Licensed under CC BY-XY 4.0."),
        (8, "This work is licensed under the GNU Lesser General Public License, version 3."), (1, "All rights reserved."),
    ]
    table = spark.createDataFrame([(*doc, 9) for doc in docs], "doc_id long, text string, line int")
    found = {(row.doc_id, row.line, row.license, row.differing_words) for row in licenses.find_notices(table).collect()}
    exact = {(1, 1, "CC-BY-NC-4.0", 0), (2, 0, "Apache-2.0", 0), (6, 0, "all-rights-reserved", 0), (8, 0, "LGPL-3.0", 0), (1, 0, "all-rights-reserved", 0)}
    assert exact <= found and not {doc_id for doc_id, *_ in found} & {3, 4, 5, 7}


def test_notices_wrapped_over_lines(spark):
    docs = {
        "/* x\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": {(1, "BSD")},
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": {(0, "MPL-2.0")},
        "// it under the terms of the GNU General Public License as published by\n// the Free Software Foundation, either version 3 of the License, or\n"
        "// (at your option) any later version.\n//\n// See the GNU General Public License for more details.": {(0, "GPL-3.0")},
        "under the terms of the GNU Lesser General Public\nLicense version 2.1 as published": {(0, "LGPL-2.1")},
        "x\n// SPDX-License-Identifier: MIT\nint a;": {(1, "MIT")},
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": {(0, "GPL-2.0-only"), (0, "BSD-3-Clause")},
        "SPDX-License-Identifier: ISC and more": {(0, "ISC")},
        "GNU General Public License, version 2 or version 3": {(0, "GPL-2.0"), (0, "GPL-3.0")},
        "Text under CC BY-SA 3.0.": {(0, "CC-BY-SA-3.0")},
        "Creative Commons\nAttribution-ShareAlike": {(0, "CC-BY-SA")},
        "All rights reserved.\nAll rights\nreserved.": {(0, "all-rights-reserved"), (1, "all-rights-reserved")},
        "Section 3 of the GNU tools in general needs no license": set(),
    }
    found = defaultdict(set)
    for row in licenses.find_notices(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect():
        found[row.doc_id].add((row.line, row.license))
    assert [found[i] for i in range(len(docs))] == list(docs.values())


def test_compression_picks_the_notice():
    """Of all notices, tried one by one, the winner spares most of a reworded text and leaves least."""
    finder = licenses.NoticeFinder(licenses.NOTICES)
    for license_ in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        whole = max((n for n in licenses.NOTICES if n.license == license_), key=lambda n: len(n.text)).text
        text = whole.replace("COPYRIGHT HOLDERS", "FOUNDERS").replace("AUTHOR", "WRITER").replace("copies of the Software, and", "copies and")
        gains = {}
        for notice in licenses.NOTICES:
            spared, alone = finder.spared(notice.text, text)
            gains[notice.license] = max(gains.get(notice.license, -alone), 2 * spared - alone)
        assert max(gains, key=gains.get) == license_
        assert {name for _, name, *_ in finder.find("/* " + text.replace(", ", ",\n * ") + " */")} == {license_}


def test_tag_of_many_licences_is_read_to_its_end(spark):
    names = [f"Made-up-{n}.{n}" for n in range(60)]
    docs = spark.createDataFrame([(1, "x " * 5000 + "\n// SPDX-License-Identifier: " + " OR ".join(names) + "\n" + "y " * 5000)], "doc_id long, text string")
    assert {row.license for row in licenses.find_notices(docs).collect()} == set(names)
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_vector_search_recall(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 32))
    known = (centres[rng.integers(0, 30, 6000)] + rng.normal(scale=0.7, size=(6000, 32))).astype(np.float32)
    known[100:400] = known[100]  # a large group of equal vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known)], "vec_id long, embedding array<float>")
    rows = vectors.nearest(table, table["vec_id"] % 100 == 0, probed=8, seen=1500).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.query_id, row.rank)):
        found[row.query_id].append((row.vec_id, row.score))
    hits = 0
    for query_id, got in found.items():
        scores = (known.astype(float) * known[query_id].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(6000), -scores)) if i != query_id][:20]
        hits += len({i for i, _ in got} & set(order))
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in got)
    assert len(found) == 60 and hits / 1200 >= 0.9


@pytest.mark.parametrize("list_rows", [None, 100])
def test_vector_search_without_clusters(spark, monkeypatch, list_rows):
    """Unit vectors in all directions: a query's neighbours lie in any list."""
    if list_rows:
        monkeypatch.setattr(vectors, "LIST_ROWS", list_rows)  # more lists than a query visits at least
    known = np.random.default_rng(3).normal(size=(12_000, 64))
    known /= np.linalg.norm(known, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in vectors.nearest(table, table["vec_id"] % 100 == 0).collect():
        found[row.query_id].add(row.vec_id)
    hits = sum(len(found[i] & set(np.argsort(-(known @ known[i]))[1:21].tolist())) for i in range(0, 12_000, 100))
    assert hits >= 0.999 * 120 * 20


def test_vector_scan_abandons_without_loss():
    """Wide vectors in tight clusters: the first columns rule out most rows, and none of the nearest."""
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.normal(size=(60, 128)), 50, axis=0) + rng.normal(scale=0.05, size=(3000, 128))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows = rows[rng.permutation(3000)]
    ids, rotation = np.arange(3000), np.linalg.qr(rng.normal(size=(128, 128)))[0]
    kept = list(vectors.candidates(rows, ids[:40, None] != ids, rows[:40], rotation, 5))
    assert sum(map(len, kept)) < 0.05 * 40 * 3000
    for i, (at, _) in enumerate(vectors.best_rows(rows, ids, rows[:40], ids[:40], rotation, 5)):
        assert at.tolist() == [j for j in np.argsort(-(rows @ rows[i])) if j != i][:5]


def test_vector_search_of_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
        (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (20, [-1.0, 0.0]), (40, None), (None, [3.0, 0.0]),
    ]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, rank int")
    found = vectors.nearest(table.where("vec_id is not null"), table["vec_id"] % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 1, 1.0), (0, 3, 2, 0.0), (0, 4, 20, -1.0),
        (20, 1, 2, 0.0), (20, 2, 0, -1.0), (20, 3, 1, -1.0), (20, 4, 1, -1.0),
    ]
    assert vectors.nearest(table.limit(0), table["vec_id"] % 20 == 0).count() == 0


def test_vector_scan_decides_among_unclustered_vectors():
    """In all directions the first columns tell little; the scan still ends with few rows and nearly all neighbours."""
    known = np.random.default_rng(6).normal(size=(50_000, 64))
    known /= np.linalg.norm(known, axis=1)[:, None]
    ids, rotation, hits = np.arange(50_000), np.linalg.qr(np.random.default_rng(7).normal(size=(64, 64)))[0], 0
    kept = list(vectors.candidates(known, ids[:50, None] != ids, known[:50], rotation, 20))
    assert sum(map(len, kept)) < 0.1 * 50 * 50_000
    for i, (at, _) in enumerate(vectors.best_rows(known, ids, known[:50], ids[:50], rotation, 20)):
        hits += len(set(at.tolist()) & set(np.argsort(-(known @ known[i]), kind="stable")[1:21].tolist()))
    assert hits >= 0.9 * 50 * 20
