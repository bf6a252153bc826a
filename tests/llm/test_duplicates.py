"""Exact and near duplicates, components and search against brute force; all rows are made up."""

import random
from collections import defaultdict

import numpy as np
from corpus_rows import ODD_TEXTS, WORDS, frame

from shelfwise.llm import exact_dedup, near_dedup, topk_search
from shelfwise.llm.components import connected_components


def test_largest_id_stays_and_the_index_remembers(spark, tmp_path):
    rows = [(1, "Same"), (2, "sAME"), (3, "É"), (4, "é"), (5, None), (6, "")]
    index = str(tmp_path / "index")
    first = exact_dedup.find_duplicates(frame(spark, rows), index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in first} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False),
        6: (6, 2, True)}
    later = exact_dedup.find_duplicates(frame(spark, [(9, "same"), (8, "new"), (2, "same")]), index)
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {
        9: (2, False), 8: (8, True), 2: (2, True)}


def test_dropping_duplicates_keeps_one_row_per_text(spark, tmp_path):
    docs = frame(spark)
    kept = exact_dedup.drop_duplicates(docs, str(tmp_path / "index"))
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ODD_TEXTS})
    empty = exact_dedup.drop_duplicates(frame(spark, []), str(tmp_path / "other"))
    assert empty.count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    roots = {r.node: r.root for r in rows}
    assert roots == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_near_duplicate_classes_equal_brute_force(spark):
    draw = random.Random(11)
    rows, key = [], 0
    for _ in range(12):
        base = draw.choices(WORDS, k=120)
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 9):
            copy = base.copy()
            for _ in range(edits):
                copy[draw.randrange(120)] = draw.choice(WORDS)
            rows.append((key := key + 1, " ".join(copy)))
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(116)} for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == root
    assert near_dedup.drop_near_duplicates(frame(spark, rows)).count() == len(set(root.values()))


def test_one_text_links_many_that_are_not_similar_to_each_other(spark):
    # Made up: 1,000 texts that add 44 words each to a template, 50 that each lack another part of a
    # text, and 30 whose common passage is too short to link them.
    template = [f"t{i}" for i in range(204)]
    rows = [(0, template)] + [
        (i, template + [f"own{i}x{j}" for j in range(44)]) for i in range(1, 1_001)]
    whole = [f"p{i}" for i in range(504)]
    rows += [(2_000, whole)] + [(2_001 + i, whole[:8 * i] + whole[8 * i + 80:]) for i in range(50)]
    rows += [(3_000 + i, template[:100] + [f"else{i}x{j}" for j in range(16)]) for i in range(30)]
    found = near_dedup.near_duplicates(
        frame(spark, [(i, " ".join(words)) for i, words in rows])).collect()
    assert {r.doc_id: r.class_id for r in found} == {
        i: i // 2_000 * 2_000 if i < 3_000 else i for i, _ in rows}


def test_all_similar_pairs_of_different_classes_are_possible(spark):
    draw = random.Random(5)
    sets = {}
    for i in range(150):
        base = range(i % 3 * 40, i % 3 * 40 + draw.randrange(30, 60))
        sets[i] = {x for x in base if draw.random() > 0.08} | {1_000 + i * 9 + j for j in range(i % 9)}
    texts = spark.createDataFrame([(i, i // 2, sorted(s)) for i, s in sets.items()],
                                  "node int, root int, shingles array<int>")
    similar = {(a, b) for a in sets for b in sets
               if a // 2 > b // 2 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    possible = {(r.node, r.other) for r in near_dedup._possible(texts, 0.8).collect()}
    assert similar and similar <= possible
    assert len(possible) < 150 * 149 / 4


def test_near_duplicates_of_odd_rows(spark):
    rows = near_dedup.near_duplicates(frame(spark)).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {(r.doc_id, r.class_id, r.class_size) for r in rows} >= {
        (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 3), (5, 4, 3), (None, None, 1)}
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(90)]
    rows += [(i, rows[0][1]) for i in range(90, 130)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [])]
    vectors = topk_search.integer_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 1024)
    found = defaultdict(list)
    for r in topk_search.search(vectors, vectors.where("vec_id % 10 = 0"), 5).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    matrix = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    for query in range(0, 130, 10):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(130), -scores)) if i != query][:5]
        assert sorted(found[query]) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    few = vectors.where("vec_id < 3")
    assert topk_search.search(few, few, 5).count() == 6
    assert topk_search.search(few.limit(0), few.limit(0), 5).count() == 0


def test_other_columns_may_have_any_name(spark, tmp_path):
    rows = [(1, "one two", 5, 6, 7, 8), (2, "one two", 5, 6, 7, 8), (3, None, 5, 6, 7, 8)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, text_sha256 int, text_md5 int, key int, digest int")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    kept = exact_dedup.drop_duplicates(docs, str(tmp_path / "index"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]
