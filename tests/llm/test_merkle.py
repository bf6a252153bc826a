"""Merkle manifests against a plain computation over made-up rows."""

import hashlib

import pytest
from corpus_rows import frame
from pyspark.sql import functions as F

from shelfwise.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def path(nodes, place, changed):
    """Siblings above `place`, what `changed` there leads to, and the root."""
    siblings = []
    while len(nodes) > 1:
        first = place - place % 2
        run = nodes[first:first + 2]
        siblings += [n for i, n in enumerate(run) if first + i != place]
        run[place - first] = changed
        changed = digest(*run)
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        place //= 2
    return "".join(siblings), changed, nodes[0]


def test_fields_are_framed_by_their_length(spark):
    row = spark.createDataFrame([(7, None, "é:1")], "a long, b string, c string")
    found = row.select(merkle.leaf(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert found == digest("1:7", "-", "4:é:1")


def test_a_fold_resumes_at_the_changed_child():
    parent = merkle.Parent([b"a", b"b", b"c"])
    assert parent.digest.decode() == digest("abc")
    assert [parent.fold(i, b"x").decode() for i in range(3)] == [
        digest("xbc"), digest("axc"), digest("abx")]
    assert parent.siblings(1) == b"ac"


@pytest.mark.parametrize("levels, piece", [(10, 1 << 14), (2, 3)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels, piece):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "PIECE", piece)
    groups = {None: 1, "a": 2, "b": 23, "é": 8}
    rows = [(100 * g + i, name, f"t{i}") for g, (name, size) in enumerate(groups.items())
            for i in range(size)]
    df = spark.createDataFrame(rows, "k long, place string, text string")
    text = F.when(F.col("k") % 3 == 0, F.lit("changed")).otherwise(F.col("text"))
    found = {r.k: r for r in merkle.verify(
        df, merkle.leaf(F.col("text")), merkle.leaf(text), "k", "place").collect()}
    framed = lambda t: digest(f"{len(t)}:{t}")
    trees = [[framed(t) for _, g, t in rows if g == name] for name in groups]
    subroots = [path(tree, 0, tree[0])[2] for tree in trees]
    for g, tree in enumerate(trees):
        for i, leaf in enumerate(tree):
            key = 100 * g + i
            lower, folded, _ = path(tree, i, framed("changed") if key % 3 == 0 else leaf)
            upper, folded, root = path(subroots, g, folded)
            row = found[key]
            assert (row.leaf, row.subroot, row.root) == (leaf, subroots[g], root)
            assert (row.proof, row.folded_root) == (lower + upper, folded)
            assert row.verified == (key % 3 != 0)
    assert len(found) == len(rows)


def test_odd_rows_and_empty_tables(spark):
    text = merkle.leaf(F.col("text"))
    docs = frame(spark).withColumn("leaf", F.lit("own"))
    rows = merkle.verify(docs, text, text, "doc_id", "text").collect()
    assert len(rows) == docs.count() and all(r.verified for r in rows)
    assert merkle.verify(frame(spark, []), text, text, "doc_id", "text").count() == 0
