"""The manifest's digests and proofs against a tree built by hand in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geoledger.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


#: A tree of each size around a block's, one without a name, and repeated and null ids.
SIZES = {None: 3, "": 1, "é": 256, "z": 257, "b": 600, "a": 2}


@pytest.fixture(scope="module")
def rows(spark):
    found = [(i, lang, None if i % 5 == 0 else "x" * (i % 7), "own", "own") for lang, n in SIZES.items() for i in range(n)]
    found += [(None, "a", None, "own", "own"), (None, "a", "late", None, None), (1, "a", "x", "own", "own")]
    return spark.createDataFrame(found, "doc_id long, lang string, text string, position string, tree string")


def test_every_row_proves_the_root(rows):
    leaves = rows.withColumn("leaf", manifest.row_digest("doc_id", "text"))
    proven = manifest.prove(leaves, tree="lang", order="doc_id")
    assert proven.columns == [*leaves.columns, "subroot", "root", "proof"]
    proven = proven.withColumn("folded", manifest.folded("leaf", "proof")).withColumn("siblings", manifest.proof_digest("proof")).collect()
    trees = {}
    for row in rows.collect():
        trees.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id, leaf(row.doc_id, row.text)))
    subroots = {lang: root_of([x[2] for x in sorted(found)]) for lang, found in trees.items()}
    root = root_of([subroots[lang] for lang in sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))])
    assert len(proven) == rows.count()
    for row in proven:
        assert (row.leaf, row.subroot, row.root, row.folded) == (leaf(row.doc_id, row.text), subroots[row.lang], root, root)
        assert row.siblings == digest(*(beside.before + beside.after for beside in row.proof))


def test_an_altered_row_fails(rows):
    leaves = rows.where("lang = 'b'").withColumn("leaf", manifest.row_digest("doc_id", "text"))
    proven = manifest.prove(leaves, tree="lang", order="doc_id")
    altered = manifest.row_digest("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    assert proven.where(manifest.folded(altered, "proof") == F.col("root")).count() == 0


def test_one_row_is_its_own_root(rows):
    row, = manifest.prove(rows.where("lang = ''").withColumn("leaf", manifest.row_digest("text")), "lang", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == leaf(None) and row.proof == []


def test_empty_table(rows):
    assert manifest.prove(rows.limit(0).withColumn("leaf", F.lit("")), "lang", "doc_id").count() == 0
