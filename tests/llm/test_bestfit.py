"""Packing by least slack against exhaustive search and the tokenizer's own ids."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from geoledger.llm import bestfit
from geoledger.llm.tokens import load_tokenizer

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", "one", "one", "two words", "a longer text of eight words or so", "word " * 300, "é 漢字 ß"]


def test_fullest_equals_all_combinations():
    random.seed(3)
    for _ in range(300):
        lengths = [random.randint(1, 30) for _ in range(random.randint(0, 9))]
        room, left = random.randint(0, 60), Counter(lengths)
        chosen = bestfit.fullest(left, sorted(left), room)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= room)
        assert sum(chosen) == best and not Counter(chosen) - left


@pytest.mark.parametrize("lengths", [[], [10], [10, 10, 10], [6, 5, 5, 4], [1] * 25, [7, 6, 3, 3, 1]])
def test_small_cases_need_no_more_sequences_than_tokens(lengths):
    sequences, offsets = bestfit.least_slack(np.array(lengths, np.int64), 10)
    assert len(set(sequences)) == -(-sum(lengths) // 10)
    for number in set(sequences):
        taken = sorted((o, length) for s, o, length in zip(sequences, offsets, lengths) if s == number)
        assert [o for o, _ in taken] == [sum(length for _, length in taken[:i]) for i in range(len(taken))]
        assert sum(length for _, length in taken) <= 10


def test_documents_stay_whole_unless_longer_than_a_sequence(spark):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", 1, "x")], "doc_id long, text string, group int, piece string")
    rows, library = bestfit.pack_whole_documents(docs, WORDS, capacity=64).collect(), load_tokenizer(WORDS)
    found = {}
    for row in sorted(rows, key=lambda row: row.start):
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(bytes(row.ids) for row in found[doc_id]) == ids.tobytes()
        assert len(found[doc_id]) == -(-len(ids) // 64)
    assert len({row.sequence_id for row in rows}) == -(-sum(row.length for row in rows) // 64)


def test_columns_of_the_caller_are_kept(spark):
    pieces = spark.createDataFrame([(5, "mine", 9)] * 40, "length int, group string, sequence_id int")
    packed = bestfit.pack_tightly(pieces, groups=2, capacity=10)
    assert packed.columns == ["length", "group", "sequence_id", "offset"]
    assert [row["group"] for row in packed.collect()] == ["mine"] * 40
    assert bestfit.pack_tightly(pieces.limit(0), groups=1).count() == 0
