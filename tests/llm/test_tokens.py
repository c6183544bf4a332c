"""Token ids, packing, binary records and counts against the tokenizers' own whole-text results."""

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from geoledger.llm import counts, packing, records, storage
from geoledger.llm.tokens import TextEncoder, load_tokenizer

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

ODD_TEXTS = [
    None,
    "",
    " ",
    "one",
    "  two  spaces ",
    "line\n\n breaks \n\t and tabs\r\n",
    "it's 'since' don't",
    "a<|endoftext|>b <|endoftext|> c",
    "null\x00byte and  more",
    "é é ß   　x 漢字",
    "word " * 3000,
]
DOCS = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "one"), (3, "one"), (None, "no id"), (2**60 + 1, "large id")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, 1, "x") for doc_id, text in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, start long, ids string")  # the last two names clash


library = lru_cache(load_tokenizer)


def whole_ids(path, text, end_id):
    found = library(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end_id], "<u4")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoder_equals_library(path):
    random.seed(1)
    texts = ODD_TEXTS + ["".join(random.choices("ab.' \n\té,1$|<>́\x1c\x85", k=30)) for _ in range(2000)]
    encoder = TextEncoder(path, memo_words=50)  # the memo starts anew many times
    assert [list(ids) for ids in encoder.encode(texts)] == [list(whole_ids(path, text, 0)[:-1]) for text in texts]


def test_known_words_are_not_encoded_again_when_the_memo_is_full():
    encoder, encoded = TextEncoder(WORDS, memo_words=1), []
    library = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return library.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    first, second = ([ids.tolist() for ids in encoder.encode(["one two three"])] for _ in range(2))
    assert first == second and encoded and len(encoded) == len(set(encoded))


def test_letters_skip_the_steps_before_the_merges():
    encoder, encoded = TextEncoder(WORDS), []
    library = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return library.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    text = "A Word, a wörd. (WORD)\nand Слово! Word? word's"
    assert list(next(encoder.encode([text]))) == list(whole_ids(WORDS, text, 0)[:-1])
    assert sorted(encoded) == sorted(["A", ",", ".", " (", ")\n", "!", "?", " word's"])


def test_new_words_do_not_walk_through_the_memo():
    class Memo(dict):
        def keys(self):
            raise AssertionError("all known words were read")

        __iter__ = items = values = keys

    encoder = TextEncoder(WORDS)
    encoder.memo = Memo()
    assert list(next(encoder.encode(["one two, three"]))) == list(whole_ids(WORDS, "one two, three", 0)[:-1])


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_taken_apart_equal_library(path):
    random.seed(3)
    letters = [chr(code) for code in range(0x600) if chr(code).isalpha()]
    parts = ["ab", "Cd", ".", ",", "...", "\n", "\n\n", "'s", "'", "12", "_", "-", "\u0301", "²", "漢", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"]
    words = ["".join(random.choices(parts + random.choices(letters, k=12), k=random.randint(1, 7))) for _ in range(20_000)]
    texts = [" ".join(["x", *words[at : at + 10]]) for at in range(0, len(words), 10)]
    assert [list(ids) for ids in TextEncoder(path).encode(texts)] == [list(whole_ids(path, text, 0)[:-1]) for text in texts]


def test_encoder_cuts_long_texts(monkeypatch):
    monkeypatch.setattr("geoledger.llm.tokens.SLICE_CHARS", 40)
    text = "some words  and\n more of them " * 20
    assert list(next(TextEncoder(BYTES).encode([text]))) == list(whole_ids(BYTES, text, 0)[:-1])


def test_first_fit_decreasing_by_hand():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 2, 3]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 1]
    assert offsets.tolist() == [7, 0, 0, 8, 5]


def test_packed_sequences_hold_every_id_once(docs):
    rows = packing.pack_documents(docs, BYTES, length=64).collect()
    found, sequences = Counter(), {}
    for row in rows:
        found[(row.doc_id, row.start, row.doc_tokens, bytes(row.ids))] += 1
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    wanted = Counter()
    for doc_id, text in DOCS:
        ids = whole_ids(BYTES, text, 0)
        for start in range(0, len(ids), 64):
            wanted[(doc_id, start, len(ids), ids[start : start + 64].tobytes())] += 1
    assert found == wanted
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_keeps_columns_and_repeated_rows(spark):
    pieces = spark.range(0, 400, 1, 8).selectExpr("1L as doc_id", "0L as start", "10L as length", "'kept' as packing_group")
    rows = packing.pack(pieces, 4, 20).collect()
    assert len(rows) == 400 and {row.packing_group for row in rows} == {"kept"}
    assert len({(row.sequence_id, row.offset) for row in rows}) == 400
    assert len({row.sequence_id >> packing.SEQUENCE_BITS for row in rows}) > 1


def test_packing_empty_table(docs):
    assert packing.pack_documents(docs.limit(0), BYTES).count() == 0


def test_records_round_trip(spark, docs, scratch):
    files = records.write_records(docs, WORDS, 2, f"{scratch}/records", partitions=3)
    rows = sorted(records.read_records(spark, files).collect(), key=lambda row: row.start)
    found = Counter((row.doc_id, bytes(row.ids)) for row in rows)
    assert found == Counter((doc_id, whole_ids(WORDS, text, 2).tobytes()) for doc_id, text in DOCS)
    ids = [row.doc_id for row in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [row.start for row in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    path = next(path for path, total in files if total)
    assert list(records.read_record(path, 0)[1]) == list(np.frombuffer(rows[0].ids, "<u4"))


def test_damaged_record_is_refused(scratch):
    data = bytearray(records.frame(b"payload"))
    data[14] ^= 1
    with storage.create(f"{scratch}/damaged") as out:
        out.write(bytes(data))
    with storage.open_stream(f"{scratch}/damaged") as stream, pytest.raises(ValueError, match="payload is damaged"):
        records.unframe(stream)


def test_masked_checksum():
    crc = zlib.crc32(b"x")
    assert records.masked_crc(b"x") == (((crc >> 15) | (crc << 17) & 0xFFFFFFFF) + 0xA282EAD8) % 2**32


def test_counts_of_odd_rows(docs):
    rows = Counter(map(tuple, counts.count_tokens(docs, WORDS, limit=4).collect()))
    wanted = Counter()
    for doc_id, text in DOCS:
        size = len(whole_ids(WORDS, text, 0)) - 1
        wanted[(doc_id, len((text or "").encode()), size, size > 4)] += 1
    assert rows == wanted


@pytest.mark.parametrize("path", [BYTES, WORDS, PIECES])
def test_chunks_join_to_the_whole_count(path):
    random.seed(2)
    words = ["".join(random.choices("abcdeé漢.", k=random.randint(1, 12))) for _ in range(900)]
    texts = [" ".join(words), "a" * 3000 + " b", "ab  \n c " * 400, "x" * 900 + " yy zz ww qq " + "k" * 2000]
    by = counts.counter(path)
    assert [counts.count_long(text, by.located, 600, 60) for text in texts] == list(by.whole(texts))
