"""Token counts of documents of any length.

Texts of up to one chunk are encoded whole. Longer ones are encoded in overlapping chunks
with the offsets of their tokens. Neighbouring chunks are joined at a place in their overlap
where the vocabulary always cuts (a single space between two words) and around which both
give the same tokens. Where the overlap holds no such place it is widened, at the utmost to
the rest of the text, so that the count is always that of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.tokens import text_encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class JsonCounter:
    """Counts under a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        self.encoder = text_encoder(path)

    def whole(self, texts: list[str]) -> Iterable[int]:
        return map(len, self.encoder.encode(texts))

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the character at which each token starts."""
        found = self.encoder.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([start for start, _ in found.offsets], np.int64)


class ModelCounter:
    """Counts under a model of the ``sentencepiece`` library."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def whole(self, texts: list[str]) -> Iterable[int]:
        return map(len, self.model.encode(texts, num_threads=1))

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.model.encode(text, return_type="proto").pieces
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.append(np.cumsum(data & 0xC0 != 0x80) - 1, len(text))  # of each byte
        begins = np.array([piece.begin for piece in pieces], np.int64)
        return np.array([piece.id for piece in pieces], np.int64), character[begins]


def counter(path: str) -> JsonCounter | ModelCounter:
    return (ModelCounter if path.endswith(".model") else JsonCounter)(path)


def count_long(text: str, located, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The tokens of a text from overlapping chunks; ``located`` gives a chunk's ids and starts."""
    total, begin, end = 0, 0, min(chunk, len(text))
    counted = 0  # tokens that start before this character are in the total
    ids, starts = located(text[:end])
    while end < len(text):
        width = overlap
        while True:
            next_begin = max(begin, end - width)
            next_end = min(len(text), next_begin + max(chunk, 2 * width))
            next_ids, next_starts = located(text[next_begin:next_end])
            cut = _shared_cut(text, (ids, starts + begin), (next_ids, next_starts + next_begin), next_begin, end, counted)
            if cut is not None:
                total += int(np.sum((starts + begin >= counted) & (starts + begin < cut)))
                counted = cut
                break
            if next_begin == begin and next_end > end:  # the wider chunk takes the place of this one
                break
            width *= 2
        ids, starts, begin, end = next_ids, next_starts, next_begin, next_end
    return total + int(np.sum(starts + begin >= counted))


def _shared_cut(text: str, left: tuple, right: tuple, low: int, high: int, counted: int) -> int | None:
    """The last but one space between words up to which both chunks give the same tokens."""
    spaces = [m.start() for m in _BETWEEN_WORDS.finditer(text, max(low, counted), high)]
    if len(spaces) < 3:  # the first word may be cut off on the left, the last on the right
        return None
    first, cut = spaces[0], spaces[-2]
    same = [tuple(x[(starts >= first) & (starts < cut)].tobytes() for x in (ids, starts)) for ids, starts in (left, right)]
    return cut if same[0] == same[1] else None


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every row.

    Needs columns ``doc_id`` and ``text``; others are ignored. A null text counts as empty: no
    bytes, no tokens. Repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = counter(tokenizer)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            counts = np.fromiter(by.whole([text if len(text) <= CHUNK_CHARS else "" for text in texts]), np.int64, len(texts))
            for at, text in enumerate(texts):
                if len(text) > CHUNK_CHARS:
                    counts[at] = count_long(text, by.located)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
