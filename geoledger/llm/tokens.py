"""Exact token ids of whole texts, with a memo of the words already encoded.

A byte-pair vocabulary splits a text into words before it merges anything, and a space
followed by visible text always starts a new word. Texts are cut at those spaces, each
distinct word is encoded once, and the results are joined, which gives the ids of the whole
text at a fraction of the work. Where the vocabulary parts letters from signs, new words are
taken apart there too, and their letters need only its merges, not the steps before them.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text that are encoded together; longer texts are encoded in parts.
SLICE_CHARS = 4_000_000

#: A space that does not start a new word: white space or the end follows.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
#: The same places, and perhaps more, in the syntax of Arrow's expressions.
_MAYBE_LOOSE = r" (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|\z)"
#: Stands for such a space while a text is cut at the others.
_KEPT_SPACE = "\x00"
_WORD_START = re.compile(r"(?<=\S)(?= \S)")

#: Latin, Greek and Cyrillic letters that never merge with the letter beside them.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u02af\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u052f"
#: Signs that start no contraction.
_SIGNS = r"\n!-&(-@\[-`{-~"
_LETTER_RUN = re.compile(f"( ?[{_LETTERS}]+)")
#: Found in words that have to be encoded whole.
_BOUND = rf"[^ {_SIGNS}{_LETTERS}]|\s\s"


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def letter_forms(tokenizer) -> dict[int, str]:
    """What the vocabulary's merges are given for each letter, and for a space before letters.

    Empty if the tokenizer does not part letters from signs, or does more with a word of
    letters than to replace each of them.
    """

    def prepared(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    known = "".join(map(chr, range(0x530)))
    letters = "".join(re.findall(f"[{_LETTERS}]", known))
    forms = {ord(letter): "".join(prepared(letter)) for letter in letters} | {ord(" "): "".join(prepared(" a"))[:-1]}
    mixed = " " + letters + letters[::-1] + letters[::7]
    parted = all(prepared(f" a{sign}a") == prepared(" a") + prepared(sign) + prepared("a") for sign in re.findall(f"[{_SIGNS}]", known))
    return forms if parted and prepared(mixed) == [mixed.translate(forms)] else {}


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker share, with its memo."""
    return TextEncoder(path)


def _parts(text: str) -> Iterator[str]:
    """The text cut at word starts into parts of about SLICE_CHARS."""
    start = 0
    while len(text) - start > SLICE_CHARS and (cut := _WORD_START.search(text, start + SLICE_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Ids of texts under one byte-pair vocabulary.

    ``memo_words`` bounds the words kept; the memo starts anew when it is full.
    """

    def __init__(self, path: str, memo_words: int = 1_000_000):
        self.tokenizer = load_tokenizer(path)
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.forms = letter_forms(self.tokenizer)
        added = [f"(?i:{re.escape(token.content)})" for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bound = re.compile("|".join([_BOUND, *added]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, in order; a null text counts as empty."""
        held, chars = [], 0
        for text in texts:
            text = text or ""
            if len(text) > SLICE_CHARS:
                yield from self._encode(held)
                held, chars = [], 0
                yield np.concatenate([next(self._encode([part])) for part in _parts(text)])
                continue
            held.append(text)
            chars += len(text)
            if chars >= SLICE_CHARS:
                yield from self._encode(held)
                held, chars = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if any(_KEPT_SPACE in text for text in texts):
            for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(found.ids, "<u4")
        elif texts:
            for at in np.flatnonzero(pc.match_substring_regex(pa.array(texts, pa.large_string()), _MAYBE_LOOSE)):
                texts[at] = _LOOSE_SPACE.sub(_KEPT_SPACE, texts[at])
            yield from self._encode_cut(texts)

    def _encode_cut(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Encodes each distinct word once, then gathers the ids of every text's words."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        first = np.asarray(split.offsets)[:-1]
        words = split.flatten().dictionary_encode()
        starts = split.flatten().take(pa.array(first)).dictionary_encode()
        codes = np.array(words.indices, np.int64)
        codes[first] = np.asarray(starts.indices) + len(words.dictionary)
        known = self._ids_of([" " + word for word in _strings(words.dictionary)] + _strings(starts.dictionary))
        found = pa.array(known, pa.large_binary()).take(pa.array(codes))
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        ids = np.frombuffer(found.buffers()[2], "<u4", ends[-1])
        yield from np.split(ids, ends[first[1:]])

    def _ids_of(self, words: list[str]) -> list[bytes]:
        known = [*map(self.memo.get, words)]
        missing = [at for at, ids in enumerate(known) if ids is None]
        if len(self.memo) > self.memo_words:
            self.memo = {}
        parts = [self._taken_apart(words[at]) for at in missing]
        self._learn_letters({run for found in parts for run in found[1::2]})
        self._learn_whole({part for found in parts for part in found[::2]})
        for at, found in zip(missing, parts):
            known[at] = self.memo[words[at]] = b"".join([self.memo[part] for part in found if part])
        return known

    def _taken_apart(self, word: str) -> list[str]:
        """The parts of a word that can be encoded alone; every second one is a run of letters."""
        if self.forms and word.startswith(" ") and not self.bound.search(word):
            return _LETTER_RUN.split(word)
        return [word]

    def _learn_letters(self, runs: set[str]) -> None:
        for run in runs:
            if run not in self.memo:
                ids = [token.id for token in self.model.tokenize(run.translate(self.forms))]
                self.memo[run] = struct.pack(f"<{len(ids)}I", *ids)

    def _learn_whole(self, parts: set[str]) -> None:
        new = [part for part in parts if part and part not in self.memo]
        plain = [part.replace(_KEPT_SPACE, " ") for part in new]
        for part, found in zip(new, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
            ids = found.ids
            self.memo[part] = struct.pack(f"<{len(ids)}I", *ids)
