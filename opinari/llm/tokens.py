"""Token ids of whole texts, with every distinct word encoded once per worker.

The vocabularies used here split a text at white space before anything else, so
a text's ids are the ids of its words one after another. Words repeat far more
often than they differ; a worker keeps the ids of words it has met and sends
only new ones to the tokenizer. When there are too many, it keeps those that
came back. Vocabularies also ignore letter case, so A-Z is folded before words
are compared, unless a mark follows that a capital composes with in another way
than its lower-case letter.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from . import textarrays

END_ID = 1
MAX_WORDS = 1_000_000

_MARK = "\x01"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes string columns with one tokenizer file; remembers up to ``MAX_WORDS`` words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._mark = self._ids(_MARK)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._hashes, self._places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._again = np.zeros(1 << 16, dtype=bool)
        self._flat, self._start = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64)

    def _make_room(self) -> None:
        """Forget the words that were met in one column only; all, if most were met again."""
        known = len(self._words)
        kept = np.flatnonzero(self._again[:known])
        words, flat, start = self._words.take(pa.array(kept)), self._flat, self._start
        held = self._again[self._places]
        hashes, places = self._hashes[held], (np.cumsum(self._again[:known]) - 1)[self._places[held]]
        self._forget()
        if len(kept) > MAX_WORDS // 2:
            return
        ids, ends = _gathered(flat, start, kept)
        self._words, self._hashes, self._places = words, hashes, places
        self._again = _grown(self._again, len(kept))
        self._flat, self._start = _grown(self._flat, len(ids)), _grown(self._start, len(ends))
        self._flat[:len(ids)], self._start[:len(ends)] = ids, ends

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _codes(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the remembered ones, after adding those that are new.

        Words are found by their hash in a sorted table, which costs the same
        however many are remembered, and then compared as text.
        """
        data, bounds = textarrays.text_bytes(words)
        hashes = textarrays.byte_hashes(data, bounds[:-1], bounds[1:])
        codes, known = np.full(len(words), -1), len(self._words)
        if known:
            order, at = np.argsort(hashes), np.empty(len(hashes), dtype=np.int64)
            at[order] = np.minimum(np.searchsorted(self._hashes, hashes[order]), known - 1)
            likely = np.flatnonzero(self._hashes[at] == hashes)
            place = self._places[at[likely]]
            same = pc.equal(words.take(pa.array(likely)), self._words.take(pa.array(place))).to_numpy(zero_copy_only=False)
            codes[likely[same]] = place[same]
            self._again[place[same]] = True
        new = np.flatnonzero(codes < 0)
        if len(new):
            added = words.take(pa.array(new))
            self._learn(added.to_pylist())
            codes[new] = known + np.arange(len(new))
            self._words, self._again = pa.concat_arrays([self._words, added]), _grown(self._again, known + len(new))
            new = new[np.argsort(hashes[new], kind="stable")]
            at = np.searchsorted(self._hashes, hashes[new], side="right")
            self._hashes, self._places = np.insert(self._hashes, at, hashes[new]), np.insert(self._places, at, codes[new])
        return codes

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, told apart by a mark that none of them holds."""
        known = len(self._words)
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            ids = None
            if len(self._mark) == 1 and not any(_MARK in w for w in some):
                ids = np.array(self._ids(f" {_MARK} ".join(some)), dtype=np.uint32)
                ends = np.append(np.flatnonzero(ids == self._mark[0]), len(ids))
                sizes = np.diff(ends, prepend=-1) - 1
                ids = ids[ids != self._mark[0]]
            if ids is None or len(sizes) != len(some):
                parts = [self._ids(w) for w in some]
                ids, sizes = np.array([i for p in parts for i in p], dtype=np.uint32), np.array([len(p) for p in parts])
            n = known + at
            self._start = _grown(self._start, n + len(some) + 1)
            self._start[n + 1:n + 1 + len(some)] = self._start[n] + np.cumsum(sizes)
            self._flat = _grown(self._flat, int(self._start[n + len(some)]))
            self._flat[self._start[n]:self._start[n + len(some)]] = ids

    def encode(self, column: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each row's followed by ``end_id``, and the rows' bounds in them.

        A null text counts as empty.
        """
        text = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), "\n", " ")
        # Capitals matter in the names of special tokens and where a combining mark follows.
        if not pc.any(pc.match_substring_regex(text, r"<\||[A-Z]\pM")).as_py():
            text = pc.ascii_lower(text)
        split = pc.split_pattern(text, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        if len(self._words) + len(words) > MAX_WORDS:
            self._make_room()
        # Words stand in one Arrow array, which takes a tenth of the memory of a Python dictionary.
        codes = self._codes(words)[coded.indices.to_numpy()]
        ids, ends = _gathered(self._flat, self._start, codes)
        offsets = split.offsets.to_numpy()
        bounds = ends[offsets - offsets[0]]
        ids = np.insert(ids, bounds[1:], end_id)
        return ids, bounds + np.arange(len(bounds))


def _gathered(flat: np.ndarray, start: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words with these codes one after another, and the words' bounds in them."""
    begin, size = start[codes], start[codes + 1] - start[codes]
    ends = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])], ends


def _grown(table: np.ndarray, size: int) -> np.ndarray:
    if size <= len(table):
        return table
    return np.concatenate([table, np.zeros(max(size, 2 * len(table)) - len(table), dtype=table.dtype)])


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
