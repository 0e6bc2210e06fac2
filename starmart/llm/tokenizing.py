"""Token ids of many texts, encoding each distinct word once.

BPE never merges across the places where the tokenizer's own split pattern
cuts, and these always cut between a word and the white space after it.  So a
text's ids are its words' ids in order.  An Arrow batch is split into words and
dictionary-encoded, every distinct word is encoded once, and NumPy puts the ids
in place.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

#: White space next to white space, where a cut before a space could be wrong.
SPACE_RUN = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}][\s\p{Z}\x{85}\x{1c}-\x{1f}]"
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
#: Stands between words that are encoded in one call; a character without a meaning of its own.
BREAK = "\ue0ff"


class WordwiseTokenizer:
    """``encode(texts)`` equals ``Tokenizer.encode_batch`` without added special tokens.

    ``path`` names a byte-level BPE file of the tokenizers library, either one
    that keeps the space before a word or one that drops white space and marks word ends.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        plain = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        self.keeps_space = plain("a b") != plain("a") + plain("b")
        # Knows the break as a token of its own, at which it cuts before anything else.
        self.of_lists = Tokenizer.from_file(path)
        self.of_lists.add_special_tokens([AddedToken(BREAK, normalized=False)])
        self.break_id = self.of_lists.token_to_id(BREAK)
        self.known: dict[str, bytes] = {}

    def _new_word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words without a break in them, all encoded in one call."""
        encoded = self.of_lists.encode_batch_fast(["".join([w + BREAK for w in words])], add_special_tokens=False)
        ids = np.array(encoded[0].ids, np.int32)
        ends = np.flatnonzero(ids == self.break_id)
        octets, begins = ids.tobytes(), np.append(0, ends[:-1] + 1)
        return [octets[a:b] for a, b in zip((4 * begins).tolist(), (4 * ends).tolist(), strict=True)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 4-byte integers; known words are only looked up."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        listed = [i for i in new if BREAK not in words[i]]
        alone = [i for i in new if BREAK in words[i]]
        ids = self._new_word_ids([words[i] for i in listed]) if listed else []
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)
        ids += [np.array(e.ids, np.int32).tobytes() for e in encoded]
        for i, octets in zip(listed + alone, ids, strict=True):
            found[i] = octets
            if len(words[i]) <= CACHED_LENGTH:
                self.known[words[i]] = octets
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): text i has ``ids[starts[i]:starts[i + 1]]``; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self.keeps_space:
            # A text with white space in runs is one word, encoded whole.
            runs = pc.match_substring_regex(texts, SPACE_RUN)
            marked = pc.if_else(runs, texts, pc.replace_substring(texts, " ", "\x00 "))
            split = pc.split_pattern(marked, "\x00")
            if pc.any(pc.match_substring(texts, "\x00")).as_py():
                split = pa.array([[t] if "\x00" in t or r else re.split("(?= )", t)
                                  for t, r in zip(texts.to_pylist(), runs.to_pylist(), strict=True)], pa.list_(pa.string()))
        else:
            split = pc.ascii_split_whitespace(texts)
        starts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        per_word = self._word_ids(encoded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, per_word), np.int32, len(per_word)) // 4
        flat = np.frombuffer(b"".join(per_word), np.int32)
        first = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        ends = np.cumsum(counts)
        places = np.repeat((first[codes] - (ends - counts)).astype(np.int32), counts)
        places += np.arange(len(places), dtype=np.int32)
        return flat[places], np.concatenate([[0], ends])[starts]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordwiseTokenizer(path)
