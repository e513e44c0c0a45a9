"""Byte-level BPE over whole texts, with the ids of repeated words remembered.

The vocabulary's split pattern always starts a new piece at a space that is
followed by a visible character, whatever stands before it, and between a letter
and a sign or line end. A text can so be cut there, each part encoded by itself,
and the ids joined. Most parts of a text have occurred before, as a word is the
same part whatever sign follows it; only new ones go through the tokenizer.
Cutting, finding repeated parts and joining their ids are array operations.
Texts that hold a special token are encoded whole, as it changes how the blanks
before it are split.
"""

from __future__ import annotations

import os
import string
import sys
import types
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_JOINED = 500
_AT_ONCE = 16
_BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace()]
_BLANK_BYTES = np.isin(np.arange(256), [ord(c) for c in _BLANKS if c < "\x80"])
# Lead bytes of longer blanks, and all of these blanks as numbers of two or three bytes.
_LEADS = np.isin(np.arange(256), [c.encode()[0] for c in _BLANKS if c >= "\x80"])
_LONG_BLANKS = [int.from_bytes(c.encode(), "big") for c in _BLANKS if c >= "\x80"]
# ASCII letters, and the other ASCII characters but the space: a letter's piece ends before any of these.
_LETTERS = np.isin(np.arange(256), [ord(c) for c in string.ascii_letters])
_SIGNS = (np.arange(256) < 128) & ~_LETTERS & (np.arange(256) != 32)
_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the spaces that a visible character of the same text follows; ``bounds`` part the texts in ``data``."""
    space = data[:-1] == 32
    space[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
    at = np.flatnonzero(space)
    at = at[~_BLANK_BYTES[data[at + 1]]]
    rare = np.flatnonzero(_LEADS[data[at + 1]])
    if len(rare):
        padded = np.append(data, [0, 0]).astype("i4")
        one, two, three = (padded[at[rare] + i] for i in (1, 2, 3))
        pair = one << 8 | two
        at = np.delete(at, rare[np.isin(pair, _LONG_BLANKS) | np.isin(pair << 8 | three, _LONG_BLANKS)])
    return at


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Positions of the signs and line ends that follow a letter, and of what follows a sign and a single line end."""
    signs = np.flatnonzero(_SIGNS[data[1:]]) + 1
    ends = signs[_LETTERS[data[signs - 1]]]
    # Blanks before the last one of a row form a piece, so only a line end between visible characters stands alone.
    lines = signs[(data[signs] == 10) & _VISIBLE[data[signs - 1]]]
    lines = lines[lines < len(data) - 1]
    lines = lines[_VISIBLE[data[lines + 1]]] + 1
    return np.concatenate([ends, lines])


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _joined(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs at ``places`` of ``ids``, which has runs of the given ``sizes``, in a row; and where each starts and the last ends."""
    bounds = np.append(0, 4 * np.cumsum(sizes, dtype="i8"))
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]).take(pa.array(places))
    _, starts, data = found.buffers()
    starts = np.frombuffer(starts, "i8", len(places) + 1)
    return np.frombuffer(data, "<u4", starts[-1] // 4) if starts[-1] else ids[:0], starts // 4


class TextEncoder:
    """Encodes texts as arrays of unsigned 32-bit ids, exactly as the tokenizer does on the whole text.

    ``max_words`` bounds the memory of remembered words, about 50 bytes each;
    beyond it, those that have not come up again are forgotten.
    """

    def __init__(self, definition: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._max_words = max_words
        size = self._tokenizer.get_vocab_size()
        self._starts_word = np.array([(self._tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        # Words by place; the ids of all words in a row, and for each place how many and how often used.
        self._known = pa.array([], pa.large_string())
        self._word_ids, self._sizes, self._uses = np.zeros(0, "<u4"), np.zeros(0, "i4"), np.zeros(0, "i4")

    def _ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        # A few at a time: what the tokenizer returns takes many times the memory of the ids.
        return [np.array(e.ids, dtype="<u4") for i in range(0, len(texts), _AT_ONCE)
                for e in self._tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Remember the ids of ``words``, and return their places."""
        # Words whose only space is their first character go through the tokenizer joined: each starts at a token with a space.
        joinable = pc.and_(pc.starts_with(words, " "), pc.equal(pc.count_substring(words, " "), 1))
        order = np.argsort(~joinable.to_numpy(zero_copy_only=False), kind="stable")
        words, split = words.take(pa.array(order)), pc.sum(joinable).as_py() or 0
        plain, other = words[:split].to_pylist(), words[split:].to_pylist()
        joined = np.concatenate([np.zeros(0, "<u4"), *self._ids(["".join(plain[i:i + _JOINED]) for i in range(0, len(plain), _JOINED)])])
        single = self._ids(other)
        sizes = np.concatenate([np.diff(np.flatnonzero(self._starts_word[joined]), append=len(joined)), np.array([len(x) for x in single], "i8")])
        if len(sizes) != len(words):
            raise ValueError("the tokenizer does not start a token at every space before a word")
        places = np.empty(len(words), "i8")
        places[order] = np.arange(len(self._sizes), len(self._sizes) + len(sizes))
        self._known = pa.concat_arrays([self._known, words])
        self._word_ids = np.concatenate([self._word_ids, joined, *single])
        self._sizes, self._uses = np.append(self._sizes, sizes.astype("i4")), np.append(self._uses, np.zeros(len(sizes), "i4"))
        return places

    def _forget(self, room: int) -> None:
        """Keep the words that were used again, if that leaves ``room`` for others."""
        again = self._uses > 1
        if again.sum() + room > self._max_words:
            again[:] = False
        kept = np.flatnonzero(again)
        self._word_ids = _joined(self._word_ids, self._sizes, kept)[0]
        self._known = self._known.take(pa.array(kept))
        self._sizes, self._uses = self._sizes[kept], np.ones(len(kept), "i4")

    def _look_up(self, words: pa.Array) -> np.ndarray:
        # The known words are sought among the given ones: a table of these is small.
        at = pc.fill_null(pc.index_in(self._known, value_set=words), -1).to_numpy()
        known = np.flatnonzero(at >= 0)
        places = np.full(len(words), -1)
        places[at[known]] = known
        return places

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of ``words``, all different, are remembered."""
        places = self._look_up(words)
        new = places < 0
        if len(self._known) + new.sum() > self._max_words:
            self._forget(len(words))
            places = self._look_up(words)
            new = places < 0
        if new.any():
            places[new] = self._learn(words.filter(pa.array(new)))
        self._uses[places] += 1
        return places

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        whole = [i for i, text in enumerate(texts) if any(s in text for s in self._special)]
        if not whole:
            return self._encode_by_word(texts)
        rest = list(texts)
        for i in whole:
            rest[i] = ""
        out = self._encode_by_word(rest)
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        return out

    def _encode_by_word(self, texts: Sequence[str]) -> list[np.ndarray]:
        array = pa.array(texts, pa.large_string())
        bounds = np.frombuffer(array.buffers()[1], "i8", len(texts) + 1) if len(texts) else np.zeros(1, "i8")
        data = np.frombuffer(array.buffers()[2], "u1", bounds[-1]) if bounds[-1] else np.zeros(0, "u1")
        starts = np.sort(np.concatenate([_word_starts(data, bounds), _word_ends(data), bounds[:-1]]), kind="stable")
        parts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        words = self._places(parts.dictionary)
        ids, places = _joined(self._word_ids, self._sizes, words[parts.indices.to_numpy()])
        cuts = places[np.searchsorted(starts, bounds)].tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def text_encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer, so that a worker's next task still knows the words of its last."""
    held = sys.modules.setdefault("tagsmith_text_encoders", types.ModuleType("tagsmith_text_encoders")).__dict__
    if held.get("definition") != definition:
        held.update(definition=definition, encoder=TextEncoder(definition))
    return held["encoder"]


def slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of ``texts`` of about ``max_bytes`` on average, each with its first position; nulls become empty.

    Only one run at a time is turned into Python strings.
    """
    step = max(1, int(len(texts) * max_bytes / max(1, texts.nbytes)))
    for start in range(0, len(texts), step):
        yield start, [text or "" for text in texts.slice(start, step).to_pylist()]
