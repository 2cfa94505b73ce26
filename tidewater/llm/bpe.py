"""BPE encoding and decoding with an automaton compiled from the merge list."""

from __future__ import annotations

import json
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.memory import BoundedMemory

#: Arcs remembered in each worker at most; a full table starts anew.
MEMORY = 200_000
#: Bytes that the ids of chunks, single words among them, take in each worker at most.
CHUNK_BYTES = 80 << 20
_NEVER = 1 << 40


class MergeAutomaton:
    """Deterministic automaton over tokens that accepts exactly the BPE encodings.

    The state after a token says which tokens may follow, so there is one
    state for each token.  It starts as the automaton of all symbol sequences,
    and every merge ``a b -> c``, in order, adds one gadget: the arc ``b``
    leaves the state of ``a``; the state of ``c`` copies that of ``b``; and
    ``c`` may follow wherever ``a`` may.  Only the gadgets are stored.  An arc
    is read from them when a word first needs it, and then remembered, since a
    full table would have the square of the vocabulary's size.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = dict(vocabulary), word_end
        self.made: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            first, second = vocabulary[a], vocabulary[b]
            if not self._read(first, second):
                # earlier merges never leave the two side by side
                self.vocabulary.pop(a + b)
                continue
            self.cut[first, second] = rank
            self.made[vocabulary[a + b]] = (rank, first, second)
        self.sizes = self._sizes()
        self.arcs: dict[tuple[int, int], bool] = {}

    def _sizes(self) -> dict[str, list[int]]:
        """Lengths in symbols, longest first, of the tokens that end with the same last three symbols.

        Shorter tokens stand under their whole text."""
        sizes: dict[str, set[int]] = {}
        for token in self.vocabulary:
            end = self.word_end if self.word_end and token.endswith(self.word_end) else ""
            symbols = token[:len(token) - len(end)]
            if symbols:
                sizes.setdefault(symbols[-3:] + end, set()).add(len(symbols))
        return {ending: sorted(found, reverse=True) for ending, found in sizes.items()}

    def follows(self, state: int, token: int) -> bool:
        """Whether the state after token ``state`` has an arc for ``token``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= MEMORY:
                self.arcs.clear()
            known = self.arcs[state, token] = self._read(state, token)
        return known

    def _read(self, state: int, token: int) -> bool:
        before, base = _NEVER, (-1, 0, 0)
        while True:
            if self.cut.get((state, token), _NEVER) < before:
                return False
            made_state, made_token = self.made.get(state, base), self.made.get(token, base)
            if made_state[0] < 0 and made_token[0] < 0:
                return True
            if made_token[0] >= made_state[0]:
                before, token = made_token[0] + 1, made_token[1]
            else:
                before, state = made_state[0], made_state[2]

    def encode(self, word: str) -> list[int]:
        """The only token path through the automaton that spells ``word``."""
        size, ended = len(word), word + self.word_end
        state, start = [-1] * (size + 1), [0] * (size + 1)
        # from the end only the positions that matter are looked at; a very
        # long word is taken from its beginning, which needs no recursion
        for end in range(1 if size > 300 else size, size + 1):
            self._reach(ended, end, end if end < size else None, state, start)
        path = []
        while size > 0:
            path.append(state[size])
            size = start[size]
        return path[::-1]

    def _reach(self, word: str, end: int, stop: int | None, state: list[int], start: list[int]) -> None:
        """Finds the state in which the automaton has read the first ``end`` symbols."""
        vocabulary, sizes, arcs = self.vocabulary, self.sizes, self.arcs
        for symbols in (3, 2, 1) if end > 2 else (2, 1) if end > 1 else (1,):
            for size in sizes.get(word[end - symbols:stop], ()):
                at = end - size
                if at < 0:
                    continue
                token = vocabulary.get(word[at:stop])
                if token is None:
                    continue
                if at:
                    if state[at] < 0:
                        self._reach(word, at, at, state, start)
                    known = arcs.get((state[at], token))
                    if not (self.follows(state[at], token) if known is None else known):
                        continue
                state[end], start[end] = token, at
                return


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordTokenizer:
    """Encoder for a tokenizer file with lower-cased, pre-split words and word ends."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self.chunks = BoundedMemory(self._chunk, CHUNK_BYTES)

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of the text between two spaces, which no token reaches over."""
        if chunk.isascii() and chunk.isalpha():
            return self._word(chunk)
        words = self.words.findall(chunk)
        return self._word(chunk) if words == [chunk] else b"".join(map(self.chunks.__getitem__, words))

    def _word(self, word: str) -> bytes:
        """Token ids of one pre-split word."""
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(self.symbols)
        ids = self.automaton.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit numbers."""
        if self.cut_special is None or not self.cut_special.search(text):
            return self._plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self._plain(part) for part in self.cut_special.split(text))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # a capital sigma has one lower-case form here, wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.chunks.__getitem__, text.lower().split(" ")))


@lru_cache(maxsize=2)
def tokenizer(data: bytes) -> WordTokenizer:
    """The encoder of a tokenizer file's content, kept between a worker's tasks."""
    return WordTokenizer(data)


@lru_cache(maxsize=2)
def token_labels(data: bytes) -> np.ndarray:
    """Each token's own spelling in a tokenizer file, at its id; decoding needs nothing else of the file."""
    spec = json.loads(data)
    labels = {i: token for token, i in spec["model"]["vocab"].items()} | \
        {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([labels.get(i, "") for i in range(max(labels) + 1)], dtype=object)


def _offsets(lengths: list[int]) -> np.ndarray:
    return np.cumsum([0, *lengths]).astype(np.int32)


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Token ids (array of int) of a text column; a null text has none.

    ``tokenizer_file`` is read once, on the driver; its size is that of a
    vocabulary.  The strings of special tokens inside a text are encoded as
    these tokens, and none are added.
    """
    with open(tokenizer_file, "rb") as file:
        data = file.read()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = tokenizer(data)
        coded = [encoder.encode(t or "") for t in texts.to_pylist()]
        values = np.frombuffer(b"".join(coded), dtype="<u4").astype(np.int32)
        return pa.ListArray.from_arrays(_offsets([len(c) // 4 for c in coded]), values)

    # otherwise Spark encodes the texts again for every column made from the ids
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Text of a column of token ids: the labels of the path's arcs, spaced.

    Special tokens are kept.  The file names no decoder, so labels stay in the
    vocabulary's own spelling.  Null gives an empty text.
    """
    with open(tokenizer_file, "rb") as file:
        data = file.read()

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        labels = token_labels(data)
        return pa.array([" ".join(labels[part]) for part in _parts(lists)], pa.string())

    return texts(ids)


def ids_digest(ids: Column | str) -> Column:
    """Lower-case hex SHA-256 of token ids as little-endian 32-bit numbers."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        from hashlib import sha256
        return pa.array([sha256(part.astype("<u4").tobytes()).hexdigest() for part in _parts(lists)],
                        pa.string())

    return digest(ids)


def _parts(lists: pa.Array):
    """The numbers of each list, none for a null list."""
    lists = lists.fill_null([]) if lists.null_count else lists
    values, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy().cumsum()
    return np.split(values, ends[:-1]) if len(ends) else []
