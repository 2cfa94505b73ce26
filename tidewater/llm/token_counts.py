"""Token counts of texts by byte-pair merging, without producing the tokens."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Chunks remembered in each worker at most; a full memory starts anew.
MEMORY = 1_000_000
SPACE = "▁"
_CHUNKS = regex.compile(" *[^ ]+| +$")


class PieceCounter(dict):
    """Counts tokens of a piece vocabulary with byte fallback.

    As a dict, it maps the text after one space, up to the next space, to its
    number of tokens.  No piece has a space after another character, so these
    chunks never merge with each other.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        super().__init__()
        self.rank = {piece: -score for piece, score in pieces}

    def __missing__(self, chunk: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[chunk] = found = self.merged(SPACE + chunk.replace(" ", SPACE))
        return found

    def merged(self, text: str) -> int:
        """Initial symbols less merges; the pair of lowest rank merges first, then the leftmost.

        A character outside the vocabulary counts as its UTF-8 bytes.  Symbols
        form a linked list; the heap holds adjacent pairs, and a pair that has
        changed since it was put there is passed over.
        """
        rank, symbols, size = self.rank, list(text), len(text)
        count = sum(1 if s in rank else len(s.encode()) for s in symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank[pair], i, pair) for i in range(size - 1)
                if (pair := symbols[i] + symbols[i + 1]) in rank]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            if not symbols[left] or right >= size or symbols[left] + symbols[right] != pair:
                continue
            count -= 1
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (new := pair + symbols[following]) in rank:
                    heappush(heap, (rank[new], left, new))
            if (previous := before[left]) >= 0 and (new := symbols[previous] + pair) in rank:
                heappush(heap, (rank[new], previous, new))
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        chunks = text.split(" ")
        if "" in chunks:
            chunks = [chunk[1:] for chunk in _CHUNKS.findall(" " + text)]
        return sum(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The counter of a vocabulary, kept between a worker's tasks."""
    return PieceCounter(pieces)


def read_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """Ordinary pieces of a vocabulary file and their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                         or model.is_unused(i)))


def count_tokens(text: Column | str, model_file: str) -> Column:
    """Number of tokens (long) of a text column, 0 for a null or empty text.

    For vocabularies that leave the text as it is but for one space in front.
    The file is read once, on the driver.  Special strings inside texts are
    ordinary text.
    """
    pieces = read_pieces(model_file)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        known = counter(pieces)
        return pa.array([known.count(t or "") for t in texts.to_pylist()], pa.int64())

    return tokens(text)
