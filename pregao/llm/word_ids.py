"""Token ids of whole texts through the ``tokenizers`` library, one lookup for each word.

The word tokenizer never joins characters across white space, so the ids of a text are
the ids of its space-delimited words in a row.  Every distinct word is encoded once in a
worker process and then looked up.
"""

from __future__ import annotations

import unicodedata
from array import array
from itertools import chain

#: Words kept in a worker's table; it starts anew beyond that, which costs time only.
TABLE_WORDS = 900_000
#: Final punctuation that the tokenizer cuts from a word as one piece.
ENDINGS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = [b for b in range(256) if b not in printable]
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(spare)}}


BYTE_LETTERS = _byte_letters()


def id_width(tokenizer) -> int:
    """Bytes that hold any id of the tokenizer."""
    return 2 if max(tokenizer.get_vocab(with_added_tokens=True).values()) < 1 << 16 else 4


class WordIds:
    """Encodes texts to little-endian ids, equal to encoding each whole text.

    Ids take two bytes where the vocabulary allows it, else four (``width``).
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.width = id_width(self.tokenizer)
        self.code = "H" if self.width == 2 else "I"
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = self.model.tokenize(letters)
            ids = self.pieces[piece] = array(self.code, [t.id for t in found]).tobytes()
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Letters with an ending go straight to the BPE model; the rest takes the full path."""
        other = []
        for raw in words:
            word = raw.decode()
            stem = word.rstrip(ENDINGS)
            low = stem.lower()
            if low.isalpha() and "Σ" not in stem and (
                    stem.isascii() or unicodedata.is_normalized("NFC", stem)):
                ids = self._piece(low)
                self.words[raw] = ids + self._piece(word[len(stem):]) if len(stem) < len(word) else ids
            else:
                other.append((raw, word))
        if other:
            encoded = self.tokenizer.encode_batch([w for _, w in other], add_special_tokens=False)
            for (raw, _), e in zip(other, encoded):
                self.words[raw] = array(self.code, e.ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        if len(self.words) > TABLE_WORDS:
            self.words, self.pieces = {}, {}
        new = set(chain.from_iterable(split)).difference(self.words)
        if new:
            self._learn(new)
        find = self.words.__getitem__
        return [b"".join(map(find, words)) for words in split]
