"""Token ids of whole texts by a word-level tokenizer file, word by word.

The tokenizer lower-cases, drops white space and never joins characters
across it, so the ids of a text are those of its words one after another.
Words repeat, so each is tokenized once and kept.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

# Words kept at most, about 120 MB; when they are full, collecting starts anew.
KNOWN_WORDS = 500_000
# Marks that can follow a word without being part of it; an apostrophe can be.
MARKS = "!#$%&)*,.:;?|"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on, in order."""
    keep = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in keep else next(rest)) for b in range(256)]


class KnownWords(dict):
    """Ids of every word met so far, as bytes; a new one is tokenized."""

    def __init__(self, path: str, most: int) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        letters = word.rstrip(MARKS)
        # Below U+0130 a letter has one spelling and one lower case.
        if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0130":
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif (low := letters.lower()) == word:
            # Normalising and splitting would leave it as it is, so its bytes
            # go straight to the model.
            spelled = low if low.isascii() else low.encode("utf-8").decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            # A run of marks after a word has ids of its own.
            ids = self[low] + self[word[len(letters) :]]
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with the ``tokenizers`` file at ``path``, keeping the ids
    of at most ``most`` words."""

    def __init__(self, path: str, most: int = KNOWN_WORDS) -> None:
        self.known = KnownWords(path, most)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a NULL
        text has none."""
        ids = self.known.__getitem__
        return [b"".join(map(ids, (text or "").replace("\n", " ").split(" "))) for text in texts]


_LOADED: dict[tuple[str, int], WordTokenizer] = {}


def word_tokenizer(path: str, most: int = KNOWN_WORDS) -> WordTokenizer:
    """The tokenizer of this Python worker, loaded once."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (path, most) not in _LOADED:
        _LOADED[path, most] = WordTokenizer(path, most)
    return _LOADED[path, most]
