"""Token ids of whole texts from public tokenizer files, memoised by word.

A tokenizer file is read once where the job is planned and travels to the
executors with the task, so workers need no copy of it.  Both supported
libraries cut a text into words before they merge characters, so a text's ids
are the ids of its words put together.  Words repeat far more often than texts
do; each worker therefore remembers recent words and asks the library only
about the others.  Texts whose words cannot be told apart by simple rules go to
the library whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass

#: Words remembered per worker and generation; two generations are held.  Longer words
#: than ``REMEMBERED_LENGTH`` are never remembered, which bounds the memory.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64

#: How word-level ``.json`` files split a normalised text, as these state it.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Texts of these characters only: ASCII, Latin-1 letters and common typography.
PLAIN_TEXT = re.compile("[\\t\\n -~À-ÖØ-öø-ÿ–—‘’“”…]*")
#: How what stands between blanks in a lower-cased plain text falls into words, digits and punctuation.
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


@dataclass(frozen=True)
class Vocabulary:
    """Content of a tokenizer file; ``version`` changes whenever its content does."""

    kind: str
    content: bytes
    version: str


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    kind = os.path.splitext(name)[1]
    if kind not in (".json", ".model"):
        raise ValueError(f"unknown kind of tokenizer file: {name}")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        content = file.read()
    return Vocabulary(kind, content, hashlib.sha256(content).hexdigest())


class RecentWords(dict):
    """``look_up(word)`` for the words met lately; older ones are forgotten."""

    def __init__(self, look_up: Callable[[str], object], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.look_up, self.limit, self.older = look_up, limit, {}

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        found = self.look_up(word) if found is None else found
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = found
        return found


class WordPieces:
    """Ids by a ``tokenizers`` file, packed as little-endian unsigned 32-bit numbers.

    Texts are cut into words here only for files that lower-case a text, split it
    by ``WORD_SPLIT`` and have no special token but ``<|...|>``; with any other
    file the library gets them whole.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(content)
        self.model = self.library.model
        rules = json.loads(content)
        normalizers = (rules["normalizer"] or {}).get("normalizers", [])
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_word = (
            [rule["type"] for rule in normalizers] == ["NFC", "Replace", "Lowercase"] and [rule["type"] for rule in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": WORD_SPLIT} and all(token["content"].startswith("<|") for token in rules["added_tokens"])
        )
        if self.by_word:  # the model sees the bytes of a character as characters of their own
            letters = re.findall(PLAIN_TEXT.pattern[:-1], "".join(map(chr, range(0xDF, 0x2027))))
            self.bytes_of = {ord(letter): self.library.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in letters}
        self.words = RecentWords(self._of_word)

    def _of_word(self, word: str) -> bytes:
        parts = PLAIN_WORDS.findall(word)
        return array("I", [token.id for part in parts for token in self.model.tokenize(part.translate(self.bytes_of))]).tobytes()

    def _of_text(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        if not self.by_word or "<|" in text or not PLAIN_TEXT.fullmatch(text):
            return self._of_text(text)
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4


class SentencePieces:
    """Token counts by a ``sentencepiece`` file whose pieces hold blanks only in front."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.words = RecentWords(self._of_text)

    def _of_text(self, text: str) -> int:
        return len(self.library.encode(text))

    def count(self, text: str) -> int:
        single_blanks = "  " not in text and text[:1] != " " and text[-1:] != " " and "▁" not in text
        if self.by_word and single_blanks:
            return sum(map(self.words.__getitem__, text.split(" ")))
        return self._of_text(text)


_OPEN: dict[str, WordPieces | SentencePieces] = {}


def encoder(vocabulary: Vocabulary) -> WordPieces | SentencePieces:
    """The worker's encoder for a vocabulary, kept from task to task."""
    if vocabulary.version not in _OPEN:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _OPEN[vocabulary.version] = (WordPieces if vocabulary.kind == ".json" else SentencePieces)(vocabulary.content)
    return _OPEN[vocabulary.version]
