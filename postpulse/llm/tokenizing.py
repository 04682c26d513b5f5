"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once.

Public tokenizers cut a text at white space before they merge symbols, so a text's ids are
those of its pieces, joined. Words repeat a lot; encoding each distinct piece once and joining
the results gives the same ids several times faster. A text whose white space the cut
can't treat so (two such characters in a row) is encoded whole.

Most pieces are plain letters, with or without punctuation behind them. Normalizing and cutting
them takes the library longer than merging their symbols, and what it does there is known
beforehand. So these go straight to the merges, letters and punctuation apart.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

from tokenizers import Tokenizer

#: What a remembered piece takes besides its own characters and ids.
ENTRY_BYTES = 150
NEIGHBOURING_SPACE = re.compile(r"\s\s|\x00")
#: Of pieces on a line each: letters that normalizing at most lowers, then ASCII punctuation but for the apostrophe, which may belong to a word.
PLAIN = re.compile(r"^(( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*))$", re.MULTILINE)
#: Byte-level tokenizers write each byte as a visible character: itself, or one from U+0100.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTE_CHARACTERS = "".join(chr(b if b in VISIBLE else 256 + HIDDEN.index(b)) for b in range(256))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in the given folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids.

    max_bytes bounds the memory of remembered pieces; beyond it they are forgotten and
    encoded anew when they come up again.
    """

    def __init__(self, path: str, max_bytes: int = 64_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.max_bytes, self.held = max_bytes, 0
        self.known: dict[str, bytes] = {}
        whole = self._encode(["a b"])[0]
        self.drops_space = whole == b"".join(self._encode(["a", "b"]))
        self.lowers = self._encode(["A"]) == self._encode(["a"])
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = self.merges.pre_tokenizer = None
        self.knows_plain = self._cuts_plain_letters()

    def _cuts_plain_letters(self) -> bool:
        """Whether the tokenizer at most lowers plain letters, parts them from punctuation and writes them as bytes."""
        normalizer, cutter = self.library.normalizer, self.library.pre_tokenizer
        sample = "ÀßÿZ" if self.drops_space else " ÀßÿZ"
        normal = sample.lower() if self.lowers else sample
        if cutter is None or (normalizer.normalize_str(sample) if normalizer else sample) != normal:
            return False
        return [piece for piece, _ in cutter.pre_tokenize_str(f"{normal},%")] == [*self._visible([sample]), ",%"]

    def _visible(self, letters: list[str]) -> list[str]:
        """Plain letters as the merges expect them."""
        joined = "\n".join(letters)
        written = codecs.charmap_decode((joined.lower() if self.lowers else joined).encode("utf-8"), "strict", BYTE_CHARACTERS)[0]
        return written.split(BYTE_CHARACTERS[10]) if letters else []

    def _encode(self, texts: list[str], library: Tokenizer | None = None) -> list[bytes]:
        encoded = (library or self.library).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def pieces(self, text: str) -> list[str]:
        if self.drops_space:
            if self.lowers and "<|" not in text:  # "<|" may begin a special token, which keeps its case
                text = text.encode("utf-8").lower().decode("utf-8")
            return text.replace("\n", " ").split(" ")
        if NEIGHBOURING_SPACE.search(text):
            return [text]
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _remember(self, new: set[str]) -> None:
        plain = PLAIN.findall("\n".join(new)) if self.knows_plain else []
        letters = list({word for _, word, _ in plain}.difference(self.known))
        self._keep(letters, self._encode(self._visible(letters), self.merges))
        others = list(new.difference([piece for piece, _, _ in plain]).union({marks for _, _, marks in plain}).difference(self.known))
        self._keep(others, self._encode(others))
        joined = [p for p in plain if p[2]]
        self._keep([piece for piece, _, _ in joined], [self.known[word] + self.known[marks] for _, word, marks in joined])

    def _keep(self, pieces: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(pieces, ids))
        self.held += sum(map(len, pieces)) + sum(map(len, ids)) + ENTRY_BYTES * len(pieces)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        cut = [self.pieces(t) if t else [] for t in texts]
        self._remember(set().union(*cut).difference(self.known))
        known = self.known.__getitem__
        ids = [b"".join(map(known, pieces)) for pieces in cut]
        if self.held > self.max_bytes:
            self.known, self.held = {}, 0
        return ids


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that later tasks find the words of earlier ones."""
    return WordwiseTokenizer(path)
