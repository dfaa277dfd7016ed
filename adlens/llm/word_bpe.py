"""Fast token ids for a lower-casing, word-end BPE vocabulary.

The tokenizer never merges across white space, so a text's ids are the ids of
its words in a row, and most words of a corpus repeat.  Ids are therefore
remembered by word.  A new word made of plain Latin letters, digits and ASCII
marks is merged by tiktoken's core, which is several times faster; any other
word is given to the tokenizer itself.
"""

from __future__ import annotations

import re
import struct
from functools import cached_property

#: Words remembered by one task at most; then it starts afresh.
REMEMBERED = 150_000

_PLAIN = re.compile("[\x21-\x7eÀ-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Stands for the end of a word; no UTF-8 text has this byte.
_END = b"\xff"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a UTF-8 word to its ids as little-endian 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.file, byte, ranks = tokenizer_file, _byte_of_symbol(), {}
        exact = Tokenizer.from_file(tokenizer_file)
        special = {t.content for t in exact.get_added_tokens_decoder().values()}
        for token, i in exact.get_vocab().items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(byte[c] for c in body) + _END * (body != token)] = i
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece

    @cached_property
    def exact(self):
        """The tokenizer itself; it takes much memory and many corpora never need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.file)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text) and "<|" not in text:
            ids = [i for piece in _PIECES.findall(text.lower()) for i in self.merge(piece.encode() + _END)]
        else:
            ids = self.exact.encode(text, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole UTF-8 text, as little-endian 32-bit bytes."""
        return b"".join([self[w] for w in (text or b"").split()])
