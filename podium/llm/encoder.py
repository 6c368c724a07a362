"""Whole-text token ids from public tokenizer files, with words encoded once.

A tokenizer that drops white space and never joins characters across it gives
a text the ids of its words, one after the other.  For such files each worker
keeps the ids of the words it has met, so most words cost one lookup.  Other
files encode the whole text at once.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct

# Words kept by one worker; beyond it the store is emptied and filled anew,
# which costs time and changes no result.
WORDS_KEPT = 650_000
# Punctuation that always forms its own piece when it follows a letter.
CLOSING = b".,;:!?%$&*#"
# Lower-case letters that normalisation leaves as they are.
PLAIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")

# Texts with one of these are not put in lower case before the tokenizer does
# it: special strings, and first bytes of the combining marks U+0300 to U+036F.
AS_WRITTEN = (b"<|", b"\xcc", b"\xcd")


def file_digest(content: str | bytes) -> str:
    """Name of a tokenizer version: the SHA-256 of its file."""
    return hashlib.sha256(content.encode("utf-8") if isinstance(content, str) else content).hexdigest()


def drops_space(content: str | bytes) -> bool:
    """Whether the file's rules make every word's ids independent of its neighbours."""
    if isinstance(content, bytes):
        return False
    settings = json.loads(content)
    steps = (settings.get("normalizer") or {}).get("normalizers", [])
    pieces = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = pieces[0] if pieces else {}
    pattern = (split.get("pattern") or {}).get("Regex", "")
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and steps[1]["pattern"] == {"Regex": r"\s+"}
        and split.get("type") == "Split"
        and split.get("behavior") == "Removed"
        and split.get("invert") is True
        and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        and settings.get("post_processor") is None
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    )


def byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


# Writers of short rows of ids, by their number.
SHORT = [struct.Struct(f"<{n}I").pack for n in range(64)]


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return SHORT[len(ids)](*ids) if len(ids) < len(SHORT) else struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of each word as little-endian 32-bit bytes, encoded when first met."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.pieces = tokenizer.model.tokenize
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # ASCII letters only
            ids = id_bytes([t.id for t in self.pieces(word.decode("ascii"))])
        elif (stem := word.rstrip(CLOSING)) != word and stem.decode("utf-8")[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif PLAIN_LETTERS.fullmatch(text := word.decode("utf-8")):
            shown = "".join(map(self.letters.__getitem__, word))
            ids = id_bytes([t.id for t in self.pieces(shown)])
        else:
            ids = id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Token ids of whole texts, without added special tokens.

    ``content`` is a tokenizer file: the text of a ``.json`` file of the
    tokenizers library, or the bytes of a sentencepiece ``.model`` file.
    """

    def __init__(self, content: str | bytes):
        self.words = None
        if isinstance(content, bytes):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.ids = model.encode
            return
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        if drops_space(content):
            self.words = WordIds(tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if self.words is None:
            return id_bytes(self.ids(text))
        raw = text.encode("utf-8")
        # Special strings are matched in the case they are written in, and some
        # combining marks join a small letter but not its capital.
        raw = raw if any(map(raw.__contains__, AS_WRITTEN)) else raw.lower()
        return b"".join(map(self.words.__getitem__, raw.split()))


def read_tokenizer(path: str) -> str | bytes:
    """Read a tokenizer file where the job starts; tasks get its content."""
    with open(path, "rb") as file:
        content = file.read()
    return content.decode("utf-8") if path.endswith(".json") else content
