"""Token ids of whole texts, with the ids of repeated words remembered.

Vocabulary files are read once where the job starts and travel to the
executors with the function, so executors need no local copy of them. Two
kinds are understood: ``.json`` (the *tokenizers* library) and ``.model``
(*sentencepiece*). Ids are those of the library for the whole text, without
begin, end or other added tokens.

For ``.json`` vocabularies that split a text at white space before merging, a
space followed by a word always gives the same ids. ``TextEncoder`` keeps the
ids of such words, so a corpus pays for each frequent word once per task. Texts
in which this does not hold (two spaces in a row, strings of special tokens)
are given to the library whole. The memory is bounded: it is emptied when it
holds ``MAX_REMEMBERED`` words, which costs time and never changes a result.

Words met for the first time are merged by *tiktoken* from the same vocabulary
where its settings are of the two plain byte-level forms, which gives the same
ids at a quarter of the cost; otherwise the library encodes them too.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from dataclasses import dataclass
from unicodedata import is_normalized

MAX_REMEMBERED = 800_000
MAX_WORD_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """The content of a vocabulary file and the kind its name tells."""

    kind: str
    content: bytes

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file on the machine that starts the job."""
        kind = os.path.splitext(path)[1]
        if kind not in (".json", ".model"):
            raise ValueError(f"{path}: expected a .json or .model vocabulary")
        with open(path, "rb") as f:
            return Vocabulary(kind, f.read())

    @property
    def digest(self) -> str:
        """Identifies the version of the tokenizer: SHA-256 of kind and content."""
        return hashlib.sha256(self.kind.encode() + b"\0" + self.content).hexdigest()


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


# How byte-level vocabularies split a text when they name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _word_merger(content: bytes):
    """A function from a word (with a space before it) to its ids, or None for other kinds of settings."""
    import tiktoken

    spec = json.loads(content)
    model, split, normal = spec["model"], spec["pre_tokenizer"] or {}, spec["normalizer"]
    if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "byte_fallback", "ignore_merges", "unk_token")):
        return None
    alphabet, special = _byte_alphabet(), {t["content"] for t in spec["added_tokens"]}
    suffix = model.get("end_of_word_suffix") or ""
    ranks = {}
    for token, i in model["vocab"].items():
        if token not in special:
            ended = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ended else token
            ranks[bytes(alphabet[c] for c in body) + b"\0" * ended] = i
    if not suffix and normal is None and split.get("type") == "ByteLevel" and split.get("use_regex"):
        plain = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda word: plain.encode_ordinary(" " + word)
    steps = [x["type"] for x in split.get("pretokenizers", [])]
    forms = [x["type"] for x in (normal or {}).get("normalizers", [])]
    if suffix and steps == ["Split", "ByteLevel"] and forms == ["NFC", "Replace", "Lowercase"]:
        import regex

        # The end of a word is a byte of its own here, so that it merges with the last letter first.
        pieces = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"])
        ended = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

        def merge(word: str) -> list[int]:
            word = word.lower()
            # Letters alone are one piece.
            found = word + "\0" if word.isalpha() else "".join(p + "\0" for p in pieces.findall(word))
            return ended.encode_ordinary(found)

        return merge
    return None


class _Words(dict):
    """Ids of words with a space before them, found when first asked for."""

    def __init__(self, merge, whole):
        self.merge, self.whole = merge, whole

    def __missing__(self, word: str) -> bytes:
        # Letters to compose, the sigma with two lower cases and the mark of a word's end are the library's business.
        plain = self.merge is not None and (word.isascii() or is_normalized("NFC", word) and "\u03a3" not in word)
        ids = array("I", self.merge(word) if plain and "\0" not in word else self.whole(" " + word)).tobytes()
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts; make one per task, from a ``Vocabulary``."""

    def __init__(self, vocabulary: Vocabulary, remember: bool = True):
        self._remember = remember and vocabulary.kind == ".json"
        if vocabulary.kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            library = Tokenizer.from_buffer(vocabulary.content)
            self._special = [t.content for t in library.get_added_tokens_decoder().values()]
            self._whole = lambda text: library.encode(text, add_special_tokens=False).ids
            self._words = _Words(_word_merger(vocabulary.content) if remember else None, self._whole)
        else:
            from sentencepiece import SentencePieceProcessor

            library = SentencePieceProcessor(model_proto=vocabulary.content)
            self._special = []
            self._whole = lambda text: library.encode(text, num_threads=1) if text else []

    def ids(self, text: str | None) -> bytes:
        """Ids of ``text`` as unsigned 32-bit integers, little-endian; nothing for None."""
        if not text:
            return b""
        if not self._remember or "  " in text or any(s in text for s in self._special):
            return array("I", self._whole(text)).tobytes()
        first, *words = text.split(" ")
        head = array("I", self._whole(first)).tobytes() if first else b""
        return head + b"".join(map(self._words.__getitem__, words))

    def count(self, text: str | None) -> int:
        """Number of ids of ``text``."""
        return len(self.ids(text)) // 4
