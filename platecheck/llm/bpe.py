"""Encoding texts with public tokenizer files.

``.json`` files are read by the ``tokenizers`` library and ``.model`` files
by ``sentencepiece``.  A byte-level BPE file whose merges are in the order of
their ids gives the same ids through ``tiktoken``, several times faster, so
that engine is used for it; ``tokenizers`` encodes what it refuses.

With ``tiktoken``, long texts are encoded in overlapping windows; the other
engines encode each text whole.  Two neighbouring windows are joined at a byte
that starts a token in both, where white space follows another character or
punctuation follows a letter, in any script.  The split pattern of such
tokenizers never joins these two characters in one piece and looks only ahead,
so the encoding on either side of that byte doesn't depend on the other side.
Where the overlap holds no such byte it is widened, and at last the window is
made longer.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: The split pattern of the byte-level pre-tokenizer of ``tokenizers``.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write bytes:
    printable Latin-1 bytes stand for themselves, the others follow in order
    from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _fast_encoding(spec: dict):
    """A tiktoken encoding with the same ids and its token lengths, or None
    where the file asks for anything that it can't express."""
    import tiktoken

    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
        and not any(model.get(k) for k in ("dropout", "unk_token", "ignore_merges"))
        and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        and not any(c.isspace() for t in added for c in t["content"])
    )
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in added}
    letters = _byte_letters()
    vocabulary = {k: v for k, v in model["vocab"].items() if k not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or len(merged) + 256 != len(vocabulary):
        return None
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
        lengths[i] = len(token)
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), lengths, set("".join(special))


class Encoder:
    """Token ids of texts, without added begin or end tokens.  Strings of
    special tokens inside a text become those tokens, as by default."""

    def __init__(self, path: str, window: int = 1 << 16, overlap: int = 1 << 10):
        self.path, self.window, self.overlap = path, window, overlap
        self._fast = self._slow = None
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                self._fast = _fast_encoding(json.load(file))

    def _library(self):
        if self._slow is None:
            if self.path.endswith(".model"):
                import sentencepiece

                model = sentencepiece.SentencePieceProcessor(model_file=self.path)
                self._slow = lambda text: model.encode(text, num_threads=1)
            else:
                from tokenizers import Tokenizer

                model = Tokenizer.from_file(self.path)
                model.no_truncation()
                model.no_padding()
                self._slow = lambda text: model.encode(text, add_special_tokens=False).ids
        return self._slow

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of a text that is encoded in one go."""
        if self._fast:
            try:
                return self._fast[0].encode_to_numpy(text, allowed_special="all")
            except BaseException as error:  # the engine panics on some extremely long runs
                if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                    raise
        return np.asarray(self._library()(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if self._fast is None or len(text) <= self.window:
            return self.encode_whole(text)
        return np.concatenate(list(self.encode_windows(text.encode())))

    def count(self, text: str) -> int:
        """The number of tokens; a long text's ids are never held together."""
        if self._fast is None or len(text) <= self.window:
            return len(self.encode_whole(text))
        return sum(map(len, self.encode_windows(text.encode())))

    def _tokens(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``data[start:stop]`` and the byte at which each starts."""
        ids = self.encode_whole(data[start:stop].decode())
        return ids, start + np.cumsum(self._fast[1][ids]) - self._fast[1][ids]

    def encode_windows(self, data: bytes) -> Iterator[np.ndarray]:
        """The ids of UTF-8 text in consecutive parts, by overlapping windows."""
        start, stop = 0, _character(data, self.window)
        ids, at = self._tokens(data, start, stop)
        while stop < len(data):
            overlap, joint = self.overlap, None
            while joint is None:
                begin = max(start, _character(data, stop - overlap))
                if begin == start:  # no joint anywhere in the window: take a longer one
                    stop = _character(data, start + 2 * (stop - start))
                    ids, at = self._tokens(data, start, stop)
                    break
                end = _character(data, begin + self.window + overlap)
                more, more_at = self._tokens(data, begin, end)
                joint = _joint(data, at, more_at, self._fast[2])
                overlap *= 2
            if joint is not None:
                yield ids[at < joint]
                ids, at = more[more_at >= joint], more_at[more_at >= joint]
                start, stop = joint, end
        yield ids


def _character(data: bytes, position: int) -> int:
    """The nearest start of a character at or before ``position``."""
    if position >= len(data):
        return len(data)
    while position > 0 and data[position] & 0xC0 == 0x80:
        position -= 1
    return max(position, 0)


def _joint(data: bytes, left: np.ndarray, right: np.ndarray, special: set[str]) -> int | None:
    """The last byte that starts a token in both windows and is proven not
    to depend on what lies before it.  ``special`` holds the characters of
    special tokens, inside which no windows may be joined."""
    for at in np.intersect1d(left, right, assume_unique=True)[::-1].tolist():
        if at and data[at] & 0xC0 != 0x80:
            before = data[_character(data, at - 1) : at].decode()
            after = data[at : at + 4].decode(errors="ignore")[0]
            if after in " \t\n\r\x0b\x0c\u3000":
                if before.isprintable() and before != " ":
                    return at
            elif before.isalpha() and unicodedata.category(after)[0] == "P" and after != "'" and after not in special:
                return at
    return None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python process."""
    return Encoder(path)
