"""Token ids of whole texts with a word-level BPE vocabulary.

The vocabulary's tokens never cross white space, so a text's ids are the ids of
its white-space-delimited runs, one after the other. A worker remembers the runs
it has met: a corpus repeats most of its words, and a remembered run costs one
dictionary lookup. New runs of plain letters are merged by ``tiktoken`` with the
same vocabulary, which is several times faster; all others go to the
vocabulary's own tokenizer. Ids are held as little-endian unsigned 32-bit
integers in ``bytes``.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata

import numpy as np

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"

# Control characters that Python counts as white space and the vocabulary does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Printable ASCII and accented Latin letters: one code point per letter, lower case by a fixed offset.
_PLAIN_RUN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# How the vocabulary splits such a run, once in lower case.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\r]+")


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself where that is printable, else as a letter from 256 on."""
    shown = [b for b in range(256) if b != 0xAD and unicodedata.category(chr(b))[0] not in "CZ"]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes and decodes whole texts exactly as the vocabulary's own tokenizer does."""

    longest = 64  # longer runs are not remembered

    def __init__(self, path: str, remembered: int = 150_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.runs: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.written = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.run_end = size + 1
        self.merger = self._merger(size)

    def _merger(self, size: int):
        """The vocabulary for ``tiktoken``: a line feed stands for the end of a word, a carriage return ends a run."""
        import tiktoken

        byte_of, ranks = _bytes_by_letter(), {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix(WORD_END)
            if set(word) <= byte_of.keys():
                ranks[bytes(byte_of[c] for c in word) + b"\n" * (token != word)] = number
        ranks |= {b"\n": size, b"\r": self.run_end}
        return tiktoken.Encoding("words", pat_str="[^\n\r]+\n|\r", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, runs: set[str]) -> None:
        plain = [run for run in runs if _PLAIN_RUN.fullmatch(run) and "<|" not in run]
        if plain:
            text = _PARTS.sub("\\g<0>\n", "\r".join(plain).lower()) + "\r"
            ids = self.merger.encode_to_numpy(text)
            ends = np.flatnonzero(ids == self.run_end)
            raw, start = ids.astype("<u4").tobytes(), 0
            for run, end in zip(plain, (4 * ends).tolist(), strict=True):
                self.runs[run] = raw[start:end]
                start = end + 4
        for run in runs.difference(plain):
            self.runs[run] = self._whole(run)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SEPARATORS.search(text):
            return self._whole(text)
        runs = text.split()
        unknown = set(runs).difference(self.runs)
        if unknown:
            self._learn(unknown)
        ids = b"".join(map(self.runs.__getitem__, runs))
        for run in unknown:
            if len(run) > self.longest:
                del self.runs[run]
        if len(self.runs) > self.remembered:
            self.runs.clear()
        return ids

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of the ids: the tokens as the vocabulary writes them, a space between two."""
        return b" ".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    return TextEncoder(path)
