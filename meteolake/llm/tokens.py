"""Token ids of whole texts, with a cache of words.

The tokenizers used here drop white space and never join tokens across it,
so a text's ids are those of its words in a row. Each distinct word of a
batch is looked up once, and only new words cost a tokenizer call. Words and
ids stay in Arrow columns, where a word takes some forty bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteolake.llm.workers import kept

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of words and ids kept per worker process, about a million words. A full cache starts afresh.
CACHED = 32 << 20
#: New words encoded in one call.
TOGETHER = 2_000
#: Letters, then punctuation: the tokenizer splits there too. It writes some last letters
#: as a letter and a mark, which it keeps with the punctuation; such words stay whole.
PARTS = r"^(?P<stem>\pL*[^\PL\x{130}\x{900}-\x{FFF}\x{FB1D}-\x{FB4F}])(?P<end>[!-/:-@\[-`{-~]*)$"
NOTHING = pa.scalar(b"", pa.large_binary())


def split_words(text: str) -> list[str]:
    """The words of a text. str.split is faster, but also parts at four separators that are no white space here."""
    return WORDS.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


class WordCoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id ends a word, where the vocabulary marks that.
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        """Start with an empty cache."""
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def each(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of pieces one by one."""
        return (np.array(code.ids, "<u4").tobytes()
                for code in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    def together(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of pieces made of letters, encoded as one text and parted at the ends of words."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(stops) != len(pieces):
            return self.each(pieces)
        data = ids.tobytes()
        return (data[i:j] for i, j in zip([0, *stops], stops))  # starts are one more

    def learn(self, missing: pa.Array) -> None:
        """Encode new words and add them to the cache."""
        letters = pc.match_substring_regex(missing, r"^\pL+$")
        for words, encode in ((missing.filter(letters), self.together), (missing.filter(pc.invert(letters)), self.each)):
            ids = [code for i in range(0, len(words), TOGETHER) for code in encode(words[i:i + TOGETHER].to_pylist())]
            self.words = pa.concat_arrays([self.words, words])
            self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_binary())])

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        if self.words.nbytes + self.ids.nbytes > CACHED:
            self.forget()
        at = pc.index_in(words, self.words)
        if at.null_count:
            known, missing = len(self.words), words.filter(at.is_null())
            self.learn(missing)
            new = pc.index_in(missing, self.words[known:])
            at = pc.replace_with_mask(at, at.is_null(), pc.add(new, pa.scalar(known, pa.int32())))
        return self.ids.take(at)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, PARTS)
        # The tokenizer ignores case.
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(parts, "stem")), words.dictionary)
        pieces = pa.concat_arrays([stems, pc.fill_null(pc.struct_field(parts, "end"), "")]).dictionary_encode()
        ids = self.look_up(pieces.dictionary).take(pieces.indices)
        ids = pc.binary_join_element_wise(ids[:len(stems)], ids[len(stems):], NOTHING)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), NOTHING).to_pylist()


def coder(path: str) -> WordCoder:
    """The worker's coder for a tokenizer file, loaded once."""
    return kept(path, lambda: WordCoder(path))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
