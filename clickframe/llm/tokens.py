"""Token ids of whole texts by public tokenizers, fast enough for large corpora."""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
_KEPT_WORDS = 250_000
# Latin letters that are lower-cased one by one, then marks that no tokenizer joins with letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?#$%&*|()]*)")
# How byte-level tokenizers cut a text before they merge bytes.
_BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else the next free one."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {byte: chr(byte) for byte in seen} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts by the words between ASCII white space; gives what the tokenizer gives for the whole text.

    Fits tokenizers that fold case, drop white space and never join characters across it. Every distinct word of a
    batch is looked up once; the ids of all words are then gathered at once.
    """

    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The process's tokenizer for this file, with the words that are still in ``known``."""
        if path not in cls._open:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Each text's ids as little-endian unsigned 32-bit numbers; a null text has none."""
        texts = texts.fill_null("") if texts.null_count else texts
        for token in self.special:
            if pc.any(pc.match_substring(texts, token)).as_py():
                texts = pc.replace_substring(texts, token, f" {token} ")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary.to_pylist())
        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        listed = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        gathered = listed.take(words.indices)
        at = gathered.offsets.to_numpy()[offsets] * 4 if len(words) else offsets
        data = memoryview(np.ascontiguousarray(gathered.flatten().to_numpy())).cast("B") if len(words) else memoryview(b"")
        at = at - at[0]
        return [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > _KEPT_WORDS:
            known.clear()
        new = [word for word in words if word not in known]
        rest = []
        for word in new:
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                rest.append(word)
                continue
            stem, marks = plain[1].lower(), plain[2]
            if stem not in known:
                known[stem] = self._merge(stem)
            if marks and marks not in known:
                known[marks] = self._merge(marks)
            known[word] = known[stem] + known[marks] if marks else known[stem]
        self._learn(rest)
        return [known[word] for word in words]

    def _merge(self, piece: str) -> bytes:
        """Ids of letters or marks that the tokenizer takes as one piece."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> None:
        """Encode any words by the whole tokenizer at once, held apart by a special token."""
        for word in self.special.keys() & words:
            self.known[word] = struct.pack("<I", self.special[word])
        words = [word for word in words if word not in self.special]
        if words:
            border, number = next(iter(self.special.items()))
            ids = np.array(self.tokenizer.encode_batch_fast([border.join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == number) * 4
            raw = ids.tobytes()
            self.known.update(zip(words, [raw[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)],
                                                                   strict=True)], strict=True))


class ByteTokenizer:
    """Encodes texts by a byte-level vocabulary whose ids follow the order of its merges."""

    _open: dict[str, ByteTokenizer] = {}

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = {ord(letter): byte for byte, letter in _byte_letters().items()}
        ranks = {token.translate(letters).encode("latin-1"): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_BYTE_PIECES, mergeable_ranks=ranks,
                                          special_tokens=special)

    @classmethod
    def of(cls, path: str) -> ByteTokenizer:
        """The process's tokenizer for this file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Each text's ids as little-endian unsigned 32-bit numbers; a null text has none."""
        return [memoryview(self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4")).cast("B")
                for text in texts.to_pylist()]
