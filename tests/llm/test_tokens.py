"""Token ids equal those of the tokenizers library for the whole text; the texts are made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickframe.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, ByteTokenizer, WordTokenizer, tokenizer_file

PARTS = ["a", "B", "Word", "é", "É", "İ", "Σ", "ß", "中", "'s", "’", ".", ",", "!!", "1", "٣", "½", " ", "  ", "\n", "\t",
         " ", " ", "\x85", "\x1c", "\x00", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "🎉", "́", "K"]


@pytest.mark.parametrize("file,encoder", [(WORD_TOKENIZER, WordTokenizer), (BYTE_TOKENIZER, ByteTokenizer)])
def test_ids_equal_the_tokenizers_library(file, encoder):
    draw = random.Random(2)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(5000)]
    texts += ["BİRİNCİ.", "", " \n", None, "<|endoftext|>", "one <|endoftext|>two", "long " * 20_000]
    plain = Tokenizer.from_file(tokenizer_file(file))
    want = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    for column in (pa.array(texts), pa.array(["other", *texts])[1:]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.of(tokenizer_file(file)).encode(column)] == want
    assert encoder.of(tokenizer_file(file)).encode(pa.array([], pa.string())) == []
