"""Token counting with SentencePiece or Hugging Face tokenizers, depending on the tokenizer file's format."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from goldpan.llm.kernels.words import (
    WordCache,
    TokenizedTexts,
    sizes_to_offsets,
    to_list,
)


class TokenCounter:
    """Counts tokens without added special tokens, truncation or padding.

    If ``by_words`` is set, a text's count is the sum of its per-word counts, so each distinct word is encoded once.
    """

    def __init__(self, library: str, model_bytes: bytes, by_words: bool):
        if library == "sentencepiece":
            self._encode = sentencepiece.SentencePieceProcessor(
                model_proto=model_bytes
            ).encode
        else:
            tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda text: tokenizer.encode(text, add_special_tokens=False)
        self._word_counts = WordCache(self._count) if by_words else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._word_counts is None:
            return pa.array(self._count(to_list(texts)), pa.int64())
        words = TokenizedTexts(texts)
        distinct_words, codes = words.coded()
        counts = np.array(self._word_counts(distinct_words), np.int64)
        return pa.array(np.diff(sizes_to_offsets(counts[codes])[words.bounds]))

    def _count(self, texts: list[str]) -> Iterator[int]:
        return map(len, map(self._encode, texts))
