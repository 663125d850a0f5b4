"""ASCII whitespace tokenization for Spark columns and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from brewtally.llm.arrays import slices_by_weight, segment_sums
from brewtally.llm.runtime import Batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with roughly `block_bytes` of `text` each."""
    for batch in batches:
        for row_slice in slices_by_weight(byte_lengths(batch["text"]), block_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded, ASCII-lowercased words for a batch of texts. Null texts have no words."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The `vocabulary` index of each word, in input order."""
    lengths: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
        lengths = segment_sums(is_word, tokens.value_lengths().to_numpy())
        return cls(encoded.dictionary, codes[is_word], lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_pylist()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]
