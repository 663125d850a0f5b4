"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Each task deduplicates the words in a large block of texts, applies the vocabulary's merges to all
distinct words at once, and assembles each text's tokens from the results. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brewtally.filesystem import escape_glob
from brewtally.llm.arrays import (
    lengths_to_offsets,
    slices_by_weight,
    segment_sums,
    span_indices,
)
from brewtally.llm.merge_replay import Vocabulary, replay_merges
from brewtally.llm.runtime import Batches, map_batches
from brewtally.llm.words import byte_lengths, empty_if_null, text_blocks
from brewtally.session import collect_bounded

# Pre-tokenization regex for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1_000_000
BLOCK_BYTES = 20 << 20
_ITEMS_PER_BATCH = 1 << 18
_PACKED_ID = np.dtype("<u4")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a `.tiktoken` rank file of at most `MAX_TOKENS` lines from any Spark-readable path."""
    lines = collect_bounded(spark.read.text(escape_glob(path)), MAX_TOKENS, "tokens")
    return Vocabulary.parse(line.value for line in lines)


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(lengths) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _build_token_id_array(
    ids: np.ndarray, lengths: np.ndarray, packed: bool
) -> pa.Array:
    if packed:
        return _to_binary_array(ids.astype(_PACKED_ID), lengths)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), ids)


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the distinct words, and each text as an array of indices into that list."""
    split = regex.compile(pattern).findall
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    word_ids_by_text = []
    for text in texts:
        words = filter(
            None, split(text.as_py().decode(errors="replace"), concurrent=False)
        )
        word_ids_by_text.append(
            np.fromiter(map(word_to_id.__getitem__, words), np.int32)
        )
    return [word.encode() for word in word_to_id], word_ids_by_text


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, flat token IDs, token count per text) for each chunk of the texts."""
    words, word_ids_by_text = _pretokenize(texts, pattern)
    tokens, tokens_per_word = replay_merges(vocabulary, words)
    token_offsets = lengths_to_offsets(tokens_per_word)
    words_per_text = np.array(
        [len(text_word_ids) for text_word_ids in word_ids_by_text]
    )
    for chunk in slices_by_weight(words_per_text, _ITEMS_PER_BATCH):
        word_ids = np.concatenate(word_ids_by_text[chunk])
        lengths = tokens_per_word[word_ids]
        yield chunk, tokens[
            span_indices(token_offsets[word_ids], lengths)
        ], segment_sums(lengths, words_per_text[chunk])


def _resolve_output_schema(
    df: DataFrame, keep: Sequence[str], added_ddl: str
) -> tuple[list[str], StructType]:
    """Return the `keep` columns not replaced by added columns, and the combined output schema."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_names = [
        name for name in keep if name.lower() not in added_schema.names
    ]
    return passthrough_names, StructType(
        [*df.select(*passthrough_names).schema, *added_schema]
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `keep` columns, `n_tokens` and `token_ids` for every row, including duplicates.

    Each match of `pattern` is encoded separately, with no special tokens. Null or empty text yields
    no tokens. IDs are an integer array or, if `packed`, little-endian uint32 bytes that trainers
    can memory-map. `block_bytes` limits memory usage and does not affect the output.
    """
    id_type = "binary" if packed else "array<int>"
    passthrough_names, schema = _resolve_output_schema(
        docs, keep, f"n_tokens long, token_ids {id_type}"
    )

    def encode(batches: Batches) -> Batches:
        for block in text_blocks(batches, block_bytes):
            for chunk, ids, lengths in _encode_block(
                block["text"], vocabulary, pattern
            ):
                columns = [
                    *block[chunk].columns[1:],
                    lengths,
                    _build_token_id_array(ids, lengths, packed),
                ]
                yield pa.record_batch(columns, schema.names)

    text = empty_if_null(col(text_column)).cast("binary").alias("text")
    passthrough_columns = (
        col(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    )
    return map_batches(docs.select(text, *passthrough_columns), encode, schema)


def _flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), lengths
    lengths, trailing_bytes = np.divmod(byte_lengths(column), _PACKED_ID.itemsize)
    if trailing_bytes.any():
        raise ValueError("packed token ids must be whole 32-bit integers")
    data = pa.concat_arrays([column.drop_null()]).buffers()[2] or b""
    return np.frombuffer(data, _PACKED_ID, lengths.sum()), lengths


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode packed or unpacked token IDs, returning the `keep` columns and `decoded` bytes.

    A null or empty list decodes to empty bytes. An out-of-vocabulary ID raises an error.
    """
    passthrough_names, schema = _resolve_output_schema(df, keep, "decoded binary")

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            ids, lengths = _flatten_token_ids(batch["ids"])
            offsets = lengths_to_offsets(lengths)
            for chunk in slices_by_weight(lengths, _ITEMS_PER_BATCH):
                chunk_ids = ids[offsets[chunk.start] : offsets[chunk.stop]]
                decoded = _to_binary_array(
                    *vocabulary.decode(chunk_ids, lengths[chunk])
                )
                yield pa.record_batch(
                    [*batch[chunk].columns[1:], decoded], schema.names
                )

    passthrough_columns = (
        col(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    )
    return map_batches(
        df.select(col(ids_column).alias("ids"), *passthrough_columns), decode, schema
    )
