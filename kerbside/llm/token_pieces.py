"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import arrays
from kerbside.llm.corpus import WHITE_SPACE, make_batch_udf

_BATCH_BYTES, _BYTES_PER_CALL = 16 << 20, 4 << 10
_REMEMBERED_WORDS = 750_000
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_length``.

    The output has exactly these columns: ``doc_id``, the zero-based chunk index ``piece``, the
    chunk's ``start`` and ``length`` in tokens, and its ``ids`` as little-endian 32-bit integers.
    Null or empty text yields only ``eos_id``. Each input row is a separate document, regardless of
    its id. ``tokenizer_file`` is a local file in ``tokenizers`` format; executors do not need it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each Python worker keeps its own copy of a broadcast value across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(words=[], ids=[])
    )

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _ignores_white_space(tokenizer):
            encoded = _tokenize_by_word(tokenizer, batches, word_cache.value)
        else:
            encoded = _tokenize_by_text(tokenizer, batches)
        return (_chunk_token_ids(ids, max_length, eos_id) for ids in encoded)

    chunks = make_batch_udf(tokenize_batches, "array<binary>")(
        F.make_valid_utf8("text")
    )
    return docs.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {_TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, so a word's ids are independent of context."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    expected_ids = encode("New") + encode("words.")
    return all(
        encode(f"{sep}New{sep}words.{sep}") == expected_ids for sep in WHITE_SPACE
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in arrays.iter_text_slices(batches):
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        yield pa.array(ids, pa.list_(pa.int32()))


def _tokenize_by_word(
    tokenizer: Tokenizer, batches: Iterator[pa.Array], cache: SimpleNamespace
) -> Iterator[pa.Array]:
    """Yield the same ids as ``_tokenize_by_text``, encoding each word at most once per batch.

    ``cache`` holds the first ``words`` seen, which include the frequent ones, and their ``ids``.
    """

    def encode_words(words: pa.Array) -> pa.Array:
        encoding = tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_starts = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return arrays.to_list_array(np.array(encoding.ids, np.int32), offsets)

    def encode_batch(batch: pa.Array) -> Iterator[pa.Array]:
        words, offsets = zip(
            *map(arrays.split_words, arrays.iter_text_slices([batch])), strict=True
        )
        cached_words = pa.array(cache.words, words[0].type)
        unique_words, (_, *words) = arrays.dictionary_encode([cached_words, *words])
        new_ids = map(
            encode_words,
            arrays.iter_text_slices(
                [unique_words[len(cached_words) :]], _BYTES_PER_CALL
            ),
        )
        ids = pa.concat_arrays([pa.array(cache.ids, pa.list_(pa.int32())), *new_ids])
        cache.words, cache.ids = (
            unique_words[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        for word_indices, text_offsets in zip(words, offsets, strict=True):
            yield arrays.gather_and_concat_lists(ids, word_indices, text_offsets)

    for batch in arrays.iter_text_slices(batches, _BATCH_BYTES):
        yield from encode_batch(batch)


def _chunk_token_ids(id_lists: pa.Array, max_length: int, eos_id: int) -> pa.Array:
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id).astype(
        _TOKEN_ID_DTYPE
    )
    offsets = offsets + np.arange(len(offsets))
    chunk_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // max_length))
    starts = (
        offsets[arrays.row_indices(chunk_offsets)]
        + arrays.positions_in_row(chunk_offsets) * max_length
    )
    packed = arrays.to_binary_array(
        ids, np.append(starts, len(ids)) * _TOKEN_ID_DTYPE.itemsize
    )
    return arrays.to_list_array(packed, chunk_offsets)
