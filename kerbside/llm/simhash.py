"""Near-duplicate grouping based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import arrays
from kerbside.llm.corpus import (
    DOC_KEY,
    wrap_with_doc_key,
    make_text_udf,
    unwrap_rows,
    workspace,
)
from kerbside.llm.gray_index import link_similar_fingerprints
from kerbside.operators.graph import connected_components
from kerbside.sources.storage import materialize
from kerbside.sources.tables import union_by_name

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in over half of its shingle hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64. Shorter texts form a single shingle. Returns 0 if the text is null or has no words.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return only the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Null and empty texts are grouped like any other.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the first document, per group in ``near_duplicate_groups``.

    Rows are filtered by key. Only retained documents with duplicate rows need to be aggregated.
    """
    is_canonical = F.expr("doc = first.doc AND variant = first.variant AS leads")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, is_canonical)
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"), "simhash")
    canonical_keys = materialize(duplicate_keys.filter("leads"), "simhash")
    rows = wrap_with_doc_key(docs)
    # Grouping directly by the join keys would prevent AQE from splitting skewed partitions.
    deduped = (
        rows.join(canonical_keys, DOC_KEY, "semi")
        .groupBy(F.struct(*DOC_KEY))
        .agg(F.first("row").alias("row"))
    )
    return unwrap_rows(
        union_by_name(
            [rows.join(duplicate_keys, DOC_KEY, "anti"), deduped.select("row")]
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its group's canonical document as ``first``.

    Fingerprints are deduplicated before the similarity search, so exact duplicates do not slow it.
    """
    with workspace(docs.sparkSession, "simhash") as scratch:
        fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
        rows = scratch.materialize(
            wrap_with_doc_key(docs).select(*DOC_KEY, "row.doc_id", fingerprint)
        )
        first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        distinct = scratch.materialize(rows.groupBy("fingerprint").agg(first_doc))

        edges = link_similar_fingerprints(distinct, max_distance, scratch)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        min_doc = F.min("first").alias("lowest")
        canonical_docs = (
            components.join(distinct, "fingerprint").groupBy("component").agg(min_doc)
        )
        members = components.join(scratch.materialize(canonical_docs), "component")
        canonical_lookup = distinct.join(members, "fingerprint", "left").select(
            "fingerprint", F.coalesce("lowest", "first").alias("first")
        )
        return materialize(
            rows.join(scratch.materialize(canonical_lookup), "fingerprint"), "simhash"
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    data, starts = arrays.to_ragged_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word = arrays.concat_ranges(word_offsets[:-1], shingle_counts)
    stops = starts[first_word + np.repeat(widths, shingle_counts)] - 1

    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    byte_ranges = zip(starts[first_word].tolist(), stops.tolist(), strict=True)
    hashes = np.array(
        [digest(buffer[start:stop], _SEED) for start, stop in byte_ranges], "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
