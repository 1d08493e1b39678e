"""Build a segment of an impact-ordered inverted index and run top-k queries against it.

A term's posting list holds the documents that contain it, sorted by descending *impact*. Queries
use the no-random-access (NRA) algorithm of Fagin, Lotem and Naor, "Optimal aggregation algorithms
for middleware", 2003. It scans each list sequentially and tracks two bounds per document. The lower
bound is its score so far; the upper bound adds the next posting of each list in which the document
has not yet been seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiretrace.llm.arrays import (
    TERM_SEPARATORS,
    list_column,
    lengths_to_offsets,
    ranges,
    run_bounds,
    run_sums,
    iter_word_chunks,
)

# Segment-local document indices fit in 16 bits, and impacts are below 2**20.
DOCUMENT_BITS, IMPACT_BITS = 16, 20
SEGMENT_DOCUMENTS = 2**DOCUMENT_BITS

PORTION_BYTES = 2**22

# Postings read from each list in the first round, and the growth factor for each later round.
FIRST_DEPTH, GROWTH = 32, 4

# The posting lists of all ``terms`` are concatenated: ``holders`` stores 16-bit document indices
# and ``repeats`` stores 32-bit term frequencies. ``lengths`` holds the length of each list.
SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, norms array<bigint>,"
    " terms array<binary>, lengths array<int>, holders binary, repeats binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalization.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent from 0 to 100"
            )

    def norm(self, length: int, documents: int, total_length: int) -> int:
        """Return the length norm: 1000 times the term frequency giving half the maximum impact."""
        scaled_length = self.b_percent * length * documents // max(total_length, 1)
        return self.k1_tenths * (100 - self.b_percent + scaled_length)


class TopKResult(NamedTuple):
    """Indices and scores of a segment's top-k documents, and the number of postings read."""

    documents: np.ndarray
    scores: np.ndarray
    entries_read: int


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the number of terms in each text, including duplicates."""
    chunks = iter_word_chunks(texts, PORTION_BYTES, TERM_SEPARATORS)
    return sum(
        (np.diff(offsets) for _, offsets in chunks), np.zeros(len(texts), np.int64)
    )


def build_segment(
    docs: pa.RecordBatch, ranking: Bm25, documents: int, total_length: int
) -> pa.RecordBatch:
    """Index up to :data:`SEGMENT_DOCUMENTS` documents into one row of :data:`SEGMENT_SCHEMA`."""
    # Score ties are broken by the lower document index, so indices must follow doc_id order.
    docs = docs.sort_by("doc_id")
    terms, term_idx, doc_idx, term_freqs = _count_terms(docs["text"])
    doc_lengths = np.bincount(doc_idx, term_freqs, len(docs)).astype(np.int64).tolist()
    norms = np.array(
        [ranking.norm(length, documents, total_length) for length in doc_lengths]
    )
    sort_key = (term_idx << IMPACT_BITS) - _compute_impacts(term_freqs, norms[doc_idx])
    order = np.argsort(sort_key << DOCUMENT_BITS | doc_idx)
    arrays = {
        "doc_ids": docs["doc_id"],
        "norms": pa.array(norms),
        "terms": terms.cast(pa.binary()),
        "lengths": pa.array(np.bincount(term_idx), pa.int32()),
    }
    return pa.record_batch(
        {name: list_column([0, len(values)], values) for name, values in arrays.items()}
        | {"holders": [doc_idx[order].astype("<u2").tobytes()]}
        | {"repeats": [term_freqs[order].astype("<u4").tobytes()]}
    )


class ImpactLists:
    """The impact-ordered posting lists of a stored segment."""

    def __init__(self, segment: pa.StructScalar):
        self.doc_ids = segment["doc_ids"].values
        self._terms = segment["terms"].values
        self._norms = segment["norms"].values.to_numpy()
        # Append an empty posting list as a sentinel for terms missing from the segment.
        self._bounds = lengths_to_offsets(np.append(segment["lengths"].values, 0))
        self._holders = np.frombuffer(segment["holders"].as_buffer(), "<u2")
        self._repeats = np.frombuffer(segment["repeats"].as_buffer(), "<u4")

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each term's posting list."""
        return pc.index_in(terms, self._terms).fill_null(len(self._terms)).to_numpy()

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, count: int, floor: int = 1
    ) -> TopKResult:
        """Return the top ``count`` documents by weighted impact sum, scoring at least ``floor``.

        A candidate is pruned once its upper bound is below the lower bounds of ``count`` others;
        one that can still tie is kept. The scan stops when the bounds converge for all candidates.
        """
        cursors = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        lower = np.zeros(len(self.doc_ids), np.int64)
        is_candidate = np.ones(len(self.doc_ids), bool)
        seen_docs = seen_lists = np.empty(0, np.int64)
        depth = FIRST_DEPTH
        postings_read = 0
        active_lists = np.flatnonzero(cursors < ends)
        while len(active_lists):
            steps = np.minimum(ends[active_lists] - cursors[active_lists], depth)
            postings = ranges(cursors[active_lists], steps)
            list_idx = np.repeat(active_lists, steps)
            cursors[active_lists] += steps
            depth = depth * GROWTH
            postings_read = postings_read + len(postings)

            keep_idx = np.flatnonzero(is_candidate[self._holders[postings]])
            postings = postings[keep_idx]
            list_idx = list_idx[keep_idx]
            doc_idx = self._holders[postings].astype(np.int64)
            np.add.at(lower, doc_idx, weights[list_idx] * self._impacts_at(postings))
            seen_docs = np.append(seen_docs, doc_idx)
            seen_lists = np.append(seen_lists, list_idx)

            next_scores = np.zeros(len(list_ids), np.int64)
            unfinished = np.flatnonzero(cursors < ends)
            next_scores[unfinished] = weights[unfinished] * self._impacts_at(
                cursors[unfinished]
            )
            upper = lower + next_scores.sum()
            np.subtract.at(upper, seen_docs, next_scores[seen_lists])
            if len(top_scores := lower[lower > floor]) >= count:
                floor = np.partition(top_scores, -count)[-count]
            is_candidate &= upper >= floor

            # Stop scanning a list once every remaining candidate has been seen in it.
            keep_idx = np.flatnonzero(is_candidate[seen_docs])
            seen_docs = seen_docs[keep_idx]
            seen_lists = seen_lists[keep_idx]
            num_seen = np.bincount(seen_lists, minlength=len(list_ids))
            active_lists = np.flatnonzero(
                (next_scores > 0) & (num_seen < np.count_nonzero(is_candidate))
            )

        candidates = np.flatnonzero(is_candidate & (lower >= floor))
        top_docs = candidates[np.argsort(-lower[candidates], kind="stable")[:count]]
        return TopKResult(top_docs, lower[top_docs], postings_read)

    def _impacts_at(self, entries: np.ndarray) -> np.ndarray:
        term_freqs = self._repeats[entries].astype(np.int64)
        return _compute_impacts(term_freqs, self._norms[self._holders[entries]])


def _compute_impacts(repeats: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the saturated term frequency, in millionths."""
    return 10**9 * repeats // (1000 * repeats + norms)


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and each posting's term index, document index and term frequency."""
    vocabularies = [pa.array([], pa.large_binary())]
    pairs = [np.empty(0, np.int64)]
    term_freqs = [np.empty(0, np.int64)]
    for words, offsets in iter_word_chunks(texts, PORTION_BYTES, TERM_SEPARATORS):
        encoded = words.dictionary_encode()
        doc_idx = np.repeat(range(len(texts)), np.diff(offsets))
        term_idx = encoded.indices.to_numpy().astype(np.int64) + sum(
            map(len, vocabularies)
        )
        unique_pairs, counts = np.unique(
            term_idx << DOCUMENT_BITS | doc_idx, return_counts=True
        )
        vocabularies.append(encoded.dictionary)
        pairs.append(unique_pairs)
        term_freqs.append(counts)

    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_idx, doc_idx = np.divmod(np.concatenate(pairs), SEGMENT_DOCUMENTS)
    pairs = (
        merged.indices.to_numpy().astype(np.int64)[term_idx] << DOCUMENT_BITS | doc_idx
    )
    order = np.argsort(pairs)
    bounds = run_bounds(pairs[order])
    term_idx, doc_idx = np.divmod(pairs[order[bounds[:-1]]], SEGMENT_DOCUMENTS)
    return (
        merged.dictionary,
        term_idx,
        doc_idx,
        run_sums(np.concatenate(term_freqs)[order], bounds),
    )
