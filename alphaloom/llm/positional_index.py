"""A persistent positional inverted index for exact phrase and proximity search.

The index is a Parquet table split into segments, each covering a few megabytes of whole documents. A row holds one
term's postings within one segment, so building needs no shuffle and frequent terms are split as finely as the corpus.
A search routes each phrase only to the segments that contain its rarest term. There, the posting lists of its terms
are shifted by their offsets in the phrase and intersected, rarest first. The original text is never reread.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    slice_batches,
    limit_batch_bytes,
    to_binary,
)
from alphaloom.llm.documents import select_document_texts
from alphaloom.session import repartition_by_keys
from alphaloom.sources.storage import Location, materialize, read_table, write_table

# Phrases are broadcast up to this total size in bytes. Larger inputs use a salted shuffle join.
BROADCAST_BYTES = 16 << 20
# Approximate maximum bytes of phrases that one task matches against a segment's postings.
PART_BYTES = 8 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Maps each byte to its lowercase form, or to 0 if it is a separator.
_NORMALIZATION_TABLE = np.array(
    [
        bytes([byte]).lower()[0] * (byte > 127 or bytes([byte]).isalnum())
        for byte in range(256)
    ],
    "u1",
)

# A segment has one row per term, plus one row with a NULL term that lists its documents.
_SEGMENT_SCHEMA = "segment bigint, term string, n_postings bigint, gaps binary, doc_ids array<bigint>, doc_words array<bigint>"
_NUM_SALTS = 16
_CANDIDATES_AT_ONCE = 1 << 19


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms: lowercase A to Z and split on non-alphanumeric ASCII characters."""
    return F.array_remove(
        F.split(F.translate(text, _LETTERS.upper(), _LETTERS), _SEPARATOR_PATTERN), ""
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored in ``folder``. A partially written index cannot be read."""

    folder: Location

    @classmethod
    def build(
        cls, docs: DataFrame, folder: Location, segment_bytes: int = 8 << 20
    ) -> "PositionalIndex":
        """Index every word of ``docs``, overwriting any existing index in ``folder``.

        A NULL or empty text is indexed as a document with no words, and a text is never split across segments.
        Missing and duplicate ids are handled as in ``ensure_unique_ids``. Other columns are ignored.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_segment, slice_batches(batches, "text", segment_bytes))

        with limit_batch_bytes(docs.sparkSession, segment_bytes):
            write_table(
                select_document_texts(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA),
                folder,
            )
        return cls(folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` of every document."""
        doc_lists = read_table(self.folder).filter("doc_ids IS NOT NULL")
        return doc_lists.select(F.inline(F.arrays_zip("doc_ids", "doc_words"))).toDF(
            "doc_id", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``doc_id``, ``start`` and ``end`` (0-based word offsets, end exclusive) of every match.

        ``phrases`` has a ``phrase_id``, which need not be unique, and ``terms`` from ``extract_terms``. A match
        contains the terms in order, with at most ``slop`` intervening words in total, and ends as early as possible.
        Matches may overlap but never cross a document boundary. A phrase with no terms matches nothing, and
        duplicate rows count once.
        """
        return self._visit(phrases, slop, _Segment.occurrences)

    def coverage(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Aggregate the results of ``search`` into one row per matching ``doc_id``.

        ``phrase_ids`` are sorted, distinct and never NULL. ``spans`` holds the ``start`` and ``end`` of the matches,
        with overlapping or adjacent ones merged. Matches are pre-aggregated per segment, so a phrase that many ids
        share and that a document repeats often costs the sum of the two counts rather than their product.
        """
        summaries = self._visit(phrases, slop, _Segment.outline)
        start = F.col("start")
        doc_window = Window.partitionBy("doc_id").orderBy("start")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_span_starts = summaries.withColumn(
            "opens", F.when(prev_max_end.isNull() | (start > prev_max_end), start)
        )
        spans = with_span_starts.withColumn(
            "start", F.max("opens").over(doc_window)
        ).groupBy("doc_id", "start")
        spans = spans.agg(
            F.max("end").alias("end"), F.collect_set("phrase_id").alias("phrase_ids")
        )
        return spans.groupBy("doc_id").agg(
            F.sort_array(F.flatten(F.collect_list("phrase_ids"))).alias("phrase_ids"),
            F.sort_array(
                F.collect_list(F.when(start.isNotNull(), F.struct("start", "end")))
            ).alias("spans"),
        )

    def _visit(self, phrases: DataFrame, slop: int, segment_fn: Callable) -> DataFrame:
        """Group phrases and postings by segment, and return the rows that ``segment_fn`` yields for each group."""
        if slop < 0:
            raise ValueError("slop must not be negative")
        index_df = read_table(self.folder)
        phrases = materialize(
            phrases.select("phrase_id", "terms").filter("size(terms) > 0").distinct()
        )
        n_bytes = (
            phrases.selectExpr(
                "sum(octet_length(concat_ws(' ', terms)) + 16 * size(terms))"
            ).first()[0]
            or 1
        )
        n_parts = ceil(n_bytes / PART_BYTES)
        phrases = phrases.withColumn(
            "part", F.pmod(F.hash("phrase_id", "terms"), F.lit(n_parts))
        )

        def join_on_term(
            lookup_df: DataFrame, rows: DataFrame, salt_col: str = "segment"
        ) -> DataFrame:
            """Join ``lookup_df``, whose size is bounded by the phrases, to ``rows``, which may be skewed by term."""
            if n_bytes <= BROADCAST_BYTES:
                return rows.join(F.broadcast(lookup_df), "term")
            salted = rows.withColumn(
                "salt", F.pmod(F.hash(salt_col), F.lit(_NUM_SALTS))
            )
            replicated = lookup_df.withColumn(
                "salt", F.explode(F.lit(list(range(_NUM_SALTS))))
            )
            return salted.join(replicated, ["term", "salt"]).drop("salt")

        phrase_terms = phrases.withColumn("term", F.explode("terms"))
        segment_counts = materialize(
            join_on_term(
                phrase_terms.select("term").distinct(),
                index_df.select("segment", "term", "n_postings"),
            )
        )
        term_totals = segment_counts.groupBy("term").agg(
            F.sum("n_postings").alias("total")
        )
        with_rarest_term = materialize(
            _add_rarest_term(join_on_term(term_totals, phrase_terms, salt_col="terms"))
        )
        routed_phrases = join_on_term(with_rarest_term, segment_counts).select(
            "segment", "part", "phrase_id", "terms"
        )

        required_terms = with_rarest_term.select(
            "part", F.explode("terms").alias("term")
        ).distinct()
        postings = join_on_term(
            required_terms, index_df.select("segment", "term", "gaps")
        )
        doc_lists = index_df.filter("doc_ids IS NOT NULL").select(
            "segment", "doc_ids", "doc_words"
        )
        doc_lists = doc_lists.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
        )
        rows = routed_phrases.unionByName(
            postings, allowMissingColumns=True
        ).unionByName(doc_lists, allowMissingColumns=True)

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            combined = pa.concat_batches(list(batches))
            if combined["terms"].null_count < combined.num_rows:
                yield from segment_fn(_Segment.of(combined), slop)

        output_template = phrases.selectExpr(
            "phrase_id",
            *(f"bigint(NULL) AS {name}" for name in ("doc_id", "start", "end")),
        )
        return (
            repartition_by_keys(rows, ["segment", "part"])
            .groupBy("segment", "part")
            .applyInArrow(search_segment, output_template.schema)
        )


def _add_rarest_term(indexed_terms: DataFrame) -> DataFrame:
    """Return each phrase with its least frequent ``term`` in the corpus, dropping phrases with an unindexed term."""
    rarest = F.min(F.struct("total", "term")).alias("rarest")
    n_known = F.count("*").alias("n_known")
    phrase_stats = indexed_terms.groupBy("part", "phrase_id", "terms").agg(
        rarest, n_known
    )
    return phrase_stats.filter("n_known = size(terms)").select(
        "part", "phrase_id", "terms", "rarest.term"
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all ``texts`` as one flat array, along with each text's offsets into it."""
    data, text_bounds = from_binary(texts, np.uint8)
    normalized = _NORMALIZATION_TABLE[data]
    in_word = normalized > 0
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = text_bounds[text_bounds < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    term_bytes = normalized[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(term_bytes))
    return to_binary(term_bytes, offsets).view(pa.string()), np.flatnonzero(
        is_word_start
    ).searchsorted(text_bounds)


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index segment. Positions are relative to the segment and delta-encoded per term in ``gaps``."""
    words, doc_bounds = _split_terms(docs["text"])
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    n_terms = len(encoded.dictionary)
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype("<u4")
    term_bounds = lengths_to_offsets(np.bincount(codes, minlength=n_terms))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[term_bounds[:-1]] = positions[term_bounds[:-1]]

    term_columns = {
        "term": encoded.dictionary,
        "n_postings": np.diff(term_bounds),
        "gaps": to_binary(gaps, term_bounds),
    }
    doc_columns = {
        "doc_ids": [docs["doc_id"].to_numpy()],
        "doc_words": [np.diff(doc_bounds)],
    }
    rows = pa.concat_tables(
        [pa.table(term_columns), pa.table(doc_columns)], promote_options="default"
    )
    return (
        rows.add_column(0, "segment", pa.repeat(pc.min(docs["doc_id"]), len(rows)))
        .combine_chunks()
        .to_batches()[0]
    )


def _batch_indices_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of consecutive indices whose ``sizes`` sum to about ``_CANDIDATES_AT_ONCE``, to limit memory use."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // _CANDIDATES_AT_ONCE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sizes)]
    ):
        yield np.arange(start, end)


@dataclass(frozen=True)
class _Segment:
    """A segment's documents and the phrases routed to it, encoded as runs of ``codes`` that index into ``postings``."""

    doc_ids: pa.Array
    doc_bounds: np.ndarray
    postings: "_Postings"
    phrase_ids: pa.Array
    codes: np.ndarray
    phrase_bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Segment":
        phrases, postings, doc_list = (
            rows.filter(rows[name].is_valid()) for name in ("terms", "gaps", "doc_ids")
        )
        return cls(
            doc_list["doc_ids"].flatten(),
            lengths_to_offsets(doc_list["doc_words"].flatten().to_numpy()),
            _Postings.decode(postings["gaps"]),
            phrases["phrase_id"],
            pc.index_in(phrases["terms"].flatten(), postings["term"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64),
            lengths_to_offsets(phrases["terms"].value_lengths().to_numpy()),
        )

    def occurrences(self, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield one row per phrase match."""
        for phrase_indices, doc_indices, starts, ends in self._matches(
            np.arange(len(self.phrase_ids)), slop
        ):
            yield self._rows(
                doc_indices, self.phrase_ids.take(phrase_indices), (starts, ends)
            )

    def outline(self, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield each document's merged spans (with a NULL phrase id) and its matching phrase ids (with a NULL span).

        Phrases with identical terms are searched once. Matches are then deduplicated by document and phrase id set.
        """
        phrase_groups = (
            to_binary(self.codes, self.phrase_bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )
        encoded_ids = self.phrase_ids.dictionary_encode(null_encoding="encode")
        order = np.lexsort((encoded_ids.indices.to_numpy(), phrase_groups))
        group_bounds = lengths_to_offsets(np.bincount(phrase_groups))
        id_sets = to_binary(
            encoded_ids.indices.to_numpy()[order], group_bounds
        ).dictionary_encode()
        phrase_to_set = id_sets.indices.to_numpy()[phrase_groups]

        max_ends = np.zeros(self.doc_bounds[-1], np.int64)
        doc_set_keys = [np.empty(0, np.int64)]
        for phrase_indices, doc_indices, starts, ends in self._matches(
            order[group_bounds[:-1]], slop
        ):
            np.maximum.at(max_ends, starts, ends)
            doc_set_keys.append(
                np.unique(doc_indices << 32 | phrase_to_set[phrase_indices])
            )
        yield self._stretches(max_ends)

        set_members, set_bounds = from_binary(id_sets.dictionary, np.int32)
        doc_indices, set_indices = np.divmod(
            np.unique(np.concatenate(doc_set_keys)), 1 << 32
        )
        sizes = np.diff(set_bounds)[set_indices]
        for chunk in _batch_indices_by_size(sizes):
            matched_ids = encoded_ids.dictionary.take(
                set_members[concat_ranges(set_bounds[set_indices[chunk]], sizes[chunk])]
            )
            yield self._rows(np.repeat(doc_indices[chunk], sizes[chunk]), matched_ids)

    def _matches(
        self, phrase_indices: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index, document index, start and end of each match of the given phrases."""
        lengths = np.diff(self.phrase_bounds)[phrase_indices]
        for length in np.unique(lengths):
            group_indices = phrase_indices[lengths == length]
            term_codes = self.codes[
                self.phrase_bounds[group_indices, None] + np.arange(length)
            ]
            has_all_terms = (term_codes >= 0).all(axis=1)
            for matched_rows, starts, ends in self.postings.match(
                term_codes[has_all_terms], slop
            ):
                doc_indices = self.doc_bounds.searchsorted(starts, "right") - 1
                within_doc = ends <= self.doc_bounds[doc_indices + 1]
                yield group_indices[has_all_terms][
                    matched_rows[within_doc]
                ], doc_indices[within_doc], starts[within_doc], ends[within_doc]

    def _stretches(self, reach: np.ndarray) -> pa.RecordBatch:
        """Merge overlapping or adjacent matches per document. ``reach[i]`` is the maximum end of matches starting at i."""
        starts = np.flatnonzero(reach)
        doc_indices = self.doc_bounds.searchsorted(starts, "right") - 1
        ends = np.maximum.accumulate(reach[starts])
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            starts > np.roll(ends, 1)
        )
        null_ids = pa.nulls(is_span_start.sum(), self.phrase_ids.type)
        return self._rows(
            doc_indices[is_span_start],
            null_ids,
            (starts[is_span_start], ends[np.roll(is_span_start, -1)]),
        )

    def _rows(
        self,
        doc_indices: np.ndarray,
        phrase_ids: pa.Array,
        span: tuple[np.ndarray, ...] = (),
    ) -> pa.RecordBatch:
        positions = [bound - self.doc_bounds[doc_indices] for bound in span] or [
            pa.nulls(len(doc_indices), pa.int64())
        ] * 2
        return pa.record_batch(
            [phrase_ids, self.doc_ids.take(doc_indices), *positions],
            ["phrase_id", "doc_id", "start", "end"],
        )


@dataclass(frozen=True)
class _Postings:
    """Concatenated posting lists, stored as sorted ``keys`` of ``term_code << 32 | position`` plus a final sentinel."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def decode(cls, encoded: pa.Array) -> "_Postings":
        gaps, bounds = from_binary(encoded, "<u4")
        prefix_sums = lengths_to_offsets(gaps)
        bases = (np.arange(len(encoded)) << 32) - prefix_sums[bounds[:-1]]
        return cls(
            np.append(
                prefix_sums[1:] + np.repeat(bases, np.diff(bounds)),
                (len(encoded) + 1) << 32,
            ),
            bounds,
        )

    def next_place(self, term_codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value >= 2 ** 32 if there is none."""
        return self.keys[self.keys.searchsorted((term_codes << 32) + positions)] - (
            term_codes << 32
        )

    def match(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row index, start and end of each match of ``phrases``, a matrix with one row of term codes each."""
        sizes = np.diff(self.bounds)[phrases]
        rarity_order = np.argsort(sizes, axis=1)
        n_starts = sizes.min(axis=1)
        for chunk in _batch_indices_by_size(n_starts * (slop + 1)):
            positions = (
                self.keys[
                    concat_ranges(
                        self.bounds[phrases[chunk, rarity_order[chunk, 0]]],
                        n_starts[chunk],
                    )
                ]
                & 0xFFFFFFFF
            )
            rows = np.repeat(chunk, n_starts[chunk])
            starts = (positions - rarity_order[rows, 0])[:, None] - np.arange(slop + 1)
            candidates = (rows[:, None] << 32 | starts)[starts >= 0]
            rows, starts = np.divmod(
                np.unique(candidates) if slop else candidates, 1 << 32
            )
            for offsets in rarity_order.T[1:]:
                min_positions = starts + offsets[rows]
                within_slop = (
                    self.next_place(phrases[rows, offsets[rows]], min_positions)
                    <= min_positions + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            yield (
                self._in_order(phrases, rows, starts, slop)
                if slop
                else (rows, starts, starts + phrases.shape[1])
            )

    def _in_order(
        self, phrases: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates that start at the phrase's first term and have the remaining terms in order within ``slop``."""
        ends = starts
        for offset, term_codes in enumerate(phrases.T):
            positions = self.next_place(term_codes[rows], ends)
            within_slop = positions <= starts + (offset + slop if offset else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = positions[within_slop] + 1
        return rows, starts, ends
