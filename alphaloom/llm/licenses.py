"""Detect short license notices with fuzzy matching that tolerates typos, OCR errors and spelling variants.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and fuzzy matching runs only on the few words around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from alphaloom.llm.batches import slice_batches
from alphaloom.llm.documents import text_or_empty

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text": pa.string(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license (lowercase, single-spaced words) and its maximum edit distance.

    Every match must contain the ``intact`` substring exactly, which keeps short phrases from matching ordinary prose.
    A match nested inside a longer notice's match is dropped, unless it is exact and the notice is ``firm``.
    """

    label: str
    phrase: str
    max_edits: int = 0
    intact: str = ""
    firm: bool = False

    def __post_init__(self) -> None:
        if self.phrase.encode() != b" ".join(
            self.phrase.encode().translate(_NORMALIZATION_TABLE).split()
        ):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} cannot be split into {self.max_edits + 1} seeds"
            )


# License terms that may follow "Creative Commons Attribution", mapped to their abbreviations.
_CREATIVE_COMMONS_TERMS = {
    "noncommercial": "nc",
    "noncommercial noderivatives": "nc-nd",
    "noncommercial noderivs": "nc-nd",
    "noncommercial sharealike": "nc-sa",
    "noderivatives": "nd",
    "noderivs": "nd",
    "sharealike": "sa",
}
# SPDX identifier prefixes of common license families.
_SPDX_FAMILIES = (
    "agpl",
    "apache",
    "bsd",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# Names and opening words of common licenses. Names within a letter or two of another require an exact match.
NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 2, intact="ap", firm=True),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by 3 0"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("gpl", "general public license", 3, firm=True),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1, intact="mit ", firm=True),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "all rights reserved", 2, intact=" ri"),
    LicenseNotice("public-domain", "cc0 1 0"),
    LicenseNotice("public-domain", "released into the public domain", 2),
    *(
        LicenseNotice(f"cc-by-{abbrev}", f"creative commons attribution {terms}", 3)
        for terms, abbrev in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(
        LicenseNotice(f"cc-by-{abbrev}", f"cc by {abbrev.replace('-', ' ')}")
        for abbrev in sorted(set(_CREATIVE_COMMONS_TERMS.values()))
    ),
    *(
        LicenseNotice(family, f"spdx license identifier {family}")
        for family in _SPDX_FAMILIES
    ),
)


class NoticeScanner:
    """Scans individual texts for a set of license notices."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seed_index = defaultdict(list)
        self._patterns = {}
        for notice in notices:
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[notice.phrase[start:end]].append((notice, end))
            escaped = regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f"(?:{escaped}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the text's word count and its matches, sorted by start offset."""
        translated = text.encode().translate(_NORMALIZATION_TABLE)
        words = translated.split()
        normalized = b" ".join([b"", *words, b""]).decode()
        spans = list(_drop_nested_matches(self._best_spans(normalized)))
        if not spans:
            return len(words), []

        # Non-space character i of ``normalized`` is at source_offsets[i - space_counts[i]] in the original text.
        source_offsets = np.flatnonzero(
            _to_code_points(translated.decode()) != ord(" ")
        )
        space_counts = np.cumsum(_to_code_points(normalized) == ord(" "))
        matches = []
        for notice, edits, first, last in spans:
            start = source_offsets[first - space_counts[first]]
            end = source_offsets[last - space_counts[last]] + 1
            span = {
                "word": space_counts[first] - 1,
                "start": start,
                "end": end,
                "text": text[start:end],
            }
            matches.append(
                {"label": notice.label, "phrase": notice.phrase, "edits": edits} | span
            )
        return len(words), sorted(
            matches, key=lambda match: (match["start"], match["phrase"], match["label"])
        )

    def _best_spans(
        self, normalized: str
    ) -> Iterator[tuple[LicenseNotice, int, int, int]]:
        """Yield (notice, edits, first index, last index) for exact matches and the best non-overlapping fuzzy ones."""
        for notice, spans in self._candidates(normalized).items():
            patterns = self._patterns[notice]
            verified = sorted(
                (
                    next(
                        k
                        for k, pattern in enumerate(patterns)
                        if pattern.fullmatch(normalized[start:end])
                    ),
                    start,
                    end,
                )
                for start, end in spans
                if notice.intact in normalized[start:end]
                and patterns[-1].fullmatch(normalized[start:end])
            )
            covered = set()
            for edits, start, end in verified:
                if edits == 0 or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield notice, edits, start, end - 1

    def _candidates(self, normalized: str) -> dict[LicenseNotice, set[tuple[int, int]]]:
        """Return word-aligned spans around each seed hit whose bounds are within ``max_edits`` of the expected ones."""
        spans = defaultdict(set)
        for hit_last, entries in self._seeds.iter(normalized):
            for notice, seed_end in entries:
                phrase_start = hit_last + 1 - seed_end
                phrase_end = phrase_start + len(notice.phrase)
                for start in range(
                    max(phrase_start - notice.max_edits, 1),
                    min(phrase_start + notice.max_edits + 1, len(normalized)),
                ):
                    if normalized[start - 1] == " ":
                        edits_left = notice.max_edits - abs(start - phrase_start)
                        ends = range(
                            max(phrase_end - edits_left, start + 1),
                            min(phrase_end + edits_left + 1, len(normalized)),
                        )
                        spans[notice].update(
                            (start, end) for end in ends if normalized[end] == " "
                        )
        return spans


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each row, in a single scan.

    Matching is on whole words and ignores case, punctuation and line breaks between words. Each match has its
    ``label``, ``phrase``, edit distance (``edits``), first ``word`` index, and the ``start``, ``end`` and ``text`` of
    its span in the original text. All positions are zero-based. Overlapping matches of the same phrase are resolved
    by fewest edits, then earliest start; exact ones are all kept. A NULL or empty text has no words and no matches.
    Duplicate rows and rows without an id are scanned too. Long texts are not truncated, and other columns are ignored.
    """
    if not notices:
        raise ValueError("no notices to look for")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in slice_batches(batches, "text"):
            n_words, matches = zip(*map(scanner.scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], n_words, matches], schema=_SCAN_SCHEMA
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def _drop_nested_matches(
    spans: Iterator[tuple[LicenseNotice, int, int, int]],
) -> Iterator[tuple[LicenseNotice, int, int, int]]:
    """Drop matches nested inside a longer match, except exact matches of ``firm`` notices."""
    outer_span = (-1, -1)
    for notice, edits, first, last in sorted(
        spans, key=lambda span: (span[2], -span[3])
    ):
        if last > outer_span[1]:
            outer_span = (first, last)
        if (first, last) == outer_span or (notice.firm and edits == 0):
            yield notice, edits, first, last


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
