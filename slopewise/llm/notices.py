"""Detect the licences declared in a text, using cosine similarity of sparse TF-IDF vectors against templates.

Candidate passages are lines, sentences, paragraphs, and consecutive runs of them that use the templates' vocabulary.
Similarity alone cannot distinguish version 2 from version 3, so a passage must also contain its template's required
terms (`_marks`).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from slopewise.llm.license_texts import (
    QUALIFIERS,
    RIGHTS_RESERVED,
    SPELLING_VARIANTS,
    TITLES,
)

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.65

# A template of at most this many words is a citation of a licence. A longer one is licence text (`is_wording`).
_CITATION_WORDS = 20
# The title of a licence file begins within this many characters.
_HEADER_LENGTH = 300

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SPELLING_REPLACEMENTS = [
    (re.compile(variant), canonical)
    for canonical, variant in [
        *SPELLING_VARIANTS.items(),
        ("", r"\.0(?<=\d\.0)(?!\.?\d)"),
    ]
]
_OPTIONAL_WORDS = frozenset({"international", "v", "version"})

_PARAGRAPH_END_PATTERN = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_END_PATTERN = re.compile(rf"[.;!?]\s(?!\d)|{_PARAGRAPH_END_PATTERN.pattern}")
_FRAGMENT_END_PATTERN = re.compile(r"[.;!?]\s(?!\d)|\n")

_SPDX_TAG_PATTERN = re.compile(
    r"spdx-license-identifier:[ \t]*([\w.+() \t-]*[\w+)])", re.IGNORECASE
)
_SPDX_TERM_PATTERN = re.compile(
    r"(?P<operator>\b(?:and|or|with\s+[\w.-]+)\b)|[\w.+-]+", re.IGNORECASE
)
_SPDX_RANGE_PATTERN = re.compile(r"(-only|-or-later|\+)$")

# Generic phrases that declare a licence, regardless of which one.
_DECLARATION_PATTERN = re.compile(
    r"\blicense\s+under\b|\b(?:available|distributed|provided|published|released)\s+under\b[^.]{0,80}\blicense"
    r"|^\W{0,9}license[ \t]*:",
    re.MULTILINE,
)


class LicenseMatch(NamedTuple):
    license: str
    similarity: float
    is_wording: bool = False
    is_title: bool = False


class TemplateIndex:
    """An inverted index of the templates' L2-normalized TF-IDF vectors, over unigrams and bigrams.

    Terms used by fewer licences get higher weights, so phrases common to all notices have little effect.

    The `signal_words` prefilter is also derived from the templates. Without these words, each template either lacks a
    required term or has a vector norm below `min_similarity`, which bounds its cosine similarity (Bayardo, Ma and
    Srikant, 2007). A passage with no signal words therefore cannot match and is safe to skip.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_similarity: float = MIN_SIMILARITY,
    ) -> None:
        self._licenses = [key for key, _ in templates]
        self._min_similarity = min_similarity
        term_counts = [_terms(_normalize_text(text)) for _, text in templates]
        licenses_by_term = defaultdict(set)
        for key, terms in zip(self._licenses, term_counts):
            for term in terms:
                licenses_by_term[term].add(key)
        self._unseen_rarity = math.log(len(set(self._licenses)) + 1)
        self._rarity = {
            term: self._unseen_rarity - math.log(len(keys))
            for term, keys in licenses_by_term.items()
        }
        self._is_wording = [
            terms.total() > 2 * _CITATION_WORDS for terms in term_counts
        ]
        self._is_title = [tuple(template) in TITLES for template in templates]
        self._marks = list(map(self._marks_of, term_counts, self._is_wording))
        self.signal_words = set()
        postings = defaultdict(list)
        for template_id, vector in enumerate(map(self._unit_vector, term_counts)):
            self._add_signal_words(vector, self._marks[template_id])
            for term, weight in vector.items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def vector(self, text: str) -> dict[str, float]:
        """Return the text's unit TF-IDF vector. Unknown words count towards the norm; unknown bigrams are ignored."""
        return self._unit_vector(_terms(_normalize_text(text)))

    def nearest(self, passage: str) -> LicenseMatch | None:
        """Return the most similar template that meets the similarity threshold and whose required terms match.

        Ties go to the first template. A passage that resembles a licence text but differs in its required terms is
        treated as a variant and matches as `UNRECOGNISED`.
        """
        return self._nearest(_terms(_normalize_text(passage)))

    def recognise(
        self, text: str, is_license_file: bool = False
    ) -> tuple[str, float | None] | None:
        """Return the licences declared in a text, joined by `AND`, and the highest similarity.

        A licence grant takes precedence over a rights-reserved notice, and a licence title in the header takes
        precedence over other licences mentioned. With `is_license_file`, a text without such a title matches only if
        its header names a licence or matching passages cover at least half of it.
        """
        detected = (
            [self._read_tag(tag) for tag in _SPDX_TAG_PATTERN.findall(text)]
            if "spdx" in text.lower()
            else []
        )
        text = _normalize_text(_SPDX_TAG_PATTERN.sub("", text) if detected else text)
        matches = self._matches(text, is_license_file) if self._has_signal(text) else {}
        if titles := {
            span: match
            for span, match in matches.items()
            if match.is_title and span[0] < _HEADER_LENGTH
        }:
            matches = titles
        elif is_license_file:
            if 2 * len({offset for span in matches for offset in range(*span)}) < len(
                text.strip()
            ):
                matches = {
                    span: match
                    for span, match in matches.items()
                    if span[0] < _HEADER_LENGTH and not match.is_wording
                }
                matches = {
                    span: match
                    for span, match in matches.items()
                    if match.license != RIGHTS_RESERVED
                }
        elif "license" in text:
            end_offsets = (
                declaration.end() for declaration in _DECLARATION_PATTERN.finditer(text)
            )
            grant_spans = [
                span
                for span, match in matches.items()
                if match.license != RIGHTS_RESERVED
            ]
            if not detected and not all(
                any(start < end <= stop for start, stop in grant_spans)
                for end in end_offsets
            ):
                detected.append(LicenseMatch(UNRECOGNISED, 0.0))
        detected += matches.values()
        grants = [
            match for match in detected if match.license != RIGHTS_RESERVED
        ] or detected
        if not grants:
            return None
        names = sorted({match.license for match in grants})
        expression = " AND ".join(
            f"({name})" if " OR " in name and len(names) > 1 else name for name in names
        )
        return expression, max(match.similarity for match in grants) or None

    def _unit_vector(self, terms: Counter) -> dict[str, float]:
        counts = (
            (term, count)
            for term, count in terms.items()
            if term in self._rarity or " " not in term
        )
        weights = {
            term: (1 + math.log(count)) * self._rarity.get(term, self._unseen_rarity)
            for term, count in counts
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def _marks_of(self, terms: Counter, is_wording: bool) -> set[str]:
        """Return the terms that a passage must contain to match a template.

        A licence text requires its qualifiers and version. A citation requires its qualifiers and distinctive words,
        plus `license` if it contains that word and has no number.
        """
        if is_wording:
            return (terms.keys() & QUALIFIERS) | {
                term for term in terms if re.fullmatch(r"(v|version) [\d.]+", term)
            }
        required = {
            term
            for term in terms
            if " " not in term and self._rarity[term] > math.log(2)
        } - _OPTIONAL_WORDS
        required |= terms.keys() & QUALIFIERS
        return (
            required
            if any(word[0].isdigit() for word in required)
            else required | (terms.keys() & {"license"})
        )

    def _add_signal_words(self, vector: dict[str, float], required: set[str]) -> None:
        """Ensure a required word is a signal word or, with none, add words until the residual norm is too low to match.

        Longer words are preferred because they are rarer in prose.
        """
        if required and self.signal_words.isdisjoint(required):
            self.signal_words.add(
                max(
                    " ".join(required).split(),
                    key=lambda word: (word.isalpha(), len(word), word),
                )
            )
        while not required:
            residual = {
                term: weight
                for term, weight in vector.items()
                if self.signal_words.isdisjoint(term.split())
            }
            if not residual or math.hypot(*residual.values()) < self._min_similarity:
                return
            gains = Counter()
            for term, weight in residual.items():
                gains.update(
                    {word: weight**2 * len(word) ** 3 for word in term.split()}
                )
            self.signal_words.add(max(gains, key=gains.get))

    def _has_signal(self, text: str) -> bool:
        return not self.signal_words.isdisjoint(_WORD_PATTERN.findall(text))

    def _nearest(self, terms: Counter) -> LicenseMatch | None:
        query_vector = {
            term: weight
            for term, weight in self._unit_vector(terms).items()
            if term in self._postings
        }
        if math.hypot(*query_vector.values()) < self._min_similarity:
            return None
        similarities = np.zeros(len(self._licenses))
        for term, weight in query_vector.items():
            template_ids, weights = self._postings[term]
            similarities[template_ids] += weight * weights
        candidates = sorted(
            np.flatnonzero(similarities >= self._min_similarity),
            key=lambda i: -similarities[i],
        )
        for i in candidates:
            if terms.keys() & QUALIFIERS <= self._marks[i] <= terms.keys():
                similarity = min(float(similarities[i]), 1.0)
                return LicenseMatch(
                    self._licenses[i],
                    similarity,
                    self._is_wording[i],
                    self._is_title[i],
                )
        return (
            LicenseMatch(UNRECOGNISED, 0.0, True)
            if candidates and self._is_wording[candidates[0]]
            else None
        )

    def _matches(
        self, text: str, is_license_file: bool
    ) -> dict[tuple[int, int], LicenseMatch]:
        """Return the matches keyed by span.

        Of overlapping licence text matches only the longest is kept, as an excerpt may resemble a shorter licence.
        """
        matches = {}
        passages = {*self._passages(text), *[(0, len(text))] * is_license_file}
        for start, stop in sorted(passages, key=lambda span: (span[0] - span[1], span)):
            match = (
                self._nearest(_terms(text[start:stop]))
                if self._has_signal(text[start:stop])
                else None
            )
            license_spans = (
                span for span, existing in matches.items() if existing.is_wording
            )
            if match and not (
                match.is_wording
                and any(start < end and begin < stop for begin, end in license_spans)
            ):
                matches[start, stop] = match
        return matches

    def _passages(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate spans: fragments, sentences, paragraphs and runs of in-vocabulary fragments.

        A fragment ends at a line or sentence boundary. It is in-vocabulary if at least half of its words appear in the
        templates, or if it has no words.
        """
        fragments = _split(text, _FRAGMENT_END_PATTERN)
        vocab_masks = (
            [word in self._rarity for word in _WORD_PATTERN.findall(text, *span)]
            for span in fragments
        )
        in_vocab = [2 * sum(mask) >= len(mask) for mask in vocab_masks]
        yield from fragments
        for segments in (
            _split(text, _SENTENCE_END_PATTERN),
            _split(text, _PARAGRAPH_END_PATTERN),
            [],
        ):
            yield from segments
            segment_ids = np.searchsorted(
                [start for start, _ in segments],
                [start for start, _ in fragments],
                "right",
            )
            for (is_in_vocab, _), run in groupby(
                zip(in_vocab, segment_ids.tolist(), fragments), lambda item: item[:2]
            ):
                if is_in_vocab:
                    spans = [span for _, _, span in run]
                    yield spans[0][0], spans[-1][1]

    def _read_tag(self, expression: str) -> LicenseMatch:
        """Parse an SPDX expression, replacing each identifier that has no template with `UNRECOGNISED`."""
        canonical_ids = {key.lower(): key for key in self._licenses}

        def resolve_term(term: re.Match) -> str:
            return term["operator"] or canonical_ids.get(
                _SPDX_RANGE_PATTERN.sub("", term[0].lower()), UNRECOGNISED
            )

        resolved = _SPDX_TERM_PATTERN.sub(resolve_term, expression)
        return LicenseMatch(resolved, float(resolved != UNRECOGNISED))


def _normalize_text(text: str) -> str:
    """Lowercase the text, canonicalize spelling variants, and shorten versions such as `2.0` to `2`."""
    text = text.lower()
    for variant, canonical in _SPELLING_REPLACEMENTS:
        text = variant.sub(canonical, text)
    return text


def _terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(text)
    return Counter([*words, *map(" ".join, pairwise(words))])


def _split(text: str, delimiter: re.Pattern) -> list[tuple[int, int]]:
    return list(
        pairwise([0, *(match.end() for match in delimiter.finditer(text)), len(text)])
    )
