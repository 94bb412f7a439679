"""Scan documents for licenses in a single pass, without a shuffle.

All license templates are compiled into one word-level suffix automaton. Streaming a document through it
yields the longest match ending at each word. Long matches that appear in the same order in the document and
a template are then chained, so a notice is still detected when names are filled in or words are changed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from auditlens.llm.arrays import lengths_to_offsets, find_true_spans
from auditlens.llm.license_texts import NOTICES, PHRASES
from auditlens.llm.suffix_automaton import SuffixAutomaton
from auditlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    iter_text_batches,
    to_utf8_bytes,
)

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_NOTICE_FIELDS = {
    "label": pa.string(),
    **_SPAN_FIELDS,
    "coverage": pa.float64(),
    "covered": pa.list_(pa.struct(_SPAN_FIELDS)),
}
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct({"label": pa.string(), **_SPAN_FIELDS})),
        "notices": pa.list_(pa.struct(_NOTICE_FIELDS)),
    }
)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the `phrases` and `notices` in its `text`, with labels and spans.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. Spans are zero-based word offsets
    with an exclusive end. Every occurrence of a phrase is reported. A notice is a chain of matches, each at
    least `min_match` words long (or the whole template, if shorter) and at most `max_gap` words apart, that
    covers at least `min_coverage` of its template; `covered` holds the matched template spans. When notices
    overlap, only the best-scoring one is reported.

    Null text has zero words. Rows are scanned independently, regardless of `doc_id`. Other columns are ignored.
    """
    scanner = _LicenseScanner(phrases, notices, min_match, max_gap, min_coverage)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                findings
                for batch in iter_text_batches(texts)
                for findings in scanner.scan(batch)
            ],
            _FINDINGS_TYPE,
        )

    return docs.select("doc_id", scan(to_utf8_bytes()).alias("found")).select(
        "doc_id", "found.*"
    )


class _Match(NamedTuple):
    """A run of `length` matching words, ending at `end` in the document and at `template_end` in the template."""

    end: int
    template_end: int
    length: int


class _LicenseScanner:
    def __init__(
        self,
        phrases: Sequence,
        notices: Sequence,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._phrase_count = len(phrases)
        self._labels = [label for label, _ in (*phrases, *notices)]
        word_ids: dict[bytes, int] = {}
        self._templates = [
            [
                word_ids.setdefault(word, len(word_ids))
                for word in text.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
            ]
            for _, text in (*phrases, *notices)
        ]
        if not all(self._templates):
            raise ValueError("Every phrase and notice needs at least one word.")
        self._vocabulary, self._automaton = list(word_ids), SuffixAutomaton(
            self._templates
        )
        self._short_openers = [
            template[0] for template in self._templates if len(template) < min_match
        ]
        self._shortest = min([min_match, *map(len, self._templates)])

    def scan(self, texts: list[bytes]) -> Iterator[dict]:
        words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
        matches: list[dict[int, list[_Match]]] = [defaultdict(list) for _ in texts]
        for row, word_offset, tokens in self._stretches_to_stream(words):
            for template_id, match in self._maximal_matches(word_offset, tokens):
                matches[row][template_id].append(match)
        for n_words, doc_matches in zip(words.counts.tolist(), matches, strict=True):
            yield {
                "n_words": n_words,
                "phrases": self._phrases(doc_matches),
                "notices": self._notices(doc_matches),
            }

    def _stretches_to_stream(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) for each run of in-vocabulary words that is long enough to match.

        An out-of-vocabulary word resets the automaton, so a match can never span one.
        """
        tokens = np.insert(
            words.numbers_in(pa.array(self._vocabulary, pa.binary())),
            words.offsets[1:],
            -1,
        )
        text_starts = lengths_to_offsets(words.counts + 1)
        starts, stops = find_true_spans(tokens >= 0)
        is_candidate = stops - starts >= self._min_match
        is_candidate[
            np.searchsorted(
                starts, np.flatnonzero(np.isin(tokens, self._short_openers)), "right"
            )
            - 1
        ] = True
        is_candidate &= stops - starts >= self._shortest
        starts = starts[is_candidate]
        stops = stops[is_candidate]
        rows = np.searchsorted(text_starts, starts, "right") - 1
        for row, word_offset, start, stop in np.column_stack(
            [rows, starts - text_starts[rows], starts, stops]
        ).tolist():
            yield row, word_offset, tokens[start:stop].tolist()

    def _maximal_matches(
        self, word_offset: int, tokens: list[int]
    ) -> Iterator[tuple[int, _Match]]:
        for pos, (state, max_length) in enumerate(
            self._automaton.matching_statistics(tokens), 1
        ):
            if max_length < self._shortest:
                continue
            for (template_id, end), length in self._automaton.occurrences(
                state, max_length, self._shortest
            ).items():
                template = self._templates[template_id]
                can_extend = (
                    pos < len(tokens)
                    and end < len(template)
                    and tokens[pos] == template[end]
                )
                if not can_extend and length >= min(self._min_match, len(template)):
                    yield template_id, _Match(word_offset + pos, end, length)

    def _phrases(self, matches: dict[int, list[_Match]]) -> list[dict]:
        phrases = [
            {
                "label": self._labels[template_id],
                "start": match.end - match.length,
                "end": match.end,
            }
            for template_id, template_matches in matches.items()
            if template_id < self._phrase_count
            for match in template_matches
            if match.length == len(self._templates[template_id])
        ]
        return sorted(phrases, key=lambda phrase: phrase["start"])

    def _notices(self, matches: dict[int, list[_Match]]) -> list[dict]:
        chains = [
            (
                2 * n_covered - len(self._templates[template_id]),
                template_id,
                n_covered,
                chain,
            )
            for template_id, template_matches in sorted(matches.items())
            if template_id >= self._phrase_count
            for n_covered, chain in _chain_matches(template_matches, self._max_gap)
            if n_covered >= self._min_coverage * len(self._templates[template_id])
        ]
        # Greedily select non-overlapping chains by score: matched minus unmatched template words.
        notices, used_positions = [], set()
        for _, template_id, n_covered, chain in sorted(
            chains, key=lambda candidate: -candidate[0]
        ):
            span = range(chain[0].end - chain[0].length, chain[-1].end)
            if used_positions.isdisjoint(span):
                used_positions.update(span)
                template_spans = [
                    {
                        "start": match.template_end - match.length,
                        "end": match.template_end,
                    }
                    for match in chain
                ]
                labeled_span = {
                    "label": self._labels[template_id],
                    "start": span.start,
                    "end": span.stop,
                }
                notices.append(
                    labeled_span
                    | {
                        "coverage": n_covered / len(self._templates[template_id]),
                        "covered": template_spans,
                    }
                )
        return sorted(notices, key=lambda notice: notice["start"])


def _chain_matches(
    matches: list[_Match], max_gap: int
) -> list[tuple[int, tuple[_Match, ...]]]:
    """Return (covered word count, chain) for the highest-coverage chain ending at each match, in document order.

    A match that overlaps its predecessor is trimmed at the start.
    """
    best_chains: list[tuple[int, tuple[_Match, ...]]] = []
    for match in matches:
        candidates = [(match.length, (match,))]
        for n_covered, chain in reversed(best_chains):
            doc_distance = match.end - chain[-1].end
            template_distance = match.template_end - chain[-1].template_end
            if doc_distance - match.length > max_gap:
                break
            trimmed_length = min(match.length, doc_distance, template_distance)
            if trimmed_length > 0 and template_distance - match.length <= max_gap:
                candidates.append(
                    (
                        n_covered + trimmed_length,
                        (*chain, match._replace(length=trimmed_length)),
                    )
                )
        best_chains.append(max(candidates))
    return best_chains
