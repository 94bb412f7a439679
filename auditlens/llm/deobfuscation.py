"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of candidate
characters, and Viterbi decoding finds the most likely path under a character language model combined
with the channel model. Costs are negative log probabilities (natural log).
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.arrays import concat_ranges, find_true_spans
from auditlens.llm.tables import stored
from auditlens.llm.words import iter_text_batches, to_utf8_bytes

# Maps each leetspeak character to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
_LEET_AS_LETTER_COST = 1.0
_LEET_AS_LITERAL_COST = 6.0
_SPACED_OUT_COST = 0.2
_JOINER_COST = 3.0
_ELONGATION_COST = 0.7
_DOUBLED_COST = 5.0
_UNUSUAL_DOUBLE_COST = 10.0

# Character 4-gram model. The vocabulary is a word boundary, a-z, and one symbol for all other letters.
_BOUNDARY = 0
_OTHER_LETTER = 27
_SYMBOLS = 28
_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_JOINERS, _PUNCTUATION = ".-_*", "!|+*"
_CHARACTERS = [chr(code) for code in range(0x3042)]
_CHAR_TO_SYMBOL = np.array(
    [
        ord(c) - 96 if "a" <= c <= "z" else _OTHER_LETTER * c.isalpha()
        for c in _CHARACTERS
    ],
    np.uint8,
)
_SIGN, _INNER_SIGN, _JOINER, _GAP = 1, 2, 4, 8
_CHAR_TO_ROLE = np.array(
    [
        (c in LEETSPEAK) * (_INNER_SIGN if c in _PUNCTUATION else _SIGN)
        | (c in _JOINERS) * _JOINER
        | (c in _JOINERS or c == " ") * _GAP
        for c in _CHARACTERS
    ],
    np.uint8,
)
_SPACED_OUT_PATTERN = re.compile(r"(?<![^ .\-_*].)[ .\-_*](?=.(?:[ .\-_*]|$))")
_PADDING = "\n" * _ORDER


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on `text`, excluding suspicious spans.

    Returns the cost of each symbol in each context as a fixed-size table of 28**4 entries, smoothed with
    Witten-Bell interpolation.
    """
    partial_counts = docs.select(to_utf8_bytes()).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = stored(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).repartition(1)
    ).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _NUM_CONTEXTS * _SYMBOLS
    )
    counts = counts.reshape((_SYMBOLS,) * _ORDER)

    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff_level in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs, dtype=np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using a model from `fit_character_model`."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._decode_cached = lru_cache(maxsize=1 << 16)(self.decode)

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Lower-case the UTF-8 texts and replace each suspicious span with its most likely decoding."""
        text = _concat_texts(texts)
        _, starts, stops = _find_suspicious_spans(text, self._costs)
        segments, cursor = [], 0
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
            decode = self._decode_cached if stop - start < 64 else self.decode
            segments += text[cursor:start], decode(text[start:stop])
            cursor = stop
        return (
            "".join([*segments, text[cursor:]])[len(_PADDING) : -len(_PADDING)]
            .encode()
            .split(b"\0")
        )

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of `span`, using n-gram contexts as the Viterbi states."""
        paths: dict[int, tuple[float, tuple | None]] = {_BOUNDARY: (0.0, None)}
        for arcs in _build_lattice(span):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, backpointer) in paths.items():
                for output, symbol, channel_cost in arcs:
                    state, total_cost = context, cost + channel_cost
                    if symbol is not None and (symbol or context):
                        ngram_idx = context * _SYMBOLS + symbol
                        state = symbol and ngram_idx % _NUM_CONTEXTS
                        total_cost = total_cost + self._costs.item(ngram_idx)
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (output, backpointer)
            paths = next_paths

        decoded, (_, backpointer) = [], min(paths.values(), key=itemgetter(0))
        while backpointer:
            output, backpointer = backpointer
            decoded.append(output)
        return "".join(reversed(decoded))


def _build_lattice(span: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield the candidate arcs for each character as (output text, model symbol or None, channel cost)."""
    gap_positions = {match.start() for match in _SPACED_OUT_PATTERN.finditer(span)}
    for pos, char in enumerate(span):
        is_leet = char in LEETSPEAK and pos not in gap_positions
        arcs = [
            (
                char,
                _CHAR_TO_SYMBOL.item(min(ord(char), len(_CHAR_TO_SYMBOL) - 1)),
                _LEET_AS_LITERAL_COST * is_leet,
            )
        ]
        if is_leet:
            arcs += [
                (letter, ord(letter) - 96, _LEET_AS_LETTER_COST)
                for letter in LEETSPEAK[char]
            ]
        if pos in gap_positions:
            arcs.append(("", None, _SPACED_OUT_COST))
        elif char in _JOINERS:
            arcs.append(("", None, _JOINER_COST))
        elif pos and char == span[pos - 1]:
            is_elongated = char * 3 in span[max(pos - 2, 0) : pos + 2]
            arcs.append(("", None, _ELONGATION_COST if is_elongated else _DOUBLED_COST))
        yield arcs
    yield [("", _BOUNDARY, 0.0)]


def _concat_texts(texts: list[bytes]) -> str:
    """Concatenate texts into one lower-case, NUL-delimited string, padded at both ends."""
    joined = b"\0".join(text.replace(b"\0", b" ") for text in texts)
    return _PADDING + joined.decode(errors="replace").lower() + _PADDING


def _find_suspicious_spans(
    text: str, costs: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text's model symbols and the start and end offsets of the spans to decode.

    A span is suspicious if it contains a leetspeak character or joiner next to a letter, three spaced-out
    characters, a tripled letter or, when `costs` is given, a doubled letter that is unlikely under the model.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = _CHAR_TO_SYMBOL.take(code_points, mode="clip")
    roles = _CHAR_TO_ROLE.take(code_points, mode="clip")

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, offset)

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    is_letter = symbols > 0
    is_repeat = code_points == lag(code_points)
    is_tripled = is_repeat & lead(is_repeat)
    is_leet = (roles & _SIGN > 0) & ~(is_tripled | lag(is_tripled) | lead(is_tripled))
    is_word_char = is_letter | is_leet
    is_infix = (
        (roles & (_INNER_SIGN | _JOINER) > 0) & lag(is_word_char) & lead(is_word_char)
    )
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_gap = (roles & _GAP > 0) & lag(is_isolated) & lead(is_isolated)
    is_gap &= lag(is_gap, 2) | lead(is_gap, 2)
    is_suspicious = (is_leet | is_infix | is_gap) & (
        lag(is_letter) | lead(is_letter)
    ) | is_tripled & is_letter
    if costs is not None:
        repeat_positions = np.flatnonzero(is_repeat & is_letter)
        surprisal = (
            costs[_get_ngram_indices(symbols, repeat_positions)]
            + costs[_get_ngram_indices(symbols, repeat_positions + 1)]
        )
        is_suspicious[repeat_positions[surprisal > _UNUSUAL_DOUBLE_COST]] = True

    starts, stops = find_true_spans(is_word_char | is_infix | is_gap)
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspicious), "right") - 1
    )
    return symbols, starts[span_indices], stops[span_indices]


def _get_ngram_indices(
    symbols: np.ndarray, positions: np.ndarray | slice
) -> np.ndarray:
    """Return the cost table index of the n-gram ending at each position. Context is truncated at word boundaries."""
    ngram_indices = symbols[positions].astype(np.int32)
    within_word = True
    for offset in range(1, _ORDER):
        prev_symbols = np.roll(symbols, offset)[positions] * within_word
        ngram_indices += prev_symbols * np.int32(_SYMBOLS**offset)
        within_word = prev_symbols > 0
    return ngram_indices


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for texts in (texts for batch in batches for texts in iter_text_batches(batch[0])):
        symbols, starts, stops = _find_suspicious_spans(_concat_texts(texts), None)
        symbols[concat_ranges(starts, stops - starts)] = _BOUNDARY
        counts += np.bincount(
            _get_ngram_indices(symbols, slice(None)), minlength=len(counts)
        )
    counts[_BOUNDARY] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})
