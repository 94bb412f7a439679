"""Toxicity scoring on deobfuscated document text.

The character model used for deobfuscation is fitted on the whole corpus. The classifier is a logistic
regression whose features (`cues`) are deobfuscated words and their byte prefixes, which approximate stems.
Features can only increase a score. A feature's value grows with the number of distinct matching words and
is not normalized by document length, so an insult is not diluted by a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.arrays import (
    contains,
    splitmix64,
    lengths_to_parent_indices,
    mark_run_starts,
    find_runs,
)
from auditlens.llm.deobfuscation import Deobfuscator, fit_character_model
from auditlens.llm.tables import stored
from auditlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    iter_text_batches,
    to_utf8_bytes,
)

DEFAULT_THRESHOLD = 0.7

_EXAMPLES_PER_TASK = 5000
_STEM_BYTES = (4, 5, 6, 7)
_MIN_EVIDENCE, _MIN_TOXIC_TEXTS = 6.0, 2
_CUE_RIDGE = 0.1
_BIAS_RIDGE = 0.01
_STEPS = 600
_STEP_SIZE = 0.1
_LOOKUP_BITS = 22
_FEATURES_SCHEMA = "toxic boolean, words long, cues array<int>, strengths array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and a classifier, both bounded in size. Scores depend only on the text."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float

    def restore(self, text: Column | str = "text") -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
        return _deobfuscate_text(self.character_costs, text).cast("string")

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored as having no features."""

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.character_costs)
            matcher = _FeatureMatcher(self.cues)
            for batch in batches:
                logits = []
                for texts in iter_text_batches(batch):
                    words = TokenizedTexts(
                        deobfuscator.restore(texts), PUNCTUATION_SPLIT_TABLE
                    )
                    text_indices, feature_indices, feature_values = matcher.find(words)
                    weighted_sums = np.bincount(
                        text_indices,
                        self.weights[feature_indices] * feature_values,
                        len(texts),
                    )
                    logits.append(
                        self.bias
                        + self.length_weight * _length_feature(words.counts)
                        + weighted_sums
                    )
                yield pa.array(_sigmoid(np.concatenate(logits)))

        return score(to_utf8_bytes(text))

    def reject(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose `text` scores below `threshold`, unmodified. Rows are scored independently."""
        return docs.filter(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 5000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` (doc_id, text) and `labels` (doc_id, toxic: 0 or 1).

    The classifier is trained on at most `max_examples` labelled documents, sampled by id hash, and keeps at
    most `max_features` features. Labels containing nulls are dropped, conflicting labels resolve to toxic,
    and identical texts are deduplicated. With no toxic examples, all scores are low. Other columns are ignored.
    """
    character_costs = fit_character_model(docs)
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    # The sample is bounded, so coalesce to a few partitions instead of using the corpus-sized shuffle partition count.
    num_partitions = ceil(max_examples / _EXAMPLES_PER_TASK)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = (
        examples.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .coalesce(num_partitions)
    )
    examples = stored(
        examples.select(
            _deobfuscate_text(character_costs, "text").alias("text"), "toxic"
        )
    )

    cues = _select_features(examples, max_features, num_partitions)
    features_df = stored(
        examples.mapInArrow(partial(_featurize, cues), _FEATURES_SCHEMA)
    )
    return ToxicityModel(
        character_costs,
        cues,
        *_fit_logistic_regression(features_df.toArrow(), len(cues)),
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the holdout set, a deterministic third of all ids reserved for evaluation."""
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def _deobfuscate_text(character_costs: np.ndarray, text: Column | str) -> Column:
    @F.arrow_udf("binary")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(character_costs)
        for batch in batches:
            yield pa.array(
                [
                    text
                    for texts in iter_text_batches(batch)
                    for text in deobfuscator.restore(texts)
                ],
                pa.binary(),
            )

    return restore(to_utf8_bytes(text))


def _extract_candidate_features(
    words: TokenizedTexts, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for each prefix length."""
    yield np.arange(len(word_hashes)), word_hashes
    prefixes = words.beginnings(8)
    for prefix_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= prefix_length)
        yield word_indices, splitmix64(
            prefixes[word_indices] << 64 - 8 * prefix_length | prefix_length
        )


class _FeatureMatcher:
    """Matches words against sorted feature hashes. A lookup table on the leading bits is a cheap prefilter."""

    def __init__(self, cues: np.ndarray) -> None:
        self._cues = cues
        self._may_be_cue = np.zeros(1 << _LOOKUP_BITS, bool)
        self._may_be_cue[cues >> 64 - _LOOKUP_BITS] = True

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matches as (text indices, feature indices, feature values), sorted by text."""
        word_hashes = words.hashes()
        pair_keys = []
        matched_words = []
        for word_indices, hashes in _extract_candidate_features(words, word_hashes):
            matches = np.flatnonzero(
                self._may_be_cue[(hashes >> 64 - _LOOKUP_BITS).view(np.int64)]
            )
            matches = matches[contains(self._cues, hashes[matches])]
            pair_keys.append(
                words.text_numbers(word_indices[matches]) << 32
                | np.searchsorted(self._cues, hashes[matches])
            )
            matched_words.append(word_hashes[word_indices[matches]])
        pair_keys = np.concatenate(pair_keys)
        matched_words = np.concatenate(matched_words)
        order = np.lexsort((matched_words, pair_keys))
        pair_keys, word_counts = np.unique(
            pair_keys[order][mark_run_starts(pair_keys[order], matched_words[order])],
            return_counts=True,
        )
        return *np.divmod(pair_keys, 1 << 32), 1 + np.log(word_counts)


def _select_features(
    examples: DataFrame, max_features: int, num_partitions: int
) -> np.ndarray:
    """Return the sorted hashes of the features most significantly overrepresented in toxic examples.

    Features are ranked by log-likelihood ratio against the toxic rate of all features combined, which controls
    for length differences between toxic and clean texts. A feature must occur in more than one toxic text.
    """
    counts = examples.mapInArrow(
        _count_features, "cue long, toxic long, total long, toxic_texts long"
    )
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "total", "toxic_texts"))
    )
    counts = stored(counts.coalesce(num_partitions))
    (base_rate,) = counts.agg(F.try_divide(F.sum("toxic"), F.sum("total"))).first()
    if not base_rate or base_rate == 1:
        return np.empty(0, np.uint64)
    toxic = F.col("toxic")
    clean = F.col("total") - F.col("toxic")
    toxic_rate = F.col("toxic") / F.col("total")
    llr = toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    significant = counts.filter(
        (toxic_rate / base_rate > 3 * (1 - toxic_rate) / (1 - base_rate))
        & (llr > _MIN_EVIDENCE)
    )
    top_features = (
        significant.filter(F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        .orderBy(llr.desc(), "cue")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["cue"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each candidate feature's distinct matching words per text, summed over toxic and over all examples."""
    for batch in batches:
        for toxic in (False, True):
            texts = batch["text"].filter(np.asarray(batch["toxic"]) == toxic)
            if partial_counts := [
                result
                for text_batch in iter_text_batches(texts)
                for result in _count_features_by_text(text_batch)
            ]:
                hashes, word_counts = map(
                    np.concatenate, zip(*partial_counts, strict=True)
                )
                unique_hashes, inverse, text_counts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                totals = np.bincount(inverse, word_counts).astype(np.int64)
                counts = {
                    "toxic": totals * toxic,
                    "total": totals,
                    "toxic_texts": text_counts * toxic,
                }
                yield pa.record_batch({"cue": unique_hashes.view(np.int64)} | counts)


def _count_features_by_text(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, distinct word counts) for each feature type, with one entry per text and feature."""
    words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
    word_hashes = words.hashes()
    text_indices = lengths_to_parent_indices(words.counts).view(np.uint64)
    dedup_mask = np.zeros(len(text_indices), bool)
    dedup_mask[_unique_indices_and_counts(word_hashes + text_indices)[0]] = True
    for word_indices, hashes in _extract_candidate_features(words, word_hashes):
        word_indices, hashes = (
            word_indices[dedup_mask[word_indices]],
            hashes[dedup_mask[word_indices]],
        )
        unique_indices, word_counts = _unique_indices_and_counts(
            hashes + text_indices[word_indices]
        )
        yield hashes[unique_indices], word_counts


def _unique_indices_and_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and that value's count."""
    order = np.argsort(values)
    starts, counts = find_runs(mark_run_starts(values[order]))
    return order[starts], counts


def _featurize(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = _FeatureMatcher(cues)
    for batch in batches:
        offset = 0
        for texts in iter_text_batches(batch["text"]):
            words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
            text_indices, feature_indices, feature_values = matcher.find(words)
            group_by_text = partial(
                pa.ListArray.from_arrays,
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            )
            list_columns = {
                "cues": group_by_text(feature_indices.astype(np.int32)),
                "strengths": group_by_text(feature_values),
            }
            yield pa.record_batch(
                {"toxic": batch["toxic"][offset:][: len(texts)], "words": words.counts}
                | list_columns
            )
            offset += len(texts)


def _fit_logistic_regression(
    examples: pa.Table, num_features: int
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative feature weights, a bias and a non-positive length weight using projected Adam."""
    labels = examples["toxic"].to_numpy()
    length_features = _length_feature(examples["words"].to_numpy())
    feature_lists = examples["cues"].combine_chunks()
    text_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    feature_values = examples["strengths"].combine_chunks().flatten().to_numpy()
    l2_penalties = np.repeat([_CUE_RIDGE, _BIAS_RIDGE], [num_features, 2])
    prior_log_odds = np.log((labels.sum() + 0.1) / ((~labels).sum() + 0.9))

    parameters = np.zeros(num_features + 2)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        weights, (bias_offset, length_weight) = parameters[:-2], parameters[-2:]
        weighted_sums = np.bincount(
            text_indices, weights[feature_indices] * feature_values, len(labels)
        )
        errors = (
            _sigmoid(
                prior_log_odds
                + bias_offset
                + length_weight * length_features
                + weighted_sums
            )
            - labels
        )
        gradient = np.append(
            np.bincount(
                feature_indices, errors[text_indices] * feature_values, num_features
            ),
            [errors.sum(), errors @ length_features],
        )
        gradient += l2_penalties * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            _STEP_SIZE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-2], parameters[-1] = np.maximum(parameters[:-2], 0), min(
            parameters[-1], 0
        )
    return (
        parameters[:-2],
        float(prior_log_odds + parameters[-2]),
        float(parameters[-1]),
    )


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    """Return the log-scaled word count, since longer clean texts are more likely to match a feature by chance."""
    return np.log1p(word_counts / 500)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
