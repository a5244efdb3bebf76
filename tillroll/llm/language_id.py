"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over hashed character n-grams separates the
languages with that bit set from the rest, so the correct codeword stays nearest despite a few bit errors. Decoding
weights each bit's loss by its accuracy on the candidate language. See Dietterich and Bakiri, JAIR 1995, and Escalera,
Pujol and Radeva, "On the decoding process in ternary error-correcting output codes", TPAMI 2010.

The classifiers are naive Bayes ratios of n-gram counts, aggregated in Spark over all labelled documents. Only the
calibration and decoding weights are fitted on a bounded sample. A prediction depends only on the input text.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the model has no
languages. Training ignores null labels. Ties go to the language that sorts first and are flagged as ambiguous.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from tillroll.llm import array_files
from tillroll.llm.batches import (
    Batches,
    split_batches,
    filter_texts,
    map_batches,
    map_texts,
)
from tillroll.llm.corpus import sanitized_text
from tillroll.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillroll.llm.words import GOLDEN_GAMMA, distinct_normalized_words, sliding_uint64

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
# Maximum number of documents per language used to fit the calibration and decoding weights.
SAMPLE_PER_LANGUAGE = 2000
# Training collects a count per language and feature to the driver, so it rejects more labels than this.
MAX_LANGUAGES = 256
# A prediction is ambiguous unless the top language is at least this many times as likely as the runner-up.
MIN_CONFIDENCE_RATIO = 1.5

_FEATURE_BITS = 16
_SMOOTHING = 0.01
# Pseudo-count of neutral n-grams added when averaging log ratios, which lowers confidence for short texts.
_PRIOR_NGRAMS = 30
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class Model:
    """A trained ECOC model: languages, n-gram weights path, codewords, per-bit calibration and decoding weights."""

    languages: tuple[str, ...]
    location: str
    codewords: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    decoding_weights: np.ndarray


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for a few languages, else a well-separated random one."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced = np.repeat(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        10 * (num_languages - 1).bit_length(),
        axis=1,
    )
    candidates = (
        np.random.default_rng(seed).permuted(balanced, axis=0) for seed in range(100)
    )
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _extract_features(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's word ids and each distinct word's hashed n-grams, padded at the word boundaries."""
    vocabulary, word_ids = distinct_normalized_words(texts)
    lengths = vocabulary.lengths
    offsets = lengths_to_offsets(lengths + max(NGRAM_BYTES))
    padded = np.zeros(offsets[-1], np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = vocabulary.values
    windows = sliding_uint64(padded)[concat_ranges(offsets[:-1], lengths + 1)]
    hashed = [
        ((windows & (1 << 8 * n) - 1) << 8 | n) * GOLDEN_GAMMA >> 64 - _FEATURE_BITS
        for n in NGRAM_BYTES
    ]
    features = np.stack(hashed, axis=1).view(np.int64).ravel()
    return word_ids, Ragged(
        features, lengths_to_offsets((lengths + 1) * len(NGRAM_BYTES))
    )


def _count_features(batches: Batches) -> Iterator[Sequence]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                word_ids, features = _extract_features(chunk["text"])
                occurrences = np.repeat(np.bincount(word_ids.values), features.lengths)
                counts = np.bincount(features.values, occurrences, 1 << _FEATURE_BITS)
                totals[language.as_py()] = totals.get(language.as_py(), 0) + counts
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield [language] * len(feature_ids), feature_ids, counts[feature_ids]


def _log_ratios(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute the smoothed log-likelihood ratio for each feature and bit, weighting languages equally."""
    frequencies = counts / np.maximum(counts.sum(axis=0), 1) + _SMOOTHING / len(counts)
    positive, negative = (
        frequencies @ (mask / mask.sum(axis=0))
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _mean_log_ratios(path: str, texts: pa.Array) -> np.ndarray:
    """Compute the mean n-gram log ratio for each text and bit."""
    word_ids, features = _extract_features(texts)
    ngram_counts = (
        Ragged(features.lengths[word_ids.values], word_ids.offsets).sums()
        + _PRIOR_NGRAMS
    )
    log_ratios = array_files.mapped(path)["log_ratios"]
    evidence = np.zeros((len(texts), len(log_ratios)))
    for bit, feature_scores in enumerate(log_ratios):
        word_scores = np.add.reduceat(feature_scores[features.values], features.starts)
        evidence[:, bit] = (
            Ragged(word_scores[word_ids.values], word_ids.offsets).sums() / ngram_counts
        )
    return evidence


def _fit_calibration(evidence: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit one bit's evidence-to-log-odds slope and intercept by ridge logistic regression (Newton's method)."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(25):
        error_prob = np.exp(-np.logaddexp(0, signs * (inputs @ coefficients)))
        hessian = inputs.T * (error_prob * (1 - error_prob)) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (signs * error_prob) - (coefficients - prior)
        )
    return coefficients


def _sample_calibration_data(
    labelled: DataFrame, doc_counts: dict[str, int], path: str, limit: int
) -> tuple[list, list]:
    """Return the labels and evidence for up to ``limit`` documents per language, sampled by text hash."""
    fractions = create_map(
        *(
            lit(item)
            for lang, count in doc_counts.items()
            for item in (lang, limit / count)
        )
    )
    sampled = labelled.where(
        pmod(xxhash64("text"), lit(1 << 40)) < fractions[col("lang")] * (1 << 40)
    )
    scored = map_texts(
        sampled,
        lambda texts: [_mean_log_ratios(path, texts).tolist()],
        "evidence array<double>",
        "lang",
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("evidence"))
    )
    rows = sorted(
        scored.withColumn("turn", row_number).where(col("turn") <= limit).collect()
    )
    return [row.lang for row in rows], [row.evidence for row in rows]


def train(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    folder: str | None = None,
) -> Model:
    """Train on ``text`` and ``lang``, saving the n-gram weights to a new folder (in scratch space by default)."""
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents carry more than {MAX_LANGUAGES} language labels"
        )
    languages = pd.Index(list(doc_counts))
    codewords = make_codewords(len(doc_counts))

    partial_counts = map_batches(
        labelled, _count_features, "lang string, feature int, uses double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .to_pandas()
    )
    feature_counts = np.zeros((1 << _FEATURE_BITS, len(languages)))
    feature_counts[totals["feature"], languages.get_indexer(totals["lang"])] = totals[
        "uses"
    ]
    path = f"{array_files.make_folder(docs.sparkSession, 'languages', folder)}/ngrams.arrays"
    array_files.save(path, {"log_ratios": _log_ratios(feature_counts, codewords).T})

    labels, evidence = (
        _sample_calibration_data(labelled, doc_counts, path, sample_per_language)
        if len(doc_counts) > 1
        else ([], [])
    )
    label_ids = languages.get_indexer(labels)
    evidence = np.reshape(evidence, (len(labels), codewords.shape[1]))
    slopes, intercepts = np.reshape(
        list(map(_fit_calibration, evidence.T, codewords[label_ids].T)), (-1, 2)
    ).T
    is_correct = (evidence * slopes + intercepts) * codewords[label_ids] > 0
    one_hot = (label_ids == np.arange(len(languages))[:, None]).astype(float)
    accuracy = (one_hot @ is_correct + 1) / (one_hot.sum(axis=1, keepdims=True) + 2)
    weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return Model(tuple(languages), path, codewords, slopes, intercepts, weights)


def decode(model: Model, log_odds: np.ndarray) -> np.ndarray:
    """Return normalized language likelihoods from the weighted logistic loss of each codeword's bits."""
    pos_weights, neg_weights = (
        model.decoding_weights * (model.codewords == sign) for sign in (1, -1)
    )
    losses = (
        np.logaddexp(0, -log_odds) @ pos_weights.T
        + np.logaddexp(0, log_odds) @ neg_weights.T
    )
    # Two codewords differ in about half their bits, so twice the loss difference is the mean log odds of those bits.
    likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _predict(
    model: Model, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not model.languages:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts), bool),
        )
    has_letter = _has_letter(texts)
    likelihoods = decode(
        model, _mean_log_ratios(model.location, texts) * model.slopes + model.intercepts
    )
    second_best, best = np.sort(np.pad(likelihoods, ((0, 0), (1, 0))), axis=1)[:, -2:].T
    language = np.where(
        has_letter,
        np.array(model.languages, object)[likelihoods.argmax(axis=1)],
        UNDETERMINED,
    )
    return (
        language,
        best * has_letter,
        (best < MIN_CONFIDENCE_RATIO * second_best) & has_letter,
    )


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts are never truncated. Duplicate rows and rows with null ids each produce an output row. Other columns,
    including ``lang``, are ignored. Empty input produces empty output.
    """
    return map_texts(
        docs,
        partial(_predict, model),
        "lang_pred string, score double, ambiguous boolean",
    )


def filter_by_language(
    docs: DataFrame,
    model: Model,
    languages: Sequence[str] | None = None,
    keep_ambiguous: bool = False,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` (by default, any language in the model).

    Rows are returned unchanged, and ambiguous ones are dropped unless ``keep_ambiguous`` is set. If ``languages``
    is omitted and the model has none, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return filter_texts(docs, _has_letter)
    allowed = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]

    def is_allowed_language(texts: pa.Array) -> np.ndarray:
        language, _, ambiguous = _predict(model, texts)
        return np.isin(language, allowed) & (keep_ambiguous | ~ambiguous)

    return filter_texts(docs, is_allowed_language)
