"""A toxicity classifier trained only on positive (confirmed toxic) and unlabelled texts.

Moderation yields confirmed positives but no reliable negatives. Given ``prior``, the fraction of
toxic texts, the risk on negatives can still be estimated: it is the loss of classifying all
unlabelled texts as negative, minus ``prior`` times that of classifying the positives as negative.
Overfitting drives this estimate below zero, so training switches to gradient ascent whenever that
happens (non-negative PU learning; Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model sums the weights of terms (words and word prefixes) over a sliding window. Both training
and inference use a text's highest-scoring window, so surrounding text cannot dilute a toxic
passage. Terms are selected using counts over the whole corpus; only their weights are fitted on a
bounded sample.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from gessolake.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    iter_text_slices,
    run_starts,
    split_words,
    string_hashes,
)
from gessolake.llm.corpus import to_valid_utf8, document_key, spread
from gessolake.workspace import materialise

STEM_LENGTHS = (4, 5, 6, 7)

# Characters stripped from both ends of a word.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"

# Number of hash buckets in the boolean mask that tells tasks which terms to count. It has no false
# negatives, however many candidates there are, and a later join drops the false positives.
PREFILTER_BUCKETS = 1 << 22

# A term is selected if the log-likelihood ratio of its counts (toxic vs. not) exceeds this.
MIN_EVIDENCE = 3.5

# That test assumes this fraction of the texts containing a toxic term are toxic.
PURITY = 0.9

# Size limit for collecting terms to the driver. Above it the model uses their hash buckets as
# features instead, so colliding terms share a weight but none is dropped.
MAX_TERM_BYTES = 16 << 20

WINDOW_WORDS = 200

# Weights are multiples of this, so their sums are exact regardless of how texts are batched.
WEIGHT_UNIT = 2.0**-20

# Minimum weight of a selected term, even if it never appears in a highest-scoring window.
MIN_WEIGHT = 0.001

STEPS = 400
STEP_SIZE = 0.3
STEP_BACK = 0.2
SHRINKAGE = 1e-4


class TermHits(NamedTuple):
    """Term occurrences in ``size`` texts, in text order.

    Each hit has its text's row index, its term's column index, and the number of hits in the window
    starting at it. Other windows can be skipped because weights are never negative.
    """

    rows: np.ndarray
    columns: np.ndarray
    spans: np.ndarray
    size: int

    def window_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of weights in the window starting at each hit."""
        prefix_sums = np.append(0, np.cumsum(weights[self.columns]))
        return prefix_sums[np.arange(len(self.rows)) + self.spans] - prefix_sums[:-1]

    def highest(self, sums: np.ndarray) -> np.ndarray:
        """Return the maximum window sum for each text."""
        max_sums = np.zeros(self.size)
        np.maximum.at(max_sums, self.rows, sums)
        return max_sums

    def blame(self, gaps_to_max: np.ndarray) -> np.ndarray:
        """Attribute each text's score to its hits, using a softmax over the text's windows."""
        window_weights = np.exp(-gaps_to_max)
        n_hits = len(self.rows)
        window_weights /= np.bincount(self.rows, window_weights, self.size)[self.rows]
        expiring_weights = np.bincount(
            np.arange(n_hits) + self.spans, window_weights, n_hits + 1
        )
        return np.cumsum(window_weights - expiring_weights[:-1])


class ToxicityModel(NamedTuple):
    """Weights per term or hash bucket. Terms ending in a space are words; the rest are prefixes."""

    terms: list[str] | list[int]
    weights: list[float]
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Adding words at either end never lowers it.

        The score depends only on the text, so duplicate rows score the same. Empty and null texts
        get the score of a text with no known terms.
        """
        terms = _as_array(self.terms)
        weights = np.array(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                hits = find_hits(texts, terms)
                yield pa.array(_sigmoid(hits.highest(hits.window_sums(weights)) + bias))

        return toxicity(to_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 20_000,
    max_unlabelled: int = 60_000,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as positive and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. The weights are fitted on at most
    ``max_confirmed`` and ``max_unlabelled`` documents, sampled by hash. Every term that occurs in
    at least two sampled positives is counted over the whole corpus, and all terms with enough
    evidence are selected. Set ``max_terms`` to keep only the top terms for a smaller model.

    Null ids in ``confirmed`` are ignored and duplicates count once. Null texts are treated as empty
    and extra columns are ignored. With no confirmed documents, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    sample_key = xxhash64(document_key()).alias("lot")
    texts = docs.select("doc_id", to_valid_utf8().alias("text"), sample_key)
    ids = (
        confirmed.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_confirmed)
    )
    positives = materialise(
        texts.join(broadcast(ids), "doc_id", "left_semi").distinct()
    )
    n_positive = positives.count()
    n_total = texts.count()
    terms = _select_terms(
        positives, spread(texts), n_positive / max(n_total, 1), prior, max_terms
    )
    if not terms:
        return ToxicityModel([], [], float(np.log(prior / (1 - prior))))
    weights, bias = minimise_risk(
        _sample_hits(positives, n_positive, max_confirmed, terms),
        _sample_hits(spread(texts), n_total, max_unlabelled, terms),
        len(terms),
        prior,
    )
    return ToxicityModel(terms, weights.tolist(), bias)


def minimise_risk(
    positive: TermHits, unlabelled: TermHits, width: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam, minimising the non-negative PU risk under logistic loss.

    Weights are kept positive so that benign words cannot offset toxic ones.
    """

    def forward(sample: TermHits, params: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return the logits and a function that backpropagates their gradients to ``params``."""
        sums = sample.window_sums(params)
        max_sums = sample.highest(sums)
        attributions = sample.blame(max_sums[sample.rows] - sums)

        def backward(logit_grads: np.ndarray) -> np.ndarray:
            weight_grads = np.bincount(
                sample.columns, attributions * logit_grads[sample.rows], width
            )
            return np.append(weight_grads, logit_grads.sum()) / sample.size

        return max_sums + params[-1], backward

    params, first_moment, second_moment = np.zeros((3, width + 1))
    params[:-1] = MIN_WEIGHT
    for step in range(1, STEPS + 1):
        positive_logits, positive_backward = forward(positive, params)
        unlabelled_logits, unlabelled_backward = forward(unlabelled, params)
        negative_risk = (
            _softplus(unlabelled_logits).mean()
            - prior * _softplus(positive_logits).mean()
        )
        negative_risk_grad = unlabelled_backward(_sigmoid(unlabelled_logits))
        negative_risk_grad -= prior * positive_backward(_sigmoid(positive_logits))
        if negative_risk < 0:
            grad = -STEP_BACK * negative_risk_grad
        else:
            grad = negative_risk_grad - prior * positive_backward(
                _sigmoid(-positive_logits)
            )
        grad[:-1] += SHRINKAGE * params[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        lr = STEP_SIZE * (1 - step / (STEPS + 1))
        params -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], MIN_WEIGHT)
    return np.round(params[:-1] / WEIGHT_UNIT) * WEIGHT_UNIT, float(params[-1])


def find_hits(texts: pa.Array, terms: pa.Array) -> TermHits:
    """Find all occurrences of ``terms`` in ``texts``, with one hit per matching word and term."""
    words = _normalise_words(texts)
    forms = _expand_terms(words.vocabulary)
    if pa.types.is_integer(terms.type):
        forms = pc.if_else(
            forms.is_valid(), _hash_to_buckets(forms.fill_null("")), None
        )
    term_lookup = _build_term_lookup(pc.index_in(forms, terms)).T
    matched_words = np.flatnonzero((term_lookup >= 0).any(axis=1)[words.codes])
    columns = term_lookup[words.codes[matched_words]]
    positions = matched_words[np.nonzero(columns >= 0)[0]]
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    ends = np.searchsorted(
        positions, np.minimum(positions + WINDOW_WORDS, words.offsets[rows + 1])
    )
    return TermHits(
        rows, columns[columns >= 0], ends - np.arange(len(ends)), len(texts)
    )


def _as_array(terms: list[str] | list[int]) -> pa.Array:
    return pa.array(
        terms, pa.int32() if terms and isinstance(terms[0], int) else pa.string()
    )


def _hash_to_buckets(terms: pa.Array) -> np.ndarray:
    return (string_hashes(terms) % np.uint64(PREFILTER_BUCKETS)).astype(np.int32)


def _normalise_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip the surrounding punctuation."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(
        words.vocabulary.cast(pa.string()), PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.offsets
    )


def _build_term_lookup(term_columns: pa.Array) -> np.ndarray:
    """Reshape column indices for ``_expand_terms`` output to (form, word), with -1 for no match."""
    return term_columns.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)


def _count_term_occurrences(
    rows: np.ndarray, codes: np.ndarray, term_lookup: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each (row, term column) pair with the number of the given words that match it."""
    forms, word_indices = np.nonzero(term_lookup[:, codes] >= 0)
    return _count_pairs(rows[word_indices], term_lookup[forms, codes[word_indices]])


def _expand_terms(words: pa.Array) -> pa.Array:
    """Return whole-word terms, then prefixes of each stem length (null if a word is too short)."""
    lengths = pc.utf8_length(words)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(words, " ", ""), *prefixes])


def _count_pairs(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    starts = np.flatnonzero(run_starts(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts].astype(np.int32),
        np.diff(starts, append=len(pairs)),
    )


def _document_frequencies(
    texts: DataFrame, name: str, bucket_mask: np.ndarray
) -> DataFrame:
    """Count the texts containing each ``term`` whose hash bucket (``cell``) is set in the mask."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batch["text"] for batch in batches):
            words = _normalise_words(chunk)
            encoded = _expand_terms(words.vocabulary).dictionary_encode()
            terms = encoded.dictionary
            rows, codes, _ = _count_pairs(words.rows(), words.codes)
            _, columns, _ = _count_term_occurrences(
                rows, codes, _build_term_lookup(encoded.indices)
            )
            counts = np.bincount(columns, minlength=len(terms))
            buckets = _hash_to_buckets(terms)
            yield pa.record_batch({"term": terms, "cell": buckets, "n": counts}).filter(
                bucket_mask[buckets]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term string, cell int, n long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("n").alias(name), F.max("cell").alias("cell")
    )


def _select_terms(
    positives: DataFrame,
    texts: DataFrame,
    base_rate: float,
    prior: float,
    max_terms: int | None,
) -> list[str] | list[int]:
    """Select terms whose texts are confirmed at about the rate of toxic texts, not the base rate."""
    toxic_rate = PURITY * min(1.0, base_rate / prior)
    if toxic_rate <= base_rate:
        return []
    positive_counts = _document_frequencies(
        positives, "confirmed", np.ones(PREFILTER_BUCKETS, bool)
    )
    candidates = materialise(positive_counts.filter(col("confirmed") > 1))
    bucket_mask = np.zeros(PREFILTER_BUCKETS, bool)
    bucket_mask[candidates.select("cell").distinct().toArrow()["cell"].to_numpy()] = (
        True
    )
    confirmed_llr = math.log(toxic_rate / base_rate)
    unconfirmed_llr = math.log((1 - toxic_rate) / (1 - base_rate))
    evidence = (
        col("confirmed") * (confirmed_llr - unconfirmed_llr)
        + col("anywhere") * unconfirmed_llr
    )
    term_counts = candidates.join(
        _document_frequencies(texts, "anywhere", bucket_mask).drop("cell"), "term"
    )
    selected = term_counts.filter(evidence > MIN_EVIDENCE)
    if max_terms is not None:
        selected = selected.orderBy(evidence.desc(), "term").limit(max_terms)
    selected = materialise(selected)
    fits_on_driver = (
        selected.agg(F.sum(octet_length("term"))).first()[0] or 0
    ) <= MAX_TERM_BYTES
    [features] = (
        selected.select("term" if fits_on_driver else "cell")
        .distinct()
        .toArrow()
        .columns
    )
    return sorted(features.to_pylist())


def _sample_hits(
    texts: DataFrame, size: int, max_texts: int, terms: list[str] | list[int]
) -> TermHits:
    """Sample up to ``max_texts`` of ``size`` texts by lowest hash and collect their term hits."""
    term_array = _as_array(terms)

    @arrow_udf("columns array<int>, spans array<int>")
    def term_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_slices(batches):
            hits = find_hits(chunk, term_array)
            offsets = np.searchsorted(hits.rows, np.arange(hits.size + 1))
            fields = [
                to_list_array(values.astype(np.int32), offsets)
                for values in (hits.columns, hits.spans)
            ]
            yield pa.StructArray.from_arrays(fields, ["columns", "spans"])

    candidates = texts.filter(
        col("lot") / 2.0**64 + 0.5 <= (1.1 * max_texts + 100) / size
    )
    sample = (
        candidates.select("lot", term_hits("text").alias("row"))
        .orderBy("lot")
        .limit(max_texts)
    )
    columns, spans = sample.toArrow()["row"].combine_chunks().flatten()
    flat_arrays = [columns.value_parent_indices(), columns.flatten(), spans.flatten()]
    return TermHits(*[array.to_numpy() for array in flat_arrays], len(columns))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)
