"""Detect personal data (PII) by weak supervision (Ratner et al., 2016) with native Spark functions.

Permissive patterns generate candidate spans, and the labelers vote on each. No manual labels are
needed: expectation-maximisation estimates each labeler's reliability from their agreement (Dawid
and Skene, 1979). A logistic span classifier is then trained on the weighted votes. Its features are
the words in and around a span, so it can classify spans where the labelers abstain or disagree.

The span and context views are each trained only on the other view's labelers (Collins and Singer,
1999), as they would otherwise just memorise the labelers' word lists. An unlisted name is thus
learned because it follows "Dear", and an unknown phrase is learned from the listed names after it.

Spark aggregates the votes over the whole corpus. Only the classifier is fitted on a bounded sample.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    exp,
    inline_outer,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gessolake.llm.corpus import typed_literal, to_valid_utf8, let
from gessolake.llm.labelers import ENTITY_TYPES, LABELERS, EntityType
from gessolake.llm.spans import matches, replace_spans
from gessolake.workspace import materialise

# Classifier features: the match field to read, and a regex whose group captures the feature value.
SPAN_FEATURES = {
    "first word": ("value", r"^(\p{L}++)"),
    "last word": ("value", r"(?<!\p{L})(\p{L}++)$"),
    "layout": ("layout", r"(?s)(.*)"),
}
CONTEXT_FEATURES = {
    "word before": ("before", r"(?<!\p{L})(\p{L}++)\P{L}*+$"),
    "second word before": ("before", r"(?<!\p{L})(\p{L}++)\P{L}++\p{L}++\P{L}*+$"),
    "sign before": ("before", r"([^\p{L}0-9 ]) *+\z"),
    "word after": ("after", r"(\p{L}++)"),
}

# Each view's features, and the labelers that supply its training labels.
FEATURE_VIEWS = [
    (slice(len(SPAN_FEATURES)), ["context"]),
    (slice(len(SPAN_FEATURES), None), ["form", "gazetteer"]),
]

# Features are hashed with their entity type into this many buckets. Each bucket's weight is
# quantised to two bytes in the query plan.
CELLS, WEIGHT_STEP = 1 << 16, 2.0**-10

# Priors for a labeler's reliability and for the fraction of an entity type's candidates that are
# personal data, followed by the strength of each prior as a pseudo-count of spans.
ASSUMED_RELIABILITY = 0.8
ASSUMED_RATE = 0.3
ASSUMED_SPANS = 20

# Estimates are clipped to these ranges so that no vote is treated as certain, no span passes on its
# entity type alone, and many false candidates cannot suppress the true ones of the same type.
RELIABILITY_RANGE = (0.55, 0.97)
RATE_RANGE = (0.1, 0.4)

EM_STEPS, FIT_STEPS, SHRINKAGE = 100, 200, 2.0


class SpanClassifier(NamedTuple):
    """Fitted labeler reliabilities, per-entity-type intercepts and hashed feature weights."""

    reliabilities: dict[str, float]
    intercepts: dict[str, float]
    weights: list[float]

    def spans(self, text: Column | str = "text", threshold: float = 0.5) -> Column:
        """Return all personal data spans in a text, sorted by ``start``, then ``ENTITY_TYPES`` order.

        Each span has ``start``, ``end``, ``kind``, a ``score`` from 0 to 1, and its entity type's
        ``certain`` flag. Spans marked ``certain`` are always returned; others must score at least
        ``threshold``. Spans of different types may overlap. Null and empty texts have no spans, and
        duplicate rows get identical spans.
        """
        quantised = (
            np.round(np.array(self.weights) / WEIGHT_STEP).clip(-(2**15), 2**15 - 1)
            + 2**15
        )
        weight_table = lit(quantised.astype(">u2").tobytes())
        vote_weights = typed_literal(
            [_logit(self.reliabilities[name]) for name in LABELERS], "array<double>"
        )

        def lookup_weight(bucket: Column) -> Column:
            encoded = conv(
                F.hex(substring(weight_table, 2 * bucket + 1, 2)), 16, 10
            ).cast("int")
            return (encoded - 2**15) * WEIGHT_STEP

        def score_candidate(candidate: Column) -> Column:
            def lookup_by_entity(values: list, data_type: str) -> Column:
                return typed_literal(values, f"array<{data_type}>")[candidate["kind"]]

            terms = concat(
                zip_with(
                    candidate["votes"], vote_weights, lambda vote, weight: vote * weight
                ),
                transform(candidate["clues"], lookup_weight),
            )
            intercept = lookup_by_entity(
                [self.intercepts[entity.name] for entity in ENTITY_TYPES], "double"
            )
            margin = aggregate(terms, intercept, lambda total, term: total + term)
            return struct(
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                lookup_by_entity(
                    [entity.name for entity in ENTITY_TYPES], "string"
                ).alias("kind"),
                (1 / (1 + exp(-margin))).alias("score"),
                lookup_by_entity(
                    [entity.certain for entity in ENTITY_TYPES], "boolean"
                ).alias("certain"),
            )

        scored_spans = transform(
            sort_array(find_candidate_spans(text)), score_candidate
        )
        return F.filter(
            scored_spans, lambda span: span["certain"] | (span["score"] >= threshold)
        )

    def redact(self, text: Column | str = "text", threshold: float = 0.5) -> Column:
        """Replace each detected span with a tag such as ``[EMAIL]``. Null text becomes empty."""
        return replace_spans(
            to_valid_utf8(text),
            self.spans(text, threshold),
            lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
        )


def find_candidate_spans(text: Column | str) -> Column:
    """Return all candidates with ``start``, ``kind`` (an index), ``end``, ``votes`` and ``clues``."""

    def add_features(candidate: Column) -> Column:
        match = candidate["match"]
        shape = regexp_replace(
            regexp_replace(match["value"], "[0-9]", "9"), r"\p{L}++", "a"
        )
        fields = {name: match[name] for name in ("value", "before", "after")} | {
            "layout": shape
        }
        features = [
            xxhash64(
                candidate["kind"],
                lit(name),
                lower(regexp_extract(fields[field], pattern, 1)),
            )
            for name, (field, pattern) in (SPAN_FEATURES | CONTEXT_FEATURES).items()
        ]
        return struct(
            match["start"].alias("start"),
            candidate["kind"].alias("kind"),
            match["end"].alias("end"),
            candidate["votes"].alias("votes"),
            array(
                *[feature.bitwiseAND(CELLS - 1).cast("int") for feature in features]
            ).alias("clues"),
        )

    candidates = let(
        to_valid_utf8(text),
        lambda valid_text: concat(
            *[
                _find_entity_candidates(valid_text, *entry)
                for entry in enumerate(ENTITY_TYPES)
            ]
        ),
    )
    return transform(candidates, add_features)


def fit_span_classifier(
    docs: DataFrame, text: Column | str = "text", *, max_spans: int = 50_000
) -> SpanClassifier:
    """Fit a classifier on the candidate spans in ``text``. Other columns are ignored.

    Reliabilities are estimated from all candidates, including duplicates. Feature weights are
    fitted on at most ``max_spans`` distinct candidates, sampled by hash from the entity types not
    marked ``certain``. Without evidence, as with empty input, the model is an equally weighted vote.
    """
    candidates = (
        docs.select(inline_outer(find_candidate_spans(text)))
        .groupBy("kind", "votes", "clues")
        .count()
    )
    candidates = materialise(candidates).dropna()
    vote_counts = candidates.groupBy("kind", "votes").agg(F.sum("count").alias("n"))
    vote_rows = sorted(vote_counts.take(len(ENTITY_TYPES) * 3 ** len(LABELERS)))
    type_onehot = np.eye(len(ENTITY_TYPES))[[row.kind for row in vote_rows]]
    counts = np.array([r.n for r in vote_rows])
    votes = np.array([row.votes for row in vote_rows]).reshape(-1, len(LABELERS))
    reliabilities, posteriors = estimate_reliabilities(votes, type_onehot, counts)
    intercepts = _logit(_estimate_base_rates(posteriors, type_onehot, counts))

    uncertain_types = [
        type_id for type_id, entity in enumerate(ENTITY_TYPES) if not entity.certain
    ]
    spans = candidates.filter(col("kind").isin(uncertain_types)).drop("count")
    sample = spans.orderBy(xxhash64(*spans.columns)).take(max_spans)
    weights = (
        _fit_feature_weights(*map(np.array, zip(*sample)), reliabilities)
        if sample
        else np.zeros(CELLS)
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        {
            entity.name: intercept
            for entity, intercept in zip(ENTITY_TYPES, intercepts.tolist())
        },
        weights.tolist(),
    )


def estimate_reliabilities(
    votes: np.ndarray, type_onehot: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and the probability that each row of ``votes`` is personal data.

    ``type_onehot`` encodes each row's entity type, whose base rate is estimated jointly. A single
    vote says nothing about agreement, so only rows with multiple votes count towards reliabilities.
    """
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    base_rates = np.full(type_onehot.shape[1], ASSUMED_RATE)
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(EM_STEPS):
        posteriors = _sigmoid(
            type_onehot @ _logit(base_rates) + votes @ _logit(reliabilities)
        )
        n_correct = (overlap_counts * posteriors) @ (votes > 0) + (
            overlap_counts * (1 - posteriors)
        ) @ (votes < 0)
        n_votes = overlap_counts @ (votes != 0)
        reliabilities = _smoothed_ratio(n_correct, n_votes, ASSUMED_RELIABILITY).clip(
            *RELIABILITY_RANGE
        )
        base_rates = _estimate_base_rates(posteriors, type_onehot, counts)
    return reliabilities, posteriors


def _find_entity_candidates(text: Column, type_id: int, entity: EntityType) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = array(*entity.votes(match["value"], match["before"]))
        return struct(
            lit(type_id).alias("kind"), match.alias("match"), votes.alias("votes")
        )

    if entity.marks:
        text = when(reduce(or_, map(text.contains, entity.marks)), text).otherwise("")
    valid = F.filter(
        matches(text, entity.pattern), lambda match: entity.requires(match["value"])
    )
    return transform(valid, build_candidate)


def _fit_feature_weights(
    type_ids: np.ndarray,
    votes: np.ndarray,
    features: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit each feature bucket's log-odds weight on soft labels from the other view's labelers."""
    weights = np.zeros(CELLS)
    for view, labelers in FEATURE_VIEWS:
        vote_logits = votes @ (_logit(reliabilities) * np.isin(LABELERS, labelers))
        targets = np.maximum(2 * _sigmoid(vote_logits) - 1, 0)
        base_rates = (np.bincount(type_ids, targets) + 0.5) / (
            np.bincount(type_ids) + 1
        )
        weights += _fit_logistic(
            features[:, view], targets, _logit(base_rates)[type_ids]
        )
    return weights


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on rows of hashed feature indices.

    Steps use an upper bound of the curvature (Böhning and Lindsay, 1988), so none can overshoot.
    """
    width = features.shape[1]
    indices = features.ravel()
    weights = np.zeros(CELLS)
    curvatures = width * np.bincount(indices, None, CELLS) / 4 + SHRINKAGE
    for _ in range(FIT_STEPS):
        errors = _sigmoid(offsets + weights[features].sum(axis=1)) - targets
        gradients = (
            np.bincount(indices, errors.repeat(width), CELLS) + SHRINKAGE * weights
        )
        weights -= gradients / curvatures
    return weights


def _estimate_base_rates(
    posteriors: np.ndarray, type_onehot: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _smoothed_ratio(
        (counts * posteriors) @ type_onehot, counts @ type_onehot, ASSUMED_RATE
    ).clip(*RATE_RANGE)


def _smoothed_ratio(
    numerator: np.ndarray, denominator: np.ndarray, prior: float
) -> np.ndarray:
    return (numerator + prior * ASSUMED_SPANS) / (denominator + ASSUMED_SPANS)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
