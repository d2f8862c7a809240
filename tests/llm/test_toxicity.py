import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from gessolake.llm import toxicity
from gessolake.llm.corpus import read_table
from gessolake.llm.queries import toxicity_scores
from gessolake.llm.toxicity import TermHits, find_hits, fit_toxicity, minimise_risk
from tests.llm.samples import generate_text, save, texts, words
from tests.support import frame, rows

pytestmark = pytest.mark.usefixtures("python_tasks")

# Synthetic insults used as test data.
INSULTS = ["grumbold", "snarkface", "blorfer", "quazzle"]


def make_comment(doc_id):
    """Generate a comment that is toxic when ``doc_id`` is a multiple of five."""
    rng = random.Random(doc_id)
    tokens = words(doc_id, 80)
    return " ".join(tokens + (rng.sample(INSULTS, 2) if doc_id % 5 == 0 else []))


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def terms_by_word(text):
    tokens = [word.strip(toxicity.PUNCTUATION) for word in text.lower().split()]
    return [
        [f"{word} ", *[word[:n] for n in (4, 5, 6, 7) if n <= len(word)]]
        for word in tokens
    ]


def test_find_hits_returns_every_word_matching_a_term():
    corpus = ["Blorf! blorfer," + " x" * 198 + " BLORFER", "", "blor"]
    hits = find_hits(pa.array(corpus), pa.array(["blorf ", "blor"]))
    assert list(zip(*hits[:3])) == [
        (0, 0, 3),
        (0, 1, 2),
        (0, 1, 2),
        (0, 1, 1),
        (2, 1, 1),
    ]


def test_terms_risk_and_scores_match_reference(spark):
    corpus = [
        f"{make_comment(i)}, {generate_text(i + 999, i % 7 * 60)}" for i in range(300)
    ]
    positive_ids = range(0, 150, 5)
    docs = texts(spark, enumerate(corpus))
    model = fit_toxicity(
        docs, frame(spark, "doc_id long", [(i,) for i in positive_ids]), 0.2
    )

    doc_terms = [terms_by_word(text) for text in corpus]
    doc_freq = Counter(term for doc in doc_terms for term in set().union(*doc))
    positive_doc_freq = Counter(
        term for i in positive_ids for term in set().union(*doc_terms[i])
    )
    assert set(model.terms) == {
        term
        for term, n in positive_doc_freq.items()
        if n > 1
        and n * math.log(0.45 / 0.1) + (doc_freq[term] - n) * math.log(0.55 / 0.9) > 3.5
    }

    weights = Counter(dict(zip(model.terms, model.weights)))
    word_weights = [
        [sum(weights[term] for term in terms) for terms in doc] for doc in doc_terms
    ]
    max_window_sums = np.array(
        [max(sum(w[pos : pos + 200]) for pos in range(len(w))) for w in word_weights]
    )
    scores = [
        score for _, score in sorted(docs.select("doc_id", model.score()).collect())
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-max_window_sums - model.bias)))

    def compute_risk(margins):
        negative_loss = np.logaddexp(0, margins)
        positive_loss = np.logaddexp(0, -margins)
        negative_risk = negative_loss.mean() - 0.2 * negative_loss[positive_ids].mean()
        return 0.2 * positive_loss[positive_ids].mean() + max(negative_risk, 0)

    assert compute_risk(max_window_sums + model.bias) < min(
        0.02,
        compute_risk(max_window_sums / 2 + model.bias),
        compute_risk(max_window_sums),
    )


def test_oversized_vocabulary_is_hashed_without_dropping_terms(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_TERM_BYTES", 10)
    docs = texts(spark, [(i, make_comment(i)) for i in range(600)])
    model = fit_toxicity(
        docs, frame(spark, "doc_id long", [(i,) for i in range(0, 200, 5)]), 0.2
    )
    assert all(isinstance(bucket, int) for bucket in model.terms)
    flagged = {row.doc_id for row in docs.filter(model.score() >= 0.7).collect()}
    assert flagged == set(range(0, 600, 5))


def test_padding_causes_no_false_negatives_or_false_positives(spark, sample_dataset):
    docs, labels = (
        read_table(spark, sample_dataset, table) for table in ("documents", "labels")
    )
    prior = labels.agg(avg("toxic")).first()[0]
    model = fit_toxicity(docs, labels.filter("toxic = 1"), prior)
    scored = (
        docs.join(labels, "doc_id").select("text", "toxic", model.score()).collect()
    )
    clean_words = " ".join(
        text for text, toxic, score in sorted(scored) if not toxic
    ).split()
    flagged = [(text, score) for text, toxic, score in scored if toxic and score >= 0.7]
    prefix = " ".join(clean_words[:10_000])
    suffix = " ".join(clean_words[10_000:20_000])
    padded = [f"{prefix} {text} {suffix}" for text in ["", *dict(flagged)]]
    baseline_score, *padded_scores = (
        r[0] for r in texts(spark, enumerate(padded)).select(model.score()).collect()
    )
    assert len(padded_scores) > 10 and baseline_score < 0.7
    assert all(
        new >= old
        for new, old in zip(padded_scores, dict(flagged).values(), strict=True)
    )


def test_class_prior_corrects_for_unlabelled_positives():
    def make_hits(n_hits, n_docs):
        return TermHits(
            np.arange(n_hits), np.zeros(n_hits, int), np.ones(n_hits, int), n_docs
        )

    # 20% of texts are toxic. The term occurs in 90% of those and 5% of the rest, so 22% overall.
    [weight], bias = minimise_risk(
        make_hits(90, 100), make_hits(220, 1000), 1, prior=0.2
    )
    probabilities = 1 / (1 + np.exp(-np.array([weight + bias, bias])))
    assert probabilities == pytest.approx([0.18 / 0.22, 0.02 / 0.78], abs=0.02)


def test_flags_unlabelled_toxic_texts_and_scores_edge_case_rows(spark):
    docs = texts(
        spark,
        [
            *[(i, make_comment(i)) for i in range(600)],
            (None, None),
            (0, make_comment(0)),
        ],
    )
    positives_df = frame(
        spark, "doc_id long", [(None,), (0,), *[(i,) for i in range(0, 200, 5)]]
    )
    model = fit_toxicity(
        docs.withColumn("lot", lit("x")), positives_df, 0.2, max_unlabelled=400
    )
    flagged = {row.doc_id for row in docs.filter(model.score() >= 0.7).collect()}
    assert flagged == set(range(0, 600, 5))

    edge_cases = [
        None,
        "",
        generate_text(1, 200_000),
        generate_text(1, 200_000) + " " + " ".join(INSULTS),
    ]
    null_score, empty_score, clean_score, toxic_score = (
        r[0]
        for r in texts(spark, enumerate(edge_cases)).select(model.score()).collect()
    )
    assert (
        0 < null_score == empty_score < 0.5 and clean_score < 0.5 and toxic_score >= 0.7
    )


def test_distinguishes_long_toxic_texts_from_long_clean_texts(spark):
    docs = texts(spark, [(i, make_comment(i)) for i in range(600)])
    model = fit_toxicity(
        docs, frame(spark, "doc_id long", [(i,) for i in range(0, 200, 5)]), 0.2
    )

    def make_comment_thread(first_id, length):
        return " ".join(make_comment(first_id + 5 * i) for i in range(length // 80))

    for length in (20_000, 200_000):
        threads = texts(
            spark,
            enumerate(
                [make_comment_thread(1000, length), make_comment_thread(1001, length)]
            ),
        )
        toxic_score, clean_score = (
            row[0] for row in threads.select(model.score()).collect()
        )
        assert toxic_score >= 0.7 and clean_score < 0.5


def test_learns_rare_insult_among_many_frequent_words(spark):
    common_text = " ".join(f"w{n}" for n in range(110_000))
    corpus = [f"{common_text} {INSULTS[0] * (doc_id < 3)}" for doc_id in range(20)]
    positives_df = frame(spark, "doc_id long", [(doc_id,) for doc_id in range(4)])
    model = fit_toxicity(
        texts(spark, enumerate(corpus)), positives_df, 0.2, max_terms=2
    )
    assert model.terms == ["grum", "grumb"]


def test_every_term_with_enough_evidence_gets_a_weight(spark):
    variants = [f"{INSULTS[0]}{i}" for i in range(6_000)]
    corpus = [
        " ".join(variants) if doc_id < 4 else generate_text(doc_id, 80)
        for doc_id in range(20)
    ]
    positives_df = frame(spark, "doc_id long", [(doc_id,) for doc_id in range(4)])
    model = fit_toxicity(texts(spark, enumerate(corpus)), positives_df, 0.2)
    weights = dict(zip(model.terms, model.weights, strict=True))
    assert sum(weights.get(f"{variant} ", 0) > 0 for variant in variants) == len(
        variants
    )


def test_held_out_and_negative_labels_do_not_leak_into_training(
    spark, tmp_path_factory
):
    def compute_scores(labels):
        data_dir = tmp_path_factory.mktemp("comments")
        save(
            data_dir,
            "documents",
            "doc_id long, text string",
            [(i, make_comment(i)) for i in range(300)],
        )
        return rows(
            toxicity_scores(
                spark, save(data_dir, "labels", "doc_id long, toxic int", labels)
            )
        )

    true_labels = [(i, int(i % 5 == 0)) for i in range(150)]
    unlabelled_ids = (i for i in range(150, 300) if not is_held_out(i))
    perturbed_labels = [
        (i, 1 - t) if is_held_out(i) else (i if t else next(unlabelled_ids), t)
        for i, t in true_labels
    ]
    assert compute_scores(true_labels) == compute_scores(
        [*perturbed_labels, (None, 1), (3, None)]
    )


@pytest.mark.parametrize("records", [[], [(1, "some text")]])
def test_scores_equal_prior_without_positive_labels(spark, records):
    docs = texts(spark, records)
    scored = docs.select(fit_toxicity(docs, texts(spark, []), 0.1).score()).collect()
    assert [row[0] for row in scored] == pytest.approx([0.1] * len(records))


def test_held_out_precision_and_recall_on_sample_dataset(spark, sample_dataset):
    labels = spark.read.parquet(f"{sample_dataset}/labels.parquet")
    scored = toxicity_scores(spark, sample_dataset).join(labels, "doc_id").collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    predicted, toxic = np.array(
        [(r.predicted, r.toxic) for r in scored if r.held_out], bool
    ).T
    assert toxic[predicted].mean() >= 0.7 and predicted[toxic].mean() >= 0.5
