"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gessolake.llm.personal_data import estimate_reliabilities, fit_span_classifier
from gessolake.llm.queries import personal_data_spans
from tests.llm.samples import generate_text, save, sha256, texts, words
from tests.plan_rules import assert_scalable
from tests.support import stored


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    doubled = (d * (1 + i % 2) for i, d in enumerate(reversed(digits(value))))
    return sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}

EXTENDED_PII_CASES = {
    "Write to jo.doe [at] example [dot] org today": (
        "spelled_email",
        "jo.doe [at] example [dot] org",
    ),
    "please call (212) 555-0147 soon": ("local_phone", "(212) 555-0147"),
    "IBAN: DE89 3704 0044 0532 0130 00.": (
        "bank_account",
        "DE89 3704 0044 0532 0130 00",
    ),
    "the SSN is 219-09-9999": ("national_id", "219-09-9999"),
    'api_key = "9f8e7d6c5b4a39281706f5e4d3"': ("secret", "9f8e7d6c5b4a39281706f5e4d3"),
    "😀 Dear Maria Quillfeather, hello": ("name", "Maria Quillfeather"),
}
NON_PII_TEXTS = [
    "see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    "order 000-00-0000 costs 1 234 567 890",
    "The General Public License, near Thomas Street",
    "Some Words start with capitals. Ab Ab",
    "not a card: 4111111111111112 and not an address: 300.1.1.1",
]


def reference_report(text):
    spans = sorted(
        (match.start(), order, match.end(), pii_type)
        for order, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    formatted_spans = [f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans]
    return [
        sum(span[3] == pii_type for span in spans) for pii_type in REFERENCE_DETECTORS
    ], formatted_spans


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        texts(spark, enumerate([*EXTENDED_PII_CASES, *NON_PII_TEXTS, None] * 20))
    )


def test_rule_based_spans_match_reference_detectors(spark, sample_dataset, tmp_path):
    fragments = "a@b.c|@|x.y|+|+49 |(030) |555-0100|4111 1111 1111 1111|1.2.3.4|255.|256|007|-| |.|_|é|😀|\n"
    rng = random.Random(0)
    cases = [
        "".join(rng.choices(fragments.split("|"), k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    cases += [None, *[row[1] for row in stored(sample_dataset, "documents")]]
    dataset = save(
        tmp_path, "documents", "doc_id long, text string", list(enumerate(cases))
    )
    report = assert_scalable(personal_data_spans(spark, dataset)).collect()
    assert len(report) == len(cases)
    for row in report:
        expected_counts, expected_spans = reference_report(cases[row.doc_id])
        assert [*row[1:6]] == [
            *expected_counts,
            sha256(",".join(expected_spans)),
        ], cases[row.doc_id]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected_spans
        assert not row.spans or re.search("[0-9@]", cases[row.doc_id])


def test_estimates_reliabilities_from_vote_agreement_alone():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.92, 0.8, 0.65])
    labels = np.where(rng.random(30_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((30_000, 3)) < reliabilities, labels, -labels) * (
        rng.random((30_000, 3)) < 0.8
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, posteriors = estimate_reliabilities(
        vote_patterns, np.ones((len(counts), 1)), counts
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    posterior_by_pattern = dict(zip(map(tuple, vote_patterns), posteriors))
    assert posterior_by_pattern[1, 0, -1] > 0.5 > posterior_by_pattern[-1, 0, 1]


def test_classifier_detects_extended_pii_without_false_positives(spark, classifier):
    docs = texts(spark, enumerate([*EXTENDED_PII_CASES, *NON_PII_TEXTS]))
    actual = docs.select("text", classifier.spans()).collect()
    assert {
        t: [(s.kind, t[s.start : s.end]) for s in spans] for t, spans in actual if spans
    } == {text: [span] for text, span in EXTENDED_PII_CASES.items()}


def test_trained_model_detects_held_out_names_missed_by_voting(spark):
    rng = random.Random(0)
    synthetic_names = (word.title() for word in words(0, 10_000))

    def make_example(template, first_name):
        span = f"{first_name or next(synthetic_names)} {next(synthetic_names)}"
        return (
            f"{generate_text(rng.random(), 5)} {template.format(span)} {generate_text(rng.random(), 5)}",
            span,
        )

    train = [
        make_example("thanks to {} for", rng.choice(["Maria", "Paul", None]))
        for _ in range(200)
    ]
    train += [
        make_example("dear {},", rng.choice(["Maria", "Kevin", None]))
        for _ in range(200)
    ]
    train += [
        make_example(rng.choice(["{}", "read chapter {} first"]), None)
        for _ in range(900)
    ]
    model = fit_span_classifier(texts(spark, [(None, text) for text, _ in train]))
    voting_baseline = model._replace(weights=[0.0] * len(model.weights))

    names = [make_example("thanks to {} for", None) for _ in range(50)]
    names += [make_example("{}", "Kevin") for _ in range(50)]
    titles = [
        make_example(template, None)
        for template in ["{}", "read chapter {} first"] * 50
    ]
    held_out = texts(spark, [(None, text) for text, _ in names + titles])

    def predict_spans(classifier):
        results = held_out.select("text", classifier.spans()).collect()
        return {
            (text, text[span.start : span.end])
            for text, spans in results
            for span in spans
        }

    predicted = predict_spans(model)
    assert (
        not predict_spans(voting_baseline)
        and predicted <= set(names)
        and len(predicted) >= 85
    )


def test_redacts_edge_case_and_adversarial_texts(spark, classifier):
    repetitive_text = " ".join(
        ["7" * 200_000, "x" * 200_000, "1 " * 100_000, "a." * 100_000, "+1" * 100_000]
    )
    cases = {
        None: "",
        "😀 a@b.org é +4111111111111111 x": "😀 [EMAIL] é +[CARD] x",
        "to 1.2.3.4@mail.org.": "to [EMAIL].",
        repetitive_text: repetitive_text,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        generate_text(1, 100_000) + " 8.8.8.8": generate_text(1, 100_000) + " [IP]",
        "é a@b.de " * 20_000: "é [EMAIL] " * 20_000,
    }
    docs = texts(spark, [(None, text) for text in [*cases, None]]).withColumn(
        "kind", lit("x")
    )
    assert [row[0] for row in docs.select(classifier.redact()).collect()] == [
        *cases.values(),
        "",
    ]


def test_empty_input_yields_uniform_reliabilities(spark):
    model = fit_span_classifier(texts(spark, []).withColumn("features", lit(1)))
    assert set(model.reliabilities.values()) == {0.8}
    assert texts(spark, []).select(model.spans()).collect() == []
