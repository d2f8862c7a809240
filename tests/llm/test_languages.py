import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from gessolake.llm import markup, trigram_model
from gessolake.llm.languages import (
    host_prior,
    identify_languages,
    keep_languages,
    with_group_votes,
)
from gessolake.llm.queries import corpus_languages
from tests.llm.samples import DOCUMENT_SCHEMA, SYLLABLES, generate_text
from tests.support import to_multiset, frame, rows

pytestmark = pytest.mark.usefixtures("python_tasks")

# Synthetic sites, one per language. The word "ok" is equally frequent on all of them.
HOSTS = {"en": "www.news.co.uk", "de": "www.zeitung.de", "fr": "www.journal.fr"}
CORPUS = [
    (n, generate_text(n, 100, lang) + " ok", lang, f"https://{HOSTS[lang]}/{n}")
    for n, lang in enumerate(list(SYLLABLES) * 30)
]


def test_language_tag_and_url_resolve_ambiguous_text(any_scale):
    cases = [
        ("ok", "DE-at", None, "de"),
        ("ok", None, "http://www.journal.fr/", "fr"),
        ("ok", None, "http://sport.news.co.uk", "en"),
        ("ok", "???", "http://unseen.de", "de"),
        (generate_text(1, 200_000, "fr"), None, "http://www.zeitung.de", "fr"),
        (generate_text(2, 60, "de"), "en", "http://www.news.co.uk", "de"),
        ("これは日本語の文章です。ほかの言語とは似ていません", None, None, "mis"),
        ("xqzj kvbw jjqx zxkq wvvq bqjz kxjv", None, None, "und"),
        ("12 + 34", "en", "http://www.news.co.uk", "und"),
        ("", "en", None, "und"),
        (None, None, None, "und"),
    ]
    docs = frame(
        any_scale,
        DOCUMENT_SCHEMA,
        CORPUS + [(-1 - n, *case[:3]) for n, case in enumerate(cases)],
    )
    predictions = identify_languages(
        docs, *map(col, ["text", "lang", "source"]), ["doc_id"]
    ).collect()
    expected = {n: lang for n, _, lang, _ in CORPUS} | {
        -1 - n: c[3] for n, c in enumerate(cases)
    }
    assert {row.doc_id: row.language for row in predictions} == expected
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_likelihoods_are_independent_of_chunk_size(spark, monkeypatch):
    records = [row[1:3] for row in CORPUS[:6]] + [("", "en"), ("é", "fr"), ("1", "de")]
    docs = frame(spark, "text string, declared string", records).coalesce(1)

    def compute_likelihoods():
        scored_df = trigram_model.fit_trigram_model(docs).with_fits(docs)
        return [
            value
            for [values] in scored_df.select("fits.fit").collect()
            for value in values
        ]

    baseline = compute_likelihoods()
    monkeypatch.setattr(trigram_model, "STRETCH", 7)
    monkeypatch.setattr(trigram_model, "MAX_ITEMS", 11)
    assert compute_likelihoods() == pytest.approx(baseline)


def reference_posteriors(records):
    """Yield each record's posterior over all languages, assuming hosts have no domain."""

    def hash_trigrams(text):
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()):
            for trigram in map(bytes, zip(b"\0" + word, word, word[1:] + b"\0")):
                hashed = int.from_bytes(trigram, "big") * 0x9E3779B9 % 2**32 >> 17
                yield hashed + 2**15 * (not trigram.isascii())

    counts = defaultdict(Counter, und=Counter(range(2**15)))
    for _, text, tag, _ in records:
        for lang in {tag or "mis", "mis"}:
            counts[lang].update(hash_trigrams(text))
    languages = sorted(
        counts, key=lambda k: (k in ("mis", "und"), -counts[k].total(), k)
    )

    def score_text(text, lang):
        freqs, total = counts[lang], counts[lang].total()
        p_unseen = {"mis": 0.5, "und": 0.001}.get(
            lang, min(len(freqs) / (total + len(freqs)), 0.25)
        )
        return (
            sum(
                math.log((1 - p_unseen) * freqs[h] / total + p_unseen / 2**16)
                for h in hash_trigrams(text)
            )
            / 3
        )

    doc_scores = [
        {lang: score_text(text, lang) for lang in languages}
        for _, text, _, _ in records
    ]
    votes = [
        (max(scores, key=scores.get), tag, host)
        for scores, (*_, tag, host) in zip(doc_scores, records)
    ]
    for scores, (*_, tag, host) in zip(doc_scores, records):
        weights, host_votes = {}, [
            vote for vote, _, other in votes if host and other == host
        ]
        for lang in languages:
            tags = [other for vote, other, _ in votes if vote == lang]
            global_prior = (len(tags) + 1 / len(languages)) / (len(votes) + 1)
            prior = (host_votes.count(lang) + 5 * global_prior) / (len(host_votes) + 5)
            tag_likelihood = tags.count(tag) + 10 * (
                0.9 * (tag == lang) + 0.1 / len(languages)
            )
            tag_likelihood = (
                tag_likelihood / (len(tags) - tags.count(None) + 10) if tag else 1
            )
            weights[lang] = (
                math.exp(scores[lang] - max(scores.values())) * tag_likelihood * prior
            )
        yield {lang: weight / sum(weights.values()) for lang, weight in weights.items()}


def test_predictions_match_reference_posterior_and_break_ties_alphabetically(any_scale):
    rng, records = random.Random(0), []
    for n, lang in enumerate(list(SYLLABLES) * 40):
        tag = rng.choice([lang, lang, lang, "en", None])
        host = rng.choice([lang, "x", None])
        records.append((n, generate_text(n, rng.choice([1, 2, 30]), lang), tag, host))
    records += [(120, "один два", "zz", None), (121, "один два", "yy", None)]
    records += [(122, "два один", None, None)]
    docs = frame(any_scale, DOCUMENT_SCHEMA, records)
    input_cols = map(col, ["text", "lang", "source"])
    predictions = sorted(
        identify_languages(docs, *input_cols, ["doc_id"], page_counts=900).collect()
    )
    for row, posterior in zip(predictions, reference_posteriors(records), strict=True):
        assert row.language == max(posterior, key=posterior.get)
        assert row.confidence == pytest.approx(posterior[row.language], rel=1e-4)
    assert predictions[-1].language == predictions[-1].text_language == "yy"


def test_distinguishes_three_hundred_languages(spark):
    tags = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]

    def make_text(tag, seed):
        """Generate text in a synthetic language from twelve syllables determined by its tag."""
        rng = random.Random(seed)
        pairs = list(product("bdfgklmnprstvz", "aeiouäéõ"))
        syllables = ["".join(pair) for pair in random.Random(tag).sample(pairs, 12)]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(50))

    records = [(n, make_text(tag, n), tag, None) for n, tag in enumerate(tags * 2)]
    records += [
        (-1 - n, make_text(tag, 1_000 + n), None, None) for n, tag in enumerate(tags)
    ]
    predictions = (
        keep_languages(frame(spark, DOCUMENT_SCHEMA, records))
        .filter("doc_id < 0")
        .collect()
    )
    assert [row.lang for row in sorted(predictions, reverse=True)] == tags


def test_single_tagged_document_does_not_relabel_or_drop_other_languages(
    spark, sample_dataset
):
    docs = spark.read.parquet(f"{sample_dataset}/documents.parquet")
    docs = docs.withColumn("true", col("lang"))
    tagged_id = docs.filter("lang = 'en'").agg(F.min("doc_id")).first()[0]
    filtered_df = keep_languages(
        docs.withColumn("lang", when(col("doc_id") == tagged_id, "en"))
    )
    assert filtered_df.count() == docs.filter(col("text").rlike(r"\p{L}")).count()
    assert filtered_df.filter(col("lang") != col("true")).isEmpty()


def test_retains_rare_language_among_hundreds_of_tags(spark):
    tags = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    other_records = [
        (n, generate_text(n, 30), tag, None) for n, tag in enumerate(tags * 2)
    ]
    rare_record = (-1, "これは日本語の文章です。ほかの言語とは似ていません", "ja", None)
    filtered_df = keep_languages(
        frame(spark, DOCUMENT_SCHEMA, [*other_records, rare_record])
    )
    assert rows(filtered_df.filter("doc_id < 0")) == to_multiset([rare_record])


def test_priors_are_smoothed_from_suffix_to_domain_to_host(any_scale):
    votes = (
        [("a.x.org", 0)] * 3
        + [("b.x.org", 1)] * 2
        + [("y.org", 1)] * 10
        + [("feed", 0), (None, 1)]
    )
    votes_df = frame(any_scale, "host string, vote int", votes).withColumn(
        "declared", lit("en")
    )
    prior_col = array(*[host_prior(lit(lang_id), lit(0.5)) for lang_id in (0, 1)])
    priors = dict(with_group_votes(votes_df).select("host", prior_col).collect())
    assert priors.pop(None) == [0.5, 0.5]
    p_suffix = (3 + 5 * 0.5) / (15 + 5)
    p_domain = (3 + 5 * p_suffix) / (5 + 5)
    p_host = (3 + 5 * p_domain) / (3 + 5)
    assert priors["a.x.org"] == pytest.approx([p_host, 1 - p_host])
    assert priors["feed"] == pytest.approx([3.5 / 6, 2.5 / 6]) and len(priors) == 4


def test_parses_html_and_urls(spark):
    html = lit(
        "<HTML dir=ltr LANG='pt-BR'><script>x='</p>'</script><nav>n</nav><p>a &amp; b<!-- c"
    )
    text = markup.visible_text(html)
    tag = markup.language_code(markup.markup_language(html))
    row = spark.range(1).select(text, tag).first()
    assert (row[0].split(), row[1]) == (["a", "b"], "pt")

    urls = [
        ("HTTPS://me@A.B.co.uk.:80/x.de?q",),
        ("http://10.0.0.1/",),
        ("feed7",),
        ("",),
        (None,),
    ]
    host = markup.host_name(col("url"))
    parsed_df = frame(spark, "url string", urls).select(
        host, markup.domain_name(host), markup.address_suffix(host)
    )
    assert rows(parsed_df) == to_multiset(
        [
            ("a.b.co.uk", "b.co.uk", "uk"),
            ("10.0.0.1", None, None),
            ("feed7", None, None),
        ]
        + [(None, None, None)] * 2
    )


def test_filtering_preserves_columns_and_corrects_language(any_scale):
    mislabeled = (None, generate_text(5, 80, "fr"), "de", None)
    edge_cases = [
        mislabeled,
        mislabeled,
        (None, None, None, None),
        (0, "!!!", "en", "x"),
    ]
    docs = frame(any_scale, DOCUMENT_SCHEMA, CORPUS + edge_cases).withColumns(
        {"_key": lit(1), "language": lit(2)}
    )
    expected = [r for r in CORPUS if r[2] != "de"] + [
        (None, mislabeled[1], "fr", None)
    ] * 2
    assert rows(keep_languages(docs, ["en", "fr"])) == to_multiset(
        (*r, 1, 2) for r in expected
    )


def test_filtering_handles_empty_and_untagged_input(spark):
    assert keep_languages(frame(spark, DOCUMENT_SCHEMA, [])).collect() == []
    untagged = [(1, "some words", None, "a"), (2, "", None, "a")]
    assert rows(keep_languages(frame(spark, DOCUMENT_SCHEMA, untagged))) == to_multiset(
        untagged[:1]
    )


def test_accuracy_on_held_out_labels(spark, sample_dataset):
    docs = spark.read.parquet(f"{sample_dataset}/documents.parquet")
    declared = when(col("doc_id") % 3 != 0, col("lang"))
    predictions = identify_languages(
        docs, col("text"), declared, col("source"), ["lang"]
    )
    is_correct = (col("lang") == col("language")).cast("int")
    assert (
        predictions.filter("declared IS NULL").agg(avg(is_correct)).first()[0] >= 0.98
    )


def test_corpus_languages_covers_documents_and_pages(spark, tiny_dataset):
    report = corpus_languages(spark, tiny_dataset)
    is_match = (col("kept") & (col("language") == col("declared"))).cast("int")
    *counts, match_rate = report.agg(
        count("doc_id"), count("page_id"), avg(is_match)
    ).first()
    tables = [
        spark.read.parquet(f"{tiny_dataset}/{t}.parquet")
        for t in ("documents", "pages")
    ]
    assert counts == [table.count() for table in tables] and match_rate >= 0.98
