"""Queries that apply the corpus operators to the full tables of a stored dataset.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``doc_id``,
``toxic`` and ``quality`` for some documents, ``pages`` has ``page_id``, ``url`` and ``html``, and
``embeddings`` has ``vec_id`` and ``embedding``. Where an operator outputs text or tokens, these
queries return their digests. See each operator's docstring for how it handles nulls, duplicates and
other edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    transform,
    unhex,
)

from gessolake.llm.bpe import Vocabulary
from gessolake.llm.corpus import typed_literal, read_table, spread, text_or_empty
from gessolake.llm.digest_index import find_exact_copies
from gessolake.llm.filter_audit import audit_orders, with_duplicate_flag
from gessolake.llm.jaccard_join import JaccardConfig, jaccard_components
from gessolake.llm.labelers import ENTITY_TYPES
from gessolake.llm.languages import identify_languages, is_accepted
from gessolake.llm.markup import markup_language, visible_text
from gessolake.llm.mixing import Weights, schedule
from gessolake.llm.near_duplicates import near_duplicate_classes
from gessolake.llm.passages import remove_repeated_passages
from gessolake.llm.personal_data import fit_span_classifier
from gessolake.llm.sharding import shard_rows
from gessolake.llm.toxicity import fit_toxicity
from gessolake.llm.whitening import fit_whitening, identity_error, quantise
from gessolake.operators.skew import lookup_join
from gessolake.workspace import materialise

# Bytes per record in a shard, excluding its text.
RECORD_OVERHEAD = 8

WORD = r"[^\x20\x09-\x0D]+"


def exact_copies(
    spark: SparkSession, dataset: str, *, index: str | None = None
) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring ASCII case.

    Pass the same ``index`` directory to every run to deduplicate against all earlier datasets.
    """
    docs = read_table(spark, dataset, "documents")
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    flagged = find_exact_copies(docs, index)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def shuffled_shards(
    spark: SparkSession, dataset: str, *, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle balanced by row count."""
    sharded = shard_rows(read_table(spark, dataset, "documents"), shards, seed=seed)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, dataset: str, *, weights: Weights | None = None
) -> DataFrame:
    """Return each document's position in the mix, downweighting the largest sources by default."""
    docs = read_table(spark, dataset, "documents").select("doc_id", "source")
    return schedule(docs, weights, order=col("doc_id"))


def toxicity_scores(
    spark: SparkSession, dataset: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the ids from training.

    The remaining labels provide the positive examples and the class prior. No document is ever
    used as a labelled negative.
    """
    docs = read_table(spark, dataset, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, dataset, "labels").filter(
        (fold != 1) & col("toxic").isNotNull()
    )
    labels = labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("is_toxic"))
    n_toxic, n_labelled = labels.agg(count_if("is_toxic"), count("*")).first()
    model = fit_toxicity(
        docs, labels.filter("is_toxic"), prior=(n_toxic + 0.5) / (n_labelled + 1)
    )
    scored = spread(docs).select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def token_round_trip(
    spark: SparkSession, dataset: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = spread(read_table(spark, dataset, "documents"))
    encoded = docs.select(
        "doc_id", Vocabulary(vocabulary).round_trip("text").alias("coded")
    )
    ids = col("coded.ids")
    return encoded.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def corpus_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Identify the language of every document (by ``doc_id``) and web page (by ``page_id``).

    Pages use the language declared in their markup and their URL as hints. Documents use ``lang``
    and ``source`` instead.
    """
    docs = read_table(spark, dataset, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    pages = read_table(spark, dataset, "pages").select(
        "page_id",
        visible_text("html").alias("text"),
        markup_language("html").alias("lang"),
        col("url").alias("source"),
    )
    combined = docs.unionByName(pages, allowMissingColumns=True)
    detected = identify_languages(
        combined, *map(col, ["text", "lang", "source"]), ["doc_id", "page_id"]
    )
    return detected.withColumn("kept", is_accepted())


def repeated_passages(
    spark: SparkSession, dataset: str, *, window: int = 20
) -> DataFrame:
    """Count the words passage deduplication removes per document and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, dataset, "documents"), window
    )
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def personal_data_spans(spark: SparkSession, dataset: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts for ``certain`` types."""
    docs = spread(read_table(spark, dataset, "documents"))
    detected = docs.select("doc_id", fit_span_classifier(docs).spans().alias("found"))

    def count_spans(kind: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return detected.select(
        "doc_id",
        *[
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in ENTITY_TYPES
            if kind.certain
        ],
        sha2(format_spans(F.filter("found", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def near_copies(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicate_classes(read_table(spark, dataset, "documents")).drop(
        "text_hash"
    )


def whitened_embeddings(
    spark: SparkSession,
    dataset: str,
    *,
    components: int = 8,
    scale: float = 1024,
    offset: int = 100_000,
) -> DataFrame:
    """Quantise and whiten each valid embedding, returning one row per leading component.

    ``n`` is the number of fitted vectors, ``deviation`` is the vector's exact squared distance from
    their mean times ``n`` squared, and ``explained`` is the component's explained variance ratio.
    ``identity_error`` measures how far the output's covariance is from the identity matrix.
    """
    embeddings = read_table(spark, dataset, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", scale, offset).alias("x")
    )
    vectors = materialise(vectors)
    model = fit_whitening(vectors, "x")
    whitened = materialise(
        vectors.filter(model.covers("x")).select(
            "vec_id",
            model.deviation("x").alias("deviation"),
            model.apply("x", components).alias("y"),
        )
    )
    variance_ratios = typed_literal(
        model.explained()[:components].tolist(), "array<double>"
    )
    return whitened.select("*", posexplode("y").alias("no", "whitened")).select(
        "vec_id",
        (col("no") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        variance_ratios[col("no")].alias("explained"),
        lit(identity_error(whitened, "y")).alias("identity_error"),
    )


def shingle_components(
    spark: SparkSession, dataset: str, *, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Return each document's shingle count and the lowest id in its Jaccard connected component."""
    docs = read_table(spark, dataset, "documents")
    return jaccard_components(docs, JaccardConfig(shingle_words, percent))


def filter_interactions(spark: SparkSession, dataset: str) -> DataFrame:
    """Report what five common filters remove per language, at each step of every filter ordering.

    A document fails A with under 100 words, B if under 80% of them are distinct, C if over 10% of
    its characters are ASCII uppercase, D with any of ``#$%&*|``, and E if a smaller id has the
    same text. ``good_lost`` and ``toxic_lost`` count removed documents with at least one positive
    ``quality`` or ``toxic`` label, respectively.
    """
    text = text_or_empty()
    docs = spread(
        read_table(spark, dataset, "documents").select("doc_id", "lang", "text")
    )
    n_words, n_distinct = (
        size(w).cast("long") for w in ("words", array_distinct("words"))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    filter_results = docs.withColumn(
        "words", regexp_extract_all(text, lit(WORD), 0)
    ).select(
        "doc_id",
        "lang",
        (n_words < 100).alias("A"),
        (100 * n_distinct < 80 * n_words).alias("B"),
        (10 * n_uppercase > length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    labels = read_table(spark, dataset, "labels").groupBy("doc_id")
    labels = labels.agg(
        *[F.max(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    )
    filter_results = materialise(filter_results)
    flagged = with_duplicate_flag(filter_results, "digest", "E").drop("digest")
    return audit_orders(
        lookup_join(flagged, labels, "doc_id", "left", profile=filter_results),
        {name: col(name) for name in "ABCDE"},
        part=col("lang"),
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    ).drop("filter")
