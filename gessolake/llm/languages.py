"""Bayesian language identification that combines the text with its source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model (see ``trigram_model``) is fitted on all rows and covers every declared language.
Each row then votes for the language predicted from its text alone. Votes grouped by declared
language estimate how reliable each declaration is. Votes grouped by address give a hierarchical
prior: a host is smoothed towards its domain, the domain towards its suffix (``.de``), and the
suffix towards the corpus. The likelihood dominates for long texts, while short texts rely more on
their site's prior.

Texts are scanned twice and never shuffled. Vote maps are sparse: they omit languages with no votes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from gessolake.functions.columns import coalesce_zero, unique_column_name
from gessolake.llm.corpus import (
    typed_literal,
    to_valid_utf8,
    document_key,
    let,
    unpack_row,
)
from gessolake.llm.markup import address_suffix, domain_name, host_name, language_code
from gessolake.llm.trigram_model import (
    MISCELLANEOUS,
    PAGE_COUNTS,
    UNDETERMINED,
    fit_trigram_model,
)
from gessolake.operators.skew import lookup_join
from gessolake.session import run_concurrently
from gessolake.workspace import materialise

LETTER = r"\p{L}"
LANGUAGE_COLUMNS = ["declared", "host", "text_language", "language", "confidence"]

# Smoothing pseudo-counts: the weight of each prior, in votes and declarations respectively.
HOST_SMOOTHING, DECLARED_SMOOTHING = 5.0, 10.0

# Prior probability that a declared language is correct.
DECLARED_TRUST = 0.9

HOST_LEVELS = ["suffix", "domain", "host"]


def identify_languages(
    df: DataFrame,
    text: Column,
    declared: Column,
    address: Column,
    keep_cols: Sequence[Column | str],
    *,
    page_counts: int = PAGE_COUNTS,
) -> DataFrame:
    """Return ``keep_cols``, the most likely ``language`` and its ``confidence`` for each row.

    ``declared`` is a language tag, and ``address`` is a URL or source name. The evidence is also
    returned as ``declared``, ``host`` and ``text_language``. Output columns overwrite any
    ``keep_cols`` of the same name.

    Text in a language that is rarely or never declared is labelled ``mis``. Random letters are
    labelled ``und``. Text with no letters, including null or empty text, is ``und`` with
    confidence 0.

    Null or unparseable tags and addresses are ignored. Long texts are never truncated, and
    duplicate rows each get a vote. Ties go to the language with more declared text, then to the
    first alphabetically. Empty input gives empty output. ``page_counts`` limits memory usage and
    does not affect the result.
    """
    rows = df.select(
        struct(*keep_cols).alias("row"),
        to_valid_utf8(text).alias("text"),
        language_code(declared).alias("declared"),
        host_name(address).alias("host"),
    )
    model = fit_trigram_model(rows, page_counts)
    n_languages = len(model.languages)
    codes = typed_literal(model.languages, "array<string>")
    vote = when(col("text").rlike(LETTER), _best_language_index(col("fits.fit")))
    evidence = materialise(model.with_fits(rows).withColumn("vote", vote).drop("text"))

    counts = (
        evidence.dropna(subset="vote")
        .groupBy("vote")
        .agg(count("*"), count("declared"))
    )
    votes, declarations = [0] * n_languages, [0] * n_languages
    for index, n_votes, n_declarations in counts.take(n_languages):
        votes[index], declarations[index] = n_votes, n_declarations
    total_votes = sum(votes)
    votes, declarations = typed_literal(votes, "array<bigint>"), typed_literal(
        declarations, "array<bigint>"
    )

    def score(candidate: Column, best_fit: Column) -> Column:
        index = candidate["no"]
        is_declared = (codes[index] == col("declared")).cast("double")
        declared_prior = (
            DECLARED_TRUST * is_declared + (1 - DECLARED_TRUST) / n_languages
        )
        p_declared = _votes("declared", index) + DECLARED_SMOOTHING * declared_prior
        p_declared = coalesce(
            p_declared / (declarations[index] + DECLARED_SMOOTHING), lit(1.0)
        )
        prior = host_prior(index, (votes[index] + 1 / n_languages) / (total_votes + 1))
        return exp(candidate["fit"] - best_fit) * p_declared * prior

    max_fit = array_max("fits.fit")
    weights = let(
        max_fit, lambda best_fit: transform("fits", lambda fit: score(fit, best_fit))
    )
    total_weight = aggregate("weights", lit(0.0), lambda acc, x: acc + x)
    has_letters = col("vote").isNotNull()
    predictions = {
        "text_language": coalesce(codes[col("vote")], lit(UNDETERMINED)),
        "language": when(
            has_letters, codes[_best_language_index(col("weights"))]
        ).otherwise(UNDETERMINED),
        "confidence": when(has_letters, array_max("weights") / total_weight).otherwise(
            0.0
        ),
    }
    scored = (
        with_group_votes(evidence)
        .withColumn("weights", weights)
        .withColumns(predictions)
    )
    return unpack_row(scored, LANGUAGE_COLUMNS)


def is_accepted(
    allowed: Sequence[str] | None = None, min_confidence: float = 0.5
) -> Column:
    """Check that an ``identify_languages`` row has an allowed language and enough confidence.

    If ``allowed`` is None, any language except ``und`` is allowed.
    """
    language = col("language")
    is_allowed = (
        language != UNDETERMINED if allowed is None else language.isin(list(allowed))
    )
    return is_allowed & (col("confidence") >= min_confidence)


def keep_languages(
    docs: DataFrame, allowed: Sequence[str] | None = None, min_confidence: float = 0.5
) -> DataFrame:
    """Filter to rows that pass ``is_accepted`` and set ``lang`` to the identified language.

    ``lang`` is used as the declared language and ``source`` as the host. Rows identified as ``mis``
    keep their original ``lang``. Only predictions that drop or update a row are joined back, so
    texts aren't shuffled as long as those changes are small enough to broadcast.
    """
    key = struct(document_key().alias("document"), "lang", "source")
    scored = identify_languages(
        docs, *map(col, ["text", "lang", "source"]), [key.alias("key")]
    )
    accepted = is_accepted(allowed, min_confidence)
    old_lang = col("key.lang")
    new_lang = when(col("language") == MISCELLANEOUS, old_lang).otherwise(
        col("language")
    )
    key_col, change_col = (
        unique_column_name(name, docs.columns) for name in ("_key", "_verdict")
    )
    changes = scored.filter(~accepted | ~old_lang.eqNullSafe(new_lang)).select(
        col("key").alias(key_col),
        struct(accepted.alias("stays"), new_lang.alias("lang")).alias(change_col),
    )
    return (
        lookup_join(
            docs.withColumn(key_col, key),
            materialise(changes.distinct()),
            key_col,
            "left",
        )
        .filter(coalesce(col(change_col)["stays"], lit(True)))
        .withColumn("lang", coalesce(col(change_col)["lang"], "lang"))
        .drop(key_col, change_col)
    )


def with_group_votes(evidence: DataFrame) -> DataFrame:
    """Add vote counts aggregated separately by ``declared``, ``host``, domain and suffix."""
    parent_cols = {
        "suffix": address_suffix(col("host")),
        "domain": domain_name(col("host")),
    }
    counts = evidence.dropna(subset="vote").groupBy("declared", "host", "vote").count()
    counts, group_cols = materialise(counts.withColumns(parent_cols)), [
        "declared",
        *HOST_LEVELS,
    ]

    def count_votes(group_col: str) -> DataFrame:
        sums = (
            counts.dropna(subset=group_col)
            .groupBy(group_col, "vote")
            .agg(F.sum("count").alias("n"))
        )
        by_language = map_from_entries(collect_list(struct("vote", "n")))
        totals = by_language.alias(f"{group_col}_votes"), F.sum("n").alias(
            f"{group_col}_voters"
        )
        return materialise(sums.groupBy(group_col).agg(*totals))

    lookups = run_concurrently(
        evidence.sparkSession, [partial(count_votes, c) for c in group_cols]
    )
    result_df = base_df = evidence.withColumns(parent_cols)
    for group_col, votes in zip(group_cols, lookups, strict=True):
        result_df = lookup_join(result_df, votes, group_col, "left", profile=base_df)
    return result_df


def host_prior(language: Column, global_prior: Column) -> Column:
    """Update a language's ``global_prior`` with the suffix, domain and host votes, in order."""
    prior = global_prior
    for level in HOST_LEVELS:
        total_votes = coalesce_zero(f"{level}_voters")
        prior = (_votes(level, language) + HOST_SMOOTHING * prior) / (
            total_votes + HOST_SMOOTHING
        )
    return prior


def _votes(group_col: str, language: Column) -> Column:
    return coalesce_zero(try_element_at(f"{group_col}_votes", language))


def _best_language_index(scores: Column) -> Column:
    """Return the language index of the top-scoring entry in ``fits``, taking the first on ties."""
    return element_at("fits", array_position(scores, array_max(scores)).cast("int"))[
        "no"
    ]
