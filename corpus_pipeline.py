"""Five-stage pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET TARGET

Each stage consumes the previous stage's output. Results are materialised as Parquet in the shared
directory, so losing an executor only reruns tasks of the current stage. Every stage except the last
preserves its input columns, including any extra ones, and every stage returns an empty DataFrame
for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gessolake import build_session
from gessolake.llm.bpe import Vocabulary
from gessolake.llm.corpus import read_table
from gessolake.llm.digest_index import drop_exact_copies
from gessolake.llm.languages import keep_languages
from gessolake.llm.mixing import mix_sources
from gessolake.llm.near_duplicates import drop_near_duplicates
from gessolake.workspace import materialise, releasing_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Correct ``lang`` and drop documents whose language can't be identified.

    Texts that are null, empty, contain no letters or consist of random letters are dropped. A
    language is kept even if no row declares it. A null ``lang`` or ``source`` just provides no
    signal, long texts are not truncated, and duplicate rows are kept or dropped together.
    """
    return keep_languages(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and long texts are hashed in full. Null ids have the lowest
    priority, and identical rows are reduced to one.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null text is treated as empty, and long texts are aligned in full. Null ids sort first, and
    identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling oversized ones to their temperature-scaled share.

    Null counts as a separate source. Every row counts once, even if duplicated, empty or very long.
    """
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the ``decoded`` text a model sees.

    Null or empty text yields no tokens, long texts are not truncated, and duplicate rows are kept.
    Existing columns with those three names are overwritten.
    """
    tokenised = Vocabulary().round_trip("text", readable=True)
    ids = tokenised["ids"]
    token_columns = {
        "token_ids": ids,
        "n_tokens": size(ids),
        "decoded": tokenised["decoded"],
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialised final result."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
