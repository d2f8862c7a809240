"""Synthetic documents and shared helpers for the LLM tests."""

import hashlib
import random
import tracemalloc
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import arrow_table, frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables used to generate the words of each synthetic language.
SYLLABLES = {
    "en": "th he in er an ing ly sh wh ed ea ou".split(),
    "de": "sch ung keit ein pf tz ach ü ß ver ge lich".split(),
    "fr": "eau oi é ç eux que elle ier è aux ment vi".split(),
}


def words(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, lang="en"):
    return " ".join(words(seed, num_words, lang))


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, insertions and deletions applied."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        new_tokens = [f"x{rng.random()}"]
        tokens[pos : pos + 1] = rng.choice([new_tokens, [], new_tokens + [tokens[pos]]])
    return " ".join(tokens)


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    offsets = np.arange(len(b) + 1)
    b = np.array(b)
    for word in a:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def texts(spark, records):
    return frame(spark, "doc_id long, text string", list(records))


def save(directory, table_name, schema, records):
    pq.write_table(
        arrow_table(StructType.fromDDL(schema), records),
        Path(directory, f"{table_name}.parquet"),
    )
    return str(directory)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@contextmanager
def peak_memory():
    """Yield a function that returns peak Python and NumPy memory usage in the block, in bytes."""
    tracemalloc.start()
    try:
        yield lambda: tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
