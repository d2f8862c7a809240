import json
import os
import random
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gessolake.llm.bpe import Vocabulary
from gessolake.llm.queries import token_round_trip
from gessolake.llm.transducer import (
    Transducer,
    byte_symbols,
    decode_stream,
    sufficient_lookahead,
)
from tests.llm.samples import generate_text, save, sha256, texts
from tests.support import to_multiset, frame, rows, stored

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n   ",
    "It's 2024 — they'LL pay $3.50!!'s\x1c\x85\x00",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ é ﬁ 日本語 한국어",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "👩‍👩‍👧 Ɤ՘ x̣᷸ \U00010d50",
    "a" * 20_001,
    "=" * 5_000 + "-" * 5_000,
    "".join(generate_text(1, 4_000).split()),
    generate_text(2, 30_000, "fr").replace("oi ", "oi  \n "),
]


def vocabulary_file(name="word_bpe_49k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = vocabulary_file(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def apply_merges_by_rank(symbols, merges):
    for pair in merges:
        pos = 0
        while pos < len(symbols) - 1:
            if tuple(symbols[pos : pos + 2]) == pair:
                symbols[pos : pos + 2] = ["".join(pair)]
            pos += 1
    return symbols


def test_lookahead_equals_longest_merge_chain():
    assert sufficient_lookahead([("a", "b"), ("c", "d")]) == 1
    assert sufficient_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(40))
def test_streaming_encode_matches_whole_word_bpe(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 1 + seed % 12:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    id_to_token = list(dict.fromkeys([*byte_symbols(), *tokens]))
    transducer = Transducer(
        {token: i for i, token in enumerate(id_to_token)}, merges, ""
    )
    word = "".join(rng.choices(tokens, k=1500))
    actual = [id_to_token[token_id] for token_id in transducer.encode(word.encode())]
    assert actual == apply_merges_by_rank(list(word), merges)


def test_encodes_unbounded_word_with_fixed_size_buffer(both):
    transducer = both[0].encoder.transducer
    bytes_read = count()
    tokens = list(
        islice(transducer.encode(b"thequickfox"[n % 11] for n in bytes_read), 5_000)
    )
    assert (
        next(bytes_read) - sum(map(transducer.widths.get, tokens))
        <= transducer.window + 1
    )


@given(st.lists(st.integers(0, 260)), st.integers(1, 4))
def test_chunked_decode_matches_full_decode(ids, chunk_size):
    id_to_bytes = {byte: bytes([byte]) for byte in range(256)}
    expected = bytes(i for i in ids if i < 256).decode(errors="replace")
    assert "".join(decode_stream(ids, id_to_bytes, b"", chunk_size)) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.text() | st.text(st.characters(max_codepoint=0x3000, exclude_categories=["Cn"]))
)
def test_token_ids_match_reference_tokenizer(both, text):
    [[ids]] = both[0].encoder.encode_slices([pa.array([text])])
    assert ids.tolist() == both[1].encode(text, add_special_tokens=False).ids


def test_pre_tokenization_matches_reference_for_every_bmp_character(both):
    pre_tokenizer = both[0].encoder.cutter
    reference = both[1]
    for code_point in [*range(0xD800), *range(0xE000, 0x10000)]:
        text = "a{0}\u0323! {0}{0}1".format(chr(code_point))
        normed = (
            reference.normalizer.normalize_str(text) if reference.normalizer else text
        )
        expected = [
            normed[a:b]
            for _, (a, b) in reference.pre_tokenizer.pre_tokenize_str(normed)
        ]
        assert list(pre_tokenizer.stretches(text)) == [expected], hex(code_point)


def test_column_encode_and_decode_match_reference_tokenizer(spark, both):
    vocab, reference = both
    docs = texts(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "ids", vocab.encode("text")
    )
    for row in docs.withColumn("decoded", vocab.decode("ids")).collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert not vocab.has_decoder or row.decoded == (row.text or "")
    invalid_ids_df = frame(spark, "ids array<int>", [(None,), ([None, 10**6],)])
    assert rows(invalid_ids_df.select(vocab.decode("ids"))) == to_multiset(
        [("",), ("",)]
    )
    assert texts(spark, []).select(vocab.round_trip("text")).collect() == []


def test_readable_decoding_restores_words(spark):
    result = Vocabulary(vocabulary_file()).round_trip(
        lit("Größe,\n日本語 😀"), readable=True
    )
    assert spark.range(1).select(result["decoded"]).first()[0] == "größe , 日本語 😀 "


def test_token_round_trip_digests_match_reference_tokenizer(
    spark, tiny_dataset, tmp_path
):
    records = [row[:2] for row in stored(tiny_dataset, "documents")] + [
        (None, None),
        (1, "x"),
        (1, "x"),
    ]
    reference = Tokenizer.from_file(vocabulary_file())
    expected = []
    for doc_id, text in records:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    dataset = save(tmp_path, "documents", "doc_id long, text string", records)
    assert rows(token_round_trip(spark, dataset)) == to_multiset(expected)


def test_rejects_unsupported_vocabulary_file(tmp_path):
    spec = json.loads(Path(vocabulary_file()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(tmp_path / "other.json")
