from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from nephra.llm import bpe, chunks, queries
from nephra.llm.chunks import ChunkEncoder, load_library_encoder, read_tokenizer
from nephra.llm.tables import tokenizer_path
from nephra.llm.token_counts import (
    EDITS_SCHEMA,
    apply_edits,
    count_tokens,
    apply_edits_in_place,
    build_trees,
)
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    make_dataframe,
    generate_text,
    stored,
    write_corpus,
)


def generate_edge_case_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_merges_apply_by_rank_then_position_and_skip_stale_pairs():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([], merges) == []


def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer_file):
    rng = random.Random(9)
    unicode_sample = "".join(
        chr(code) for code in range(1, 0x30000, 7) if not 0xD800 <= code < 0xE000
    )
    texts = [
        None,
        "",
        "ab" * 50_000,
        unicode_sample,
        *(generate_edge_case_text(rng, 40) for _ in range(1500)),
    ]
    docs_df = make_dataframe(spark, "documents", list(enumerate(texts)))
    rows = (
        bpe.decode(bpe.encode(docs_df, tokenizer_file), tokenizer_file)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_token_ids(tokenizer_file, texts)
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == Tokenizer.from_file(
        tokenizer_file
    ).decode_batch(expected, False)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    input_rows = [(0, None), (1, [64, None, 99_999, -1, 65]), (2, [127])]
    decoded_df = bpe.decode(
        spark.createDataFrame(input_rows, "n int, ids array<int>"),
        tokenizer_path(queries.BYTE_TOKENIZER),
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == ["", "ab", "�"]


def test_digests_match_reference_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = {}
    for row in stored(tiny_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected[row["doc_id"]] = (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
    assert {
        row.doc_id: row[1:] for row in queries.token_digests(spark, tiny_dir).collect()
    } == expected


def test_rejects_tokenizer_incompatible_with_chunked_encoding(tmp_path):
    spec = json.loads(
        Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        read_tokenizer(str(tmp_path / "other.json"))


def test_full_cache_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 2000)
    rng = random.Random(10)
    encoder = load_library_encoder(tokenizer_file)
    texts = [
        generate_edge_case_text(rng, 3000) + generate_text(rng, 200, "cc")
        for _ in range(20)
    ]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(tokenizer_file, texts)


def test_counts_remain_exact_after_random_edits(tokenizer_file):
    rng = random.Random(11)
    encoder = load_library_encoder(tokenizer_file)
    texts = ["", *(generate_edge_case_text(rng, 400) for _ in range(60))]
    trees = build_trees(pa.array(texts), encoder)
    for _ in range(12):
        edits, expected = [[] for _ in texts], list(texts)
        for index in rng.choices(range(len(texts)), k=200):
            start = rng.randint(0, len(expected[index]))
            deleted = rng.choice([0, 1, 2, 30, 400])
            inserted = generate_edge_case_text(rng, rng.choice([1, 3, 900]))
            edits[index].append(
                {"start": start, "deleted": deleted, "inserted": inserted}
            )
            expected[index] = (
                expected[index][:start] + inserted + expected[index][start + deleted :]
            )
        apply_edits_in_place(texts, trees, edits, encoder)
        assert texts == expected
        assert [tree.chars[1] for tree in trees] == list(map(len, texts))
        assert [tree.tokens[1] for tree in trees] == list(
            map(len, reference_token_ids(tokenizer_file, texts))
        )


def test_edit_reencodes_only_nearby_chunks():
    encoded_chunks = []

    def fake_encode(text_chunks: list[str]) -> list[list[int]]:
        encoded_chunks.extend(text_chunks)
        return [[0]] * len(text_chunks)

    texts = [" ".join(f"w{n}" for n in range(200_000))]
    trees = build_trees(pa.array(texts), ChunkEncoder(fake_encode))
    encoded_chunks.clear()
    apply_edits_in_place(
        texts,
        trees,
        [[{"start": 700_001, "deleted": 0, "inserted": " x"}]],
        ChunkEncoder(fake_encode),
    )
    assert trees[0].tokens[1] == 200_001
    assert 0 < len(encoded_chunks) < 30


def test_repeated_edits_to_one_text_bypass_cache(tokenizer_file, monkeypatch):
    encoder = load_library_encoder(tokenizer_file)
    texts = [" ".join(f"w{n}" for n in range(30_000))]
    trees = build_trees(pa.array(texts), encoder)
    monkeypatch.setattr(
        encoder, "_through_cache", lambda _: pytest.fail("the cache was searched")
    )
    apply_edits_in_place(
        texts,
        trees,
        [[{"start": 311 * n, "deleted": 2, "inserted": "é "} for n in range(500)]],
        encoder,
    )
    assert trees[0].tokens[1] == len(reference_token_ids(tokenizer_file, texts)[0])
    assert encoder.encode(pa.array([""]))[1].tolist() == [0, 0]


def test_persisted_trees_handle_edge_case_edits(spark, tmp_path):
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    cases = [
        (None, [(0, 5, "new text")], "new text"),
        ("one two", None, "one two"),
        (
            "one two",
            [None, (None, 1, "x"), (3, None, "!"), (3, 0, "?"), (-4, 1, None)],
            "ne?! two",
        ),
        ("one two", [(99, 99, " three")], "one two three"),
        ("one two", [(0, 99, "")], ""),
    ]
    docs_df = spark.createDataFrame(
        cases * 2, f"text string, edits {EDITS_SCHEMA}, expected string"
    )
    count_tokens(docs_df.withColumn("tree", lit(1)), tokenizer_file).write.parquet(
        str(tmp_path / "trees")
    )
    counts_df = spark.read.parquet(str(tmp_path / "trees"))
    for input_df in (
        counts_df,
        counts_df.withColumn("tree", when(lit(False), col("tree"))),
        docs_df,
    ):
        rows = apply_edits(input_df, tokenizer_file).collect()
        expected = [row.expected for row in rows]
        assert len(rows) == 10 and [row.text for row in rows] == expected
        assert [row.n_tokens for row in rows] == list(
            map(len, reference_token_ids(tokenizer_file, expected))
        )
        assert [row.token_change for row in rows if not row.expected] == [-2, -2]
    assert (
        apply_edits(
            count_tokens(docs_df.limit(0), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_handles_duplicates_column_collisions_and_empty_tables(spark, tmp_path):
    docs_df = make_dataframe(spark, "documents", [(None, "a b")] * 2).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    rows = bpe.round_trip(docs_df, tokenizer_path(queries.BYTE_TOKENIZER)).collect()
    assert [(row.ids, row.decoded) for row in rows] == [([64, 275], "a b")] * 2
    assert queries.token_digests(spark, write_corpus(tmp_path)).collect() == []
