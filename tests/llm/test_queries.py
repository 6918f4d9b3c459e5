"""Tests for the corpus queries on the smallest provided dataset."""

import html
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickmill.llm import queries, statements
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpora import words_of
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.test_simhash import expected_rows


@pytest.fixture(scope="module")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def read(data_dir):
    def read_mapping(table_name, key_col, value_col):
        columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
        return dict(zip(columns[key_col], columns[value_col]))

    return read_mapping


@pytest.fixture(scope="module")
def texts(read):
    return read("documents", "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_matches_sql(df, sql, input_dir):
    conn = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    assert_same_table(df.toArrow(), conn.sql(sql).to_arrow_table())


def test_embedding_duplicates_matches_sql(spark, read, tmp_path):
    embeddings = np.array(list(read("embeddings", "vec_id", "embedding").values()))
    noisy = embeddings[np.arange(200) % 20] + np.random.default_rng(0).normal(
        0, 0.05, (200, embeddings.shape[1])
    )
    vectors = [
        *embeddings.tolist(),
        *noisy.tolist(),
        embeddings[0].tolist(),
        None,
        [0.0],
        [None],
        [math.nan],
    ]
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, statements.EMBEDDING_COMPONENTS_SQL, tmp_path)


def test_benchmark_overlap_matches_sql(spark, data_dir):
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result_df, statements.BENCHMARK_OVERLAP_SQL, data_dir)


def test_class_bigram_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    tokens_by_doc = {doc_id: [*words_of(text), " "] for doc_id, text in texts.items()}
    counts = Counter(
        t
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 10)
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            assign_fold(doc_id, 10) == 0,
            len(tokens),
            num_known,
            counts.total(),
            base_score,
        )

    rows = queries.class_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        map(build_expected_row, tokens_by_doc, tokens_by_doc.values()),
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_simhash_duplicates_matches_brute_force(spark, data_dir, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", root)
        for doc_id, fingerprint, root in expected_rows(texts.items())
    ]
    assert sorted(queries.simhash_duplicates(spark, data_dir).collect()) == expected


def test_predicts_language_of_held_out_documents(spark, data_dir, read):
    languages = read("documents", "doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(languages)
    ]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )


def test_predicts_quality_of_held_out_documents(spark, data_dir, read, texts):
    labels = read("labels", "doc_id", "quality")
    rows = queries.document_quality(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(texts)
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.9


def test_page_texts_extracts_text_blocks_from_article_element(spark, data_dir, read):
    html_by_page = read("pages", "page_id", "html")
    rows = queries.page_texts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(html_by_page)
    for row in rows:
        content = re.search(
            "<article>(.*)</article>", html_by_page[row.page_id], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", content)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_packed_piece_checksums_match_token_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = queries.packed_pieces(spark, data_dir).collect()
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id], "<u4")[row.start :][: row.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= math.ceil(total_tokens / 2048) + 2


def test_detects_licenses_from_notices(spark, data_dir, texts):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
    }
    markers["LicenseRef-All-Rights-Reserved"] = "rights reserved"
    actual = dict(
        queries.document_licenses(spark, data_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    assert any(actual.values())
    assert actual == {
        doc_id: ",".join(sorted(name for name in markers if markers[name] in text))
        for doc_id, text in texts.items()
    }


def test_reply_threads_preserves_order_of_turns_without_quotes(spark, data_dir):
    turns = (
        pq.read_table(f"{data_dir}/conversations.parquet").sort_by("turn").to_pandas()
    )
    actual = dict(
        queries.reply_threads(spark, data_dir).select("conv_id", "turns").collect()
    )
    assert actual == turns.groupby("conv_id").turn.agg(list).to_dict()
