"""Tests for the named queries and the corpus pipeline, using the sample tables."""

import hashlib
import shutil
import zlib
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cabcarbon.llm import queries
from cabcarbon.session import run_concurrently
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.made_up import generate_text, create_df, with_conflicting_columns

EXPECTED_SCHEMAS = {
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.document_licenses: "doc_id:bigint,licenses:array<string>",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.embedding_near_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:bool",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint",
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.simhash_near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint",
}
DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_empty_tables_return_empty_results(spark, sample_data, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def check_query(query):
        result_df = query(spark, str(tmp_path))
        assert result_df.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )
        assert result_df.collect() == []

    run_concurrently(
        spark, *(partial(check_query, query) for query in EXPECTED_SCHEMAS)
    )


def test_digests_and_sizes(spark, tmp_path):
    texts = [None, "é" * 201 + "end"]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    data_dir = str(tmp_path)
    empty_digest = sha256(b"")
    expected = [
        (1, 0, 0, 0, empty_digest, 0, False),
        (2, 405, 402, 1, sha256(b"end"), 0, True),
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)
    null_row, text_row = sorted(queries.bpe_round_trip(spark, data_dir).collect())
    assert null_row == (
        1,
        0,
        empty_digest,
        empty_digest,
    ) and text_row.decoded_sha256 == sha256(texts[1].encode())
    assert min(queries.packed_pieces(spark, data_dir).collect())[:5] == (
        1,
        0,
        0,
        1,
        0x2144DF1C,
    )
    assert min(queries.simhash_near_duplicates(spark, data_dir).collect()) == (
        1,
        "0" * 16,
        1,
    )


def test_embedding_near_duplicates_match_reference_sql(spark, sample_data, tmp_path):
    table = pq.read_table(f"{sample_data}/embeddings.parquet")
    # Truncate the vectors to four dimensions so that many become near-duplicates.
    truncated = pa.array([vector[:4] for vector in table["embedding"].to_pylist()])
    pq.write_table(
        table.set_column(1, "embedding", truncated), tmp_path / "embeddings.parquet"
    )
    result_df = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.EMBEDDING_NEAR_DUPLICATES_SQL, tmp_path)
    assert not result_df.filter("n_links > 0").isEmpty()


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(is_held_out(row.doc_id) for row in rows)
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    shutil.copyfile(f"{sample_data}/documents.parquet", tmp_path / "documents.parquet")
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    flipped = [
        {**row, "toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    score_dfs = (
        queries.toxicity_scores(spark, path) for path in (sample_data, str(tmp_path))
    )
    assert_same_rows(*(df.collect() for df in score_dfs))


@pytest.fixture
def planted(spark):
    # A synthetic toxic text, a near-duplicate, and a passage shared across documents.
    original = generate_text(1, 1500)
    passage = generate_text(2, 100)
    texts = [
        "You worthless, stupid idiot. Pathetic trash, you moron and loser.",
        *[
            original,
            f"{original} postscript",
            f"one[{passage}]two",
            f"three({passage})four",
        ],
        *[None, "", "clean"],
    ]
    texts[3:5] = [
        f"{text} {generate_text(seed, 300)}"
        for seed, text in enumerate(texts[3:5], start=3)
    ]
    rows = [
        (i, text, None, "web", text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(create_df(spark, [*rows, rows[-1]], DOCUMENTS_DDL))


def test_each_stage_processes_previous_stage_output(
    spark, sample_data, tmp_path, planted
):
    docs_df, stage_outputs = planted, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == planted.dtypes
        stage(spark, docs_df, sample_data).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    ids = [[row.doc_id for row in rows] for rows in stage_outputs.values()]
    assert ids[:3] == [[1, 2, 3, 4, 5, 6, 7, 7], [1, 3, 4, 5, 7], [1, 3, 4, 5, 7]]
    assert set(ids[3]) == set(ids[2])
    deduped_row = stage_outputs["suffix_array_dedup"][1]
    assert deduped_row.text == f"one[]two {generate_text(3, 300)}"
    assert deduped_row.n_chars == len(deduped_row.text)


def test_pipeline_removes_repeats_over_fifty_short_words(spark, sample_data):
    passage, fifty_words = (
        " ".join(f"{prefix}{i}" for i in range(n)) for prefix, n in zip("pq", (51, 50))
    )
    assert len(passage) < 400
    unchanged = [f"five {fifty_words} six", f"seven {fifty_words} eight"]
    texts = [f"one {passage} two", f"three\n{passage}\nfour", *unchanged, passage]
    rows = [(i, text, None, "web", len(text)) for i, text in enumerate(texts)]
    docs_df = create_df(spark, rows, DOCUMENTS_DDL)
    deduped_df = corpus_pipeline.without_repeated_passages(spark, docs_df, sample_data)
    expected_texts = ["one  two", "three\n\nfour", *unchanged]
    expected = [
        (i, text, None, "web", len(text)) for i, text in enumerate(expected_texts)
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_query_reports_but_keeps_repeats_over_fifty_short_words(spark, tmp_path):
    passage, fifty_words = (
        " ".join(f"{prefix}{i}" for i in range(n)) for prefix, n in zip("pq", (51, 50))
    )
    assert len(passage) < 400
    texts = [
        f"one {passage} two",
        f"three\n{passage}\nfour",
        f"five {fifty_words}",
        f"six {fifty_words}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    reported = [(len(passage), True)] * 2 + [(0, False)] * 2
    expected = [
        (i, len(text), 0, 0, sha256(text.encode()), *reported[i])
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(tmp_path)).collect(), expected
    )
