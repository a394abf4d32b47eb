"""Tests for the built-in queries and the pipeline on the sample corpus."""

import hashlib
import html
import re
import struct

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from shelftrail.llm import queries, sql
from shelftrail.llm.cli import main
from shelftrail.llm.corpus import (
    SCHEMAS,
    filter_by_document_keys,
    read_corpus_table,
    text_hash,
)
from shelftrail.llm.packing import assemble_sequences
from shelftrail.session import checkpoint_to_parquet
from tests.llm.support import (
    create_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, read_records


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, sql.HIGHEST_INNER_PRODUCTS),
        (queries.secret_report, sql.PATTERN_MATCH_COUNTS),
    ],
    ids=["nearest_embeddings", "secret_report"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    expected_counts = {
        doc["doc_id"]: len(library_ids(doc["text"]))
        for doc in read_records(sample_dir, "documents")
    }
    counts_df = queries.document_token_counts(spark, sample_dir).drop("n_bytes")
    assert_rows_equal(
        counts_df,
        [(doc_id, count, count > 512) for doc_id, count in expected_counts.items()],
    )


def test_page_main_text_matches_article_element(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        queries.page_main_texts(spark, sample_dir),
        map(build_expected_row, read_records(sample_dir, "pages")),
    )


@pytest.mark.parametrize(
    "query, table, is_right, least",
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.93),
        (queries.language_predictions, "documents", "lang_pred = lang", 0.98),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy(spark, data_root, query, table, is_right, least):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_anti_join_matches_documents_on_id_and_text_hash(spark, max_broadcast):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, None), (2, "a")]
    )
    keys_df = create_documents_df(spark, [(1, "a"), (None, None)]).select(
        "doc_id", text_hash().alias("text_hash")
    )
    unmatched_df = filter_by_document_keys(docs_df, keys_df, "anti", max_broadcast)
    assert_rows_equal(
        unmatched_df.select("doc_id", "text"), [(1, "b"), (None, "a"), (2, "a")]
    )


def write_corpus(spark, data_dir, docs, benchmark_items):
    records = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in docs
    ]
    with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], records)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, SCHEMAS["benchmark"], benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The token is a fake test value.
    text_with_secret = f'{generate_text(4, 50)} token = "n0t-a-real-one"'
    docs = [
        (1, generate_text(1, 300)),
        (2, generate_text(1, 300).lower()),
        (3, f"{generate_text(3, 40)} {generate_text(0, 20)}"),
        (4, text_with_secret),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*docs, (5, "1 2"), *make_edge_case_documents()],
        [(1, generate_text(0, 20))],
    )
    current_df = read_corpus_table(spark, data_dir, "documents")
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            current_df := checkpoint_to_parquet(
                stage(spark, current_df, data_dir), name
            )
        )

    ids_by_stage = [
        sorted({row.doc_id for row in df.filter("doc_id < 900").collect()})
        for df in stage_dfs
    ]
    assert ids_by_stage == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4], [1, 4]]
    assert all(
        df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs[:-1]
    )
    masked_text = text_with_secret.replace("n0t-a-real-one", "[SECRET]")
    assert_rows_equal(
        stage_dfs[3].filter("doc_id = 4").select("text", "n_chars"),
        [(masked_text, len(masked_text))],
    )
    assert current_df.agg(F.sum("length")).first()[0] == sum(
        len(library_ids(row.text)) + 1 for row in stage_dfs[3].collect()
    )


def test_interrupted_pipeline_resumes_and_outputs_training_token_ids(
    spark, tmp_path, monkeypatch
):
    # The token is a fake test value.
    data_dir = write_corpus(
        spark, tmp_path, [(1, f"{generate_text(1, 50)} token=n0t-a-real-one")], []
    )
    *cleaning_stages, packing_stage = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*cleaning_stages, (packing_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in cleaning_stages), packing_stage],
    )
    [sequence] = assemble_sequences(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    ).collect()
    expected = [*library_ids(f"{generate_text(1, 50)} token=[SECRET]"), 2]
    assert bytes(sequence.ids) == struct.pack(f"<{len(expected)}I", *expected)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_cli_runs_queries(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(1, "Released under the MIT License."), (2, None)], []
    )
    main(["license_report", "--data", data_dir, "--output", f"{tmp_path}/out"], spark)
    main(
        ["simhash_components", "--data", data_dir, "--output", f"{tmp_path}/out"], spark
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/license_report").select("licenses"),
        [("MIT",), ("",)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/simhash_components").filter("doc_id = 2"),
        [(2, 16 * "0", 2)],
    )


def test_secret_report_hashes_pattern_matches_and_lists_all_spans(spark, tmp_path):
    # The credentials are fake test values.
    data_dir = write_corpus(
        spark, tmp_path, [(1, f"pwd='f4ke!' 😀 token={24 * 'a'}"), (2, None)], []
    )
    matches = "assign:14:44,hex:20:44"
    expected = [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(matches.encode()).hexdigest(),
            f"literal:5:10,{matches}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert_rows_equal(queries.secret_report(spark, data_dir), expected)


def test_secret_report_locates_and_orders_assignments_by_full_match(spark, tmp_path):
    # The credentials are fake test values.
    texts = [
        f"""é {{"db_PassWord" : 'f4ke-1', "token": "short"}} apikey=AKIA{16 * "Z"}""",
        'pwd = "token=f4ke-1"',
        "secret=token=f4ke-1",
    ]

    def hash_matches(matches):
        return hashlib.sha256(matches.encode()).hexdigest()

    password_span = "assign:7:26"
    key_spans = "assign:47:74,access:54:74"
    expected = [
        (
            0,
            2,
            1,
            0,
            hash_matches(f"{password_span},{key_spans}"),
            f"{password_span},literal:39:44,{key_spans}",
        ),
        (1, 1, 0, 0, hash_matches("assign:7:19"), "assign:7:19,literal:7:19"),
        (2, 1, 0, 0, hash_matches("assign:0:19"), "assign:0:19"),
    ]
    assert_rows_equal(
        queries.secret_report(
            spark, write_corpus(spark, tmp_path, enumerate(texts), [])
        ),
        expected,
    )
