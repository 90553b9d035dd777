"""Test corpus queries against reference SQL and on empty tables, and test each pipeline stage."""

import re
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

import corpus_pipeline
from gradewood.llm import queries, queries_sql
from gradewood.llm.scratch import Scratch
from gradewood.llm.tables import CORPUS_SCHEMAS
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import replace_words, random_words, add_conflicting_columns


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        df = add_conflicting_columns(
            create_local_df(spark, tables.get(name, []), schema)
        )
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize(
    "name", ["substring_dedup", "near_dedup", "exact_dedup", "line_dedup"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    result_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "uses_python"),
    [
        (queries.substring_dedup, True),
        (queries.lm_scoring, True),
        (queries.html_extraction, True),
        (queries.near_dedup, True),
        (queries.chat_formatting, True),
        (queries.exact_dedup, False),
        (queries.decontamination, True),
        (queries.language_id, True),
        (queries.source_mixing, False),
        (queries.line_dedup, False),
        (corpus_pipeline.run, True),
    ],
)
def test_empty_input_returns_no_rows_and_uses_scalable_plans(
    spark, empty_corpus, monkeypatch, query, uses_python
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    result_df = query(spark, empty_corpus)
    plans = "".join([*plans, get_physical_plan(result_df)])
    assert result_df.collect() == []
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert bool(re.search("Arrow|Pandas|Python", plans)) == uses_python


def test_scratch_deletes_intermediate_tables_and_keeps_results_on_error(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(intermediate_df)
        raise ZeroDivisionError
    assert result_df.count() == 3
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    # All texts are synthetic.
    clean, duplicated, leaked, long = map(
        random_words, [80, 200, 30, 100_000], range(4)
    )
    footer = "\nthis footer stands under many a text"
    texts = [
        *[
            " ".join(clean) + footer,
            " ".join(duplicated),
            " ".join(long),
            None,
            "12 + 34",
            footer,
        ],
        *[
            replace_words(duplicated, [7]),
            f"as asked {replace_words(leaked, [9, 20])}",
            "the last one" + footer,
        ],
    ]
    rows = [(n, text, "en" if n else None, None, None) for n, text in enumerate(texts)]
    rows += [rows[1], (None, "a text without an id", "en", "web", 20)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, " ".join(leaked))]
    )

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            docs_df.dtypes
            == create_local_df(spark, [], CORPUS_SCHEMAS["documents"]).dtypes
        )
        removed_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        removed_ids_by_stage.append({row.doc_id for row in removed_df.collect()})
        docs_df = add_conflicting_columns(docs_df)
    assert removed_ids_by_stage == [{3, 4}, {5}, {6}, {7}]
    first_doc = docs_df.where("doc_id = 0").first()
    assert (first_doc.text, first_doc.lang, first_doc.n_chars) == (
        " ".join(clean),
        "en",
        len(first_doc.text),
    )

    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sum(row.n_taken for row in mixed_rows) == sum(
        len(r.text.split()) for r in docs_df.collect()
    )
    assert [row.doc_id for row in mixed_rows].count(None) == 3
