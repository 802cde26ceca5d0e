"""Test the pipeline on a synthetic corpus that exercises every filtering stage."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from jobgauge.sources.scratch import materialize
from tests.llm.corpus import BLANK_ROWS, assert_passed_through, documents, random_words


def write_folder(spark, data_dir, rows: list[tuple], items: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = documents(spark, items).selectExpr("doc_id AS item_id", "text")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 90, 10**9)) for _ in range(12)]
    item = " ".join(random_words(rng, 20, 10**9))
    clean_rows = [
        (n, text, "en", ["a", "b", None][n % 3]) for n, text in enumerate(texts[:9])
    ]
    rows = [
        *clean_rows,
        (None, texts[9]),
        (10, f"{texts[10]}\n{texts[0]}"),
        *BLANK_ROWS,
        (20, texts[1].replace(" ", " | ")),
        (21, texts[2].upper()),
        # A duplicate with different line breaks is not caught by line deduplication.
        (22, "\n".join(" ".join(texts[3].split()[n : n + 30]) for n in (0, 30, 60))),
        clean_rows[4],
        (23, f"{texts[11]} {item}"),
    ]
    data_dir = write_folder(spark, tmp_path, rows, [(1, item)])
    removed_ids_by_stage = [[20, *(row[0] for row in BLANK_ROWS)], [21], [22, 4], [23]]

    docs_df, expected_ids = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ), Counter(row[0] for row in rows)
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids -= Counter(removed_ids)
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids
        assert_passed_through(docs_df)
    assert docs_df.where("doc_id = 10").first()[1:5] == (
        texts[10],
        None,
        None,
        len(texts[10]),
    )

    blocks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sum(block.n_words for block in blocks) == 1.5 * 11 * 90
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(expected_ids)


def test_output_excludes_partially_deduplicated_leaks_and_short_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    question, answer, short_text, *texts = (
        " ".join(random_words(rng, length, 10**9))
        for length in (10, 25, 49, 90, 90, 90, 60_000)
    )
    rows = [
        (1, f"{texts[0]}\n{question}"),
        (2, f"{texts[1]}\n{question}\n{answer}"),
        (3, f"{texts[0]}\n{short_text}"),
        *enumerate(texts[2:], start=4),
    ]
    data_dir = write_folder(spark, tmp_path, rows, [(1, f"{question}\n{answer}")])
    blocks = corpus_pipeline.run(spark, data_dir).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == {1, 4, 5}


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).collect()
        == []
    )


class TestWithShuffledJoins:
    @pytest.mark.parametrize("stage", ["near_duplicates", "source_mixing"])
    def test_final_join_shuffles_each_side_by_key_once(self, spark_at_scale, stage):
        docs_df = documents(
            spark_at_scale, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h")]
        )
        result_df = dict(corpus_pipeline.STAGES)[stage](spark_at_scale, docs_df, "")
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(cast(" not in plan
        assert (
            len(re.findall(r"hashpartitioning\((?:key|_[0-9a-f]{32})#\d+, \d+\)", plan))
            == 2
        )
