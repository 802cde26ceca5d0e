"""Test the predefined queries on the sample corpus."""

import hashlib
import os
import re
import struct
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from tiktoken import Encoding
from tokenizers import Tokenizer

from jobgauge.definitions import load_definition
from jobgauge.llm import queries
from jobgauge.llm.byte_bpe import SPLIT_PATTERN
from jobgauge.llm.piece_model import read_ranks
from tests.comparing import assert_matches_sql, connect
from tests.llm.test_credentials import strong_parts


@pytest.fixture(scope="module")
def texts(sample_folder) -> dict[int, str]:
    return dict(
        connect(sample_folder).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.fixture
def without_python(spark, sample_folder, monkeypatch):
    """Return a query runner that asserts the result and Parquet write plans have no Python operators."""

    def assert_jvm_only(df) -> None:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)

    def run_query(query) -> list:
        result_df = query(spark, sample_folder)
        assert_jvm_only(result_df)
        return result_df.collect()

    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs) -> None:
        assert_jvm_only(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return run_query


def test_shingle_groups_match_sql_definition(spark, sample_folder):
    groups_df = queries.shingle_groups(spark, sample_folder)
    assert_matches_sql(groups_df, load_definition("shingle_groups"), sample_folder)


def test_flags_exactly_the_documents_containing_benchmark_text(spark, sample_folder):
    sql = "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged_df = queries.benchmark_contamination(spark, sample_folder).where(
        "contaminated"
    )
    expected = connect(sample_folder).sql(sql).fetchall()
    assert set(flagged_df.select("doc_id").collect()) == set(expected)


def test_replaces_all_pii_and_preserves_other_text(without_python, texts):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    for doc_id, text, n_replaced in without_python(queries.pseudonymized_texts):
        originals = pii_pattern.findall(texts[doc_id])
        assert n_replaced == len(originals) and not any(
            original in text for original in originals
        )
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])


def test_credential_fingerprints(without_python, texts):
    for row in without_python(queries.credential_scan):
        spans = [":".join(map(str, part)) for part in strong_parts(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_quality_rules_agree_with_labels(without_python, sample_folder):
    labels = dict(
        connect(sample_folder).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = without_python(queries.quality_rule_verdicts)
    eligible_rows = [row for row in rows if row.n_words >= 50]
    label_matches = [
        row.kept == labels[row.doc_id] for row in eligible_rows if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_source_weights_cycle_5_2_1_in_code_point_order(spark, sample_folder):
    by_source = (
        queries.source_mix_usage(spark, sample_folder).toPandas().groupby("source")
    )
    sizes = by_source["size"].sum()
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    target_per_weight = targets / queries.rotating_weights(targets.index)
    assert target_per_weight[targets < 2 * sizes].to_numpy() == pytest.approx(
        target_per_weight.max()
    )
    assert (abs(by_source.taken.sum() - targets) <= 0.5).all()


def test_token_counts_match_reference_tokenizer(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    for row in queries.token_counts(spark, sample_folder).collect():
        text = texts[row.doc_id]
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        assert row[1:4] == (len(text.encode()), n_tokens, n_tokens > 2048)


def test_byte_bpe_digests_match_tiktoken(spark, sample_folder, texts):
    ranks = read_ranks(str(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)))
    encoding = Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = queries.byte_bpe_round_trip(spark, sample_folder).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        token_ids = encoding.encode_ordinary(texts[doc_id])
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            texts[doc_id].encode(),
        )
        assert actual == [
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]


def test_benchmark_neighbours_match_sql_definition(spark, sample_folder):
    neighbours_df = queries.benchmark_neighbours(spark, sample_folder)
    assert_matches_sql(
        neighbours_df, load_definition("benchmark_neighbours"), sample_folder
    )
