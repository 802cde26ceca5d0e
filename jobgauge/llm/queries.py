"""Queries that run the corpus operators with production settings, given a session and a folder."""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from jobgauge.llm.byte_bpe import ByteBpe
from jobgauge.llm.credentials import with_credentials
from jobgauge.llm.decontamination import flag_contaminated
from jobgauge.llm.documents import read_corpus_table, text_or_empty
from jobgauge.llm.lexical_search import Bm25, search
from jobgauge.llm.line_dedup import remove_similar_lines
from jobgauge.llm.mixing import Mixture, MixConfig
from jobgauge.llm.near_duplicates import near_duplicate_groups
from jobgauge.llm.quality_classifier import quality_scores
from jobgauge.llm.quality_rules import evaluate_quality
from jobgauge.llm.span_dedup import remove_repeated_spans
from jobgauge.llm.surrogates import replace_personal_data
from jobgauge.llm.token_counts import count_tokens

MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
CONTEXT_TOKENS = 2048
# Tokenizer files, in the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Benchmark text may be embedded in a long page, so length normalization is weaker than usual.
SEARCH_SCORING = Bm25(k1_tenths=12, b_percent=25)
# Spark config key for the pseudonymization secret. The default is public, so only for trial runs.
SECRET_SETTING = "spark.jobgauge.surrogates.secret"
TRIAL_SECRET = "trial"


def rotating_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _read_documents(spark, folder).select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return flag_contaminated(_texts(spark, folder), benchmark).drop("text")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the personal data in each document with surrogates."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    return replace_personal_data(_texts(spark, folder), secret)


def source_mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words drawn from each document for a mix 1.5 times the size of the corpus."""
    return Mixture(_read_documents(spark, folder), rotating_weights, MIX_CONFIG).usage()


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential counts, a hash of its strong matches, and all spans."""

    def count_matches(kind: str) -> Column:
        matches = F.filter("credentials", lambda match: match["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(matches: Column) -> Column:
        def format_span(match: Column) -> Column:
            return concat_ws(":", match["kind"], match["match_start"], match["end"])

        return array_join(transform(matches, format_span), ",")

    strong_matches = F.filter("credentials", lambda match: match["strong"])
    return with_credentials(_texts(spark, folder)).select(
        "doc_id",
        *map(count_matches, ("assign", "access", "hex")),
        sha2(format_spans(strong_matches), 256).alias("base_sha256"),
        format_spans(col("credentials")).alias("spans"),
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of four-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=4, similarity=0.85
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are at least 80% similar to an earlier line."""
    return remove_similar_lines(_texts(spark, folder))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    return evaluate_quality(_read_documents(spark, folder))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen sentence spans and long word spans from each document."""
    return remove_repeated_spans(_texts(spark, folder))


def quality_classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good by co-training from the labelled ones."""
    return quality_scores(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in one context window."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_texts(spark, folder), tokenizer_file, [CONTEXT_TOKENS]).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        f"chars_within_{CONTEXT_TOKENS}",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    tokenizer = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tokenizer.round_trip(_texts(spark, folder)).select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return search(_texts(spark, folder), benchmark, k=20, scoring=SEARCH_SCORING)
