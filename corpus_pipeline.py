"""From raw documents to training shards: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its
result is written as Parquet to the shared directory and read back by the next stage.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. Extra columns pass through regardless of their names until the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, when

from jobgauge.llm.decontamination import decontaminate, with_long_lines
from jobgauge.llm.documents import WORD, read_corpus_table, temp_column_name
from jobgauge.llm.line_dedup import remove_similar_lines
from jobgauge.llm.mixing import Mixture
from jobgauge.llm.near_duplicates import drop_near_duplicates
from jobgauge.llm.quality_rules import MIN_WORDS, filter_by_quality
from jobgauge.llm.queries import MIX_CONFIG, rotating_weights
from jobgauge.sources.scratch import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier documents.

    A document exactly at a threshold is kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become too short.

    The first occurrence of a line is kept, ordered by document id. Duplicate rows get the same
    result, and ``n_chars`` is updated for shortened texts. Null and empty texts are kept unchanged.
    """
    removed_count_col = temp_column_name()
    is_shortened = col(removed_count_col) > 0
    return (
        remove_similar_lines(docs, count_as=removed_count_col)
        .where(~is_shortened | (regexp_count("text", lit(WORD)) >= MIN_WORDS))
        .withColumn(
            "n_chars", when(is_shortened, length("text")).otherwise(col("n_chars"))
        )
        .drop(removed_count_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Ties on id are broken by a row hash. Null and empty texts are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or one of its long lines.

    Lines are matched too because an earlier stage may have removed the rest of an item. Null and
    empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(
        docs, with_long_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into shards of fixed-length blocks, skipping texts without words.

    Null is treated as a separate source. Ordering uses seeded hashes, so output is deterministic.
    """
    return Mixture(docs, rotating_weights, MIX_CONFIG).blocks()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_similar_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no blocks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs
