"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Filter stages preserve
all columns and values of the rows they retain. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from playmart import build_session
from playmart.llm.decontamination import drop_leaks
from playmart.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from playmart.llm.language import drop_unknown_languages, fit_languages
from playmart.llm.queries import PIECE_MODEL, held_out, read_table
from playmart.llm.sentence_pieces import encode_documents
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.word_cache import tokenizer_file
from playmart.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a model on the labelled languages and drop texts that match none of them, are null or have no letters."""
    return drop_unknown_languages(docs, fit_languages(docs.filter(~held_out())))


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest id. Null is treated as empty."""
    with DigestIndex.temporary(spark) as index:
        return drop_exact_duplicates(docs, index)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash Hamming distance <= 2). Null is treated as empty."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into (doc_id, ids, n_tokens, round_trip). Null and empty texts produce no token ids."""
    return encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(build_session(), source).write.parquet(target)
