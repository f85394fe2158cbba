"""Named queries that run each corpus operator with its production settings on a full table in `data_dir`."""

import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    flatten,
    lit,
    sha2,
    transform,
)

from playmart.llm import (
    decontamination,
    html_text,
    language,
    pii,
    quality,
    sentence_pieces,
    simhash,
    warc,
)
from playmart.llm.exact_dedup import DigestIndex
from playmart.llm.pii_candidates import KINDS
from playmart.llm.pii_examples import generate_examples
from playmart.llm.tasks import Batches, batch_to_columns, map_batches
from playmart.llm.token_store import write_token_store
from playmart.llm.word_cache import tokenizer_file
from playmart.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Ordinal grades derived from the `quality` and `toxic` labels.
JUNK, TOXIC, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from all classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum id in its connected component.

    Documents are linked if their hashes are within a Hamming distance of 2.
    """
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, 2
    ).drop("text_hash")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs_df = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(
        docs_df, tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade on the scale junk (0), well-formed but toxic (1), clean (2).

    A document is marked as kept if its probability of being clean is at least 0.5.
    """
    docs_df = read_table(spark, data_dir, "documents")
    grade = expr(
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN decode(toxic, 1, {TOXIC}, 0, {CLEAN}) END"
    )
    ratings_df = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", grade.alias("grade"))
    )
    graded_df = quality.grade_documents(
        docs_df, quality.fit_quality(docs_df, ratings_df), min_grade=CLEAN
    )
    return graded_df.select(
        "doc_id", "expected_grade", "tail_probability", "kept", held_out()
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each by id, and return its start offset, token count and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs_df,
        new_scratch_path(spark, "tokens"),
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )

    def add_checksums(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            checksums = [
                zlib.crc32(store.ids_of(payload.as_buffer()).astype("<u4"))
                for payload in batch["payload"]
            ]
            yield batch_to_columns(batch) | {"ids_crc32": checksums}

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(store.fetch(docs_df), add_checksums, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the reference page it was diffed against."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read them back through the index."""
    archive_dir = new_scratch_path(spark, "archive")
    records_df = warc.read_records(
        warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contaminated documents and the benchmark items that each contains."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs_df, benchmark_df).drop("text_hash")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and map each to its canonical copy, ignoring whitespace differences."""
    with DigestIndex.temporary(spark) as index:
        return index.add(read_table(spark, data_dir, "documents")).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it matches closely enough to be kept."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df.filter(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score", "kept")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:stop entries, ordered by kind and then by start."""
    by_kind = flatten(
        transform(
            lit(list(KINDS)),
            lambda kind: F.filter(spans, lambda span: span.kind == kind),
        )
    )
    return array_join(
        transform(
            by_kind, lambda span: concat_ws(":", span.kind, span.start, span.stop)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base-rule PII spans, along with all spans to redact."""
    docs_df = read_table(spark, data_dir, "documents")
    detections_df = pii.detect_pii(
        docs_df, pii.fit_detector(generate_examples(docs_df))
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in KINDS
    )
    digest = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return detections_df.select(
        "doc_id",
        *map(expr, count_exprs),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )
