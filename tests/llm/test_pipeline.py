"""Tests that each pipeline stage filters out exactly the documents it targets."""

import sentencepiece

import corpus_pipeline
from playmart.llm.queries import PIECE_MODEL
from playmart.llm.word_cache import tokenizer_file
from playmart.sources.scratch import materialize, create_local_df
from tests.building import collect_sorted
from tests.llm.building import VERY_LONG_TEXT, make_docs_df, sort_rows, generate_text

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (i, generate_text(i, 100, lang), lang) for i, lang in enumerate(["ka", "sch"] * 20)
]
CLEAN_DOCS += [
    (40, VERY_LONG_TEXT, "ka"),
    (41, generate_text(41), None),
    (None, generate_text("no id"), "ka"),
]
REMOVED_DOCS_BY_STAGE = {
    "language_id": [
        (50, None, "ka"),
        (51, "", None),
        (52, "123", "ka"),
        (None, "γλώσσα που δεν έμαθε " * 40, None),
    ],
    "exact_dedup": [(60, CLEAN_DOCS[0][1].replace(" ", "\t"), "ka"), CLEAN_DOCS[1]],
    "simhash_near_dedup": [
        (70, f"{VERY_LONG_TEXT} ka", "ka"),
        (71, CLEAN_DOCS[2][1].upper(), "ka"),
    ],
    "benchmark_decontamination": [
        (80, f"{generate_text(80)} {BENCHMARK_ITEM} {generate_text(81)}", "ka")
    ],
}


def write_corpus(spark, data_dir, rows) -> str:
    make_docs_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = CLEAN_DOCS + [
        row for removed_docs in REMOVED_DOCS_BY_STAGE.values() for row in removed_docs
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in REMOVED_DOCS_BY_STAGE[name]:
            rows.remove(row)
        assert collect_sorted(docs_df) == collect_sorted(
            make_docs_df(spark, rows)
        ), name

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    encoded_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert collect_sorted(encoded_df) == sort_rows(
        (doc_id, tokenizer.encode(text), True) for doc_id, text, _ in CLEAN_DOCS
    )


def test_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
