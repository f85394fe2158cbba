"""Test that decontamination detects benchmark items at any position, even reworded, without false positives."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import latent_space, queries
from playmart.llm.decontamination import drop_leaks, find_leaks
from playmart.llm.terms import CodePoints, hash_to_bucket
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_docs_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [generate_text(("item", i), 12 + i % 60) for i in range(300)]


def make_benchmark_df(spark, rows):
    padded_rows = ((*row, None)[:3] for row in rows)
    return with_conflicting_columns(
        create_local_df(
            spark, padded_rows, "item_id bigint, text string, answer string"
        )
    )


def make_doc_with_passage(doc_id: int, passage: str) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(doc_id, doc_id % 50)} {passage} {generate_text(-doc_id, doc_id % 7 * 9)}",
    )


def reworded(text: str) -> str:
    """Replace, drop or insert a word after every fourth word, so that no original 5-gram remains."""
    rng, words = random.Random(text), text.split()
    words[3::4] = (rng.choice(["other", "", f"{word} indeed"]) for word in words[3::4])
    return " ".join(words)


def collect_leak_pairs(leaks_df) -> list[tuple]:
    return collect_sorted(leaks_df.select("doc_id", "item_id"))


def test_word_hashes_ignore_case_and_position():
    words = CodePoints(["Élan, ÉLAN—élan!", "", "x élan 漢字"]).runs()
    assert words.counts.tolist() == [3, 0, 4]
    assert set(words.of(0)) == {words.of(2)[1]} and len(set(words.of(2))) == 4


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [generate_text(i, i) for i in range(90)]
    item_words = CodePoints(BENCHMARK_ITEMS[:6]).runs()
    docs_df = make_docs_df(spark, enumerate(texts))
    model = latent_space.fit_latent_space(
        docs_df,
        latent_space.passage_frequencies(docs_df),
        item_words,
        rank=12,
        passes=6,
    )

    def build_normalized_idf_matrix(rows) -> np.ndarray:
        columns = model.weighting.columns
        idf = model.weighting.idf
        matrix = np.zeros((len(rows), len(model.term_vectors)))
        for vector, row in zip(matrix, rows):
            vector[columns[row]] = (
                idf[row] * (columns[row] > 0) / np.linalg.norm(idf[row])
            )
        return matrix / np.sqrt(len(rows))

    [passages] = latent_space.split_into_passages([pa.record_batch({"text": texts})])
    item_terms = [
        np.unique(hash_to_bucket(item_words.of(i), latent_space.TERM_BITS))
        for i in range(6)
    ]
    expected = np.linalg.svdvals(
        np.vstack(
            [
                build_normalized_idf_matrix(passages.terms),
                build_normalized_idf_matrix(item_terms),
            ]
        )
    )
    assert model.singular_values[:7] == pytest.approx(expected[:7], rel=1e-3)
    assert model.singular_values == pytest.approx(expected[:12], rel=0.05)


@pytest.mark.parametrize(
    "disguise", [str, str.upper, lambda text: text.replace(" ", ",\n"), reworded]
)
def test_detects_injected_items_without_false_positives(spark, disguise):
    docs = [
        make_doc_with_passage(i, disguise(BENCHMARK_ITEMS[i])) for i in range(300)
    ] + [(i, generate_text(i, 400)) for i in range(300, 600)]
    leaks_df = find_leaks(
        make_docs_df(spark, docs), make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert collect_leak_pairs(leaks_df) == [(i, i) for i in range(300)]


def test_splits_texts_into_balanced_chunks():
    words = CodePoints(["a b c", "", "a b c d", "a b c d e f g"]).runs()
    assert words.cut(3).counts.tolist() == [3, 2, 2, 2, 2, 3]


def test_detects_quotation_from_any_position_in_long_item(spark):
    item = generate_text("long item", 600)
    quoting_docs = [
        make_doc_with_passage(i, " ".join(item.split()[i * 7 : i * 7 + 24]))
        for i in range(80)
    ]
    docs_df = make_docs_df(
        spark,
        [
            *quoting_docs,
            make_doc_with_passage(80, item),
            *((i, generate_text(i, 400)) for i in range(81, 300)),
        ],
    )
    leaks = sorted(
        find_leaks(
            docs_df, make_benchmark_df(spark, enumerate([item, *BENCHMARK_ITEMS[:50]]))
        ).collect()
    )
    assert [(leak.doc_id, leak.item_id, leak.is_quoted) for leak in leaks] == [
        (i, 0, True) for i in range(81)
    ]
    assert max(leak.overlap for leak in leaks[:80]) < 0.1 and leaks[
        80
    ].overlap == pytest.approx(1)


def test_templates_and_repeated_words_are_not_quotations(spark):
    instruction = generate_text("instruction", 16, "oux")
    items = [
        *(
            f"{instruction} {generate_text(('question', i), 60, 'sch')}"
            for i in range(12)
        ),
        "0 " * 20 + BENCHMARK_ITEMS[59],
    ]
    docs = [
        make_doc_with_passage(1, instruction),
        make_doc_with_passage(2, "0 " * 40),
        make_doc_with_passage(3, items[5]),
    ]
    docs = make_docs_df(
        spark, [*docs, *((i, generate_text(i, 400)) for i in range(4, 100))]
    )
    assert collect_leak_pairs(
        find_leaks(docs, make_benchmark_df(spark, enumerate(items)))
    ) == [(3, 5)]


@pytest.mark.parametrize("others", [0, 50])
def test_detects_quotation_of_passage_shared_by_many_items(spark, others):
    passage = generate_text("reading passage", 300)
    items = [
        *(f"{passage} {generate_text(('question', i), 15)}" for i in range(12)),
        *BENCHMARK_ITEMS[:others],
    ]
    docs = [
        make_doc_with_passage(1, " ".join(passage.split()[100:180])),
        *((i, generate_text(i, 400)) for i in range(2, 100)),
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, docs), make_benchmark_df(spark, enumerate(items))
    )
    assert collect_leak_pairs(leaks_df) == [(1, i) for i in range(12)]


def test_detects_templates_across_benchmark_chunks(spark):
    instruction = generate_text("instruction", 16, "oux")
    items = [
        f"{instruction} {generate_text(('question', i), 60, 'sch')}" for i in range(14)
    ]
    docs = [
        make_doc_with_passage(1, instruction),
        make_doc_with_passage(3, items[13]),
        *((i, generate_text(i, 400)) for i in range(4, 100)),
    ]
    part_bytes = len("".join(items[:11]).encode())
    leaks_df = find_leaks(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, enumerate(items)),
        part_bytes=part_bytes,
    )
    assert collect_leak_pairs(leaks_df) == [(3, 13)]


def test_infrequent_instruction_can_be_declared_as_template(spark):
    instruction = generate_text("instruction", 16, "oux")
    items = [
        *(
            f"{instruction} {generate_text(('question', i), 60, 'sch')}"
            for i in range(3)
        ),
        *BENCHMARK_ITEMS[:20],
    ]
    docs = [
        make_doc_with_passage(1, instruction),
        make_doc_with_passage(2, items[2]),
        *((i, generate_text(i, 400)) for i in range(3, 100)),
    ]
    clean_df = drop_leaks(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, enumerate(items)),
        templates=[instruction.upper()],
    )
    assert collect_sorted(clean_df.select("doc_id")) == [
        (i,) for i in range(1, 100) if i != 2
    ]


def test_reordered_words_are_not_flagged(spark):
    docs_df = make_docs_df(
        spark,
        [
            make_doc_with_passage(i, " ".join(reversed(BENCHMARK_ITEMS[i].split())))
            for i in range(60)
        ],
    )
    assert (
        collect_leak_pairs(
            find_leaks(docs_df, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)))
        )
        == []
    )


def test_common_and_repeated_words_alone_are_not_flagged(spark):
    template = "the {} of the {} and a {} in the {} of a {} to the {}"
    docs = [
        make_doc_with_passage(i, template.format(*generate_text(i, 6, "sch").split()))
        for i in range(200)
    ]
    docs = make_docs_df(spark, [*docs, (200, "the " * 99 + "eauoux " * 99)])
    assert find_leaks(
        docs,
        make_benchmark_df(
            spark, [(1, template.format("eauoux", *generate_text(0, 5, "oux").split()))]
        ),
    ).isEmpty()


def test_low_overlap_paraphrase_is_flagged_only_with_answer(spark):
    paraphrase = " ".join(
        word if i % 9 < 4 else "ka"
        for i, word in enumerate(BENCHMARK_ITEMS[33].split())
    )
    injected_docs = [
        make_doc_with_passage(1, f"{paraphrase}? Forty-two!"),
        make_doc_with_passage(2, paraphrase),
        make_doc_with_passage(3, "forty-two"),
    ]
    docs_df = make_docs_df(
        spark, [*injected_docs, *((i, generate_text(i, 400)) for i in range(4, 300))]
    )
    [leak] = find_leaks(
        docs_df, make_benchmark_df(spark, [(7, BENCHMARK_ITEMS[33], "forty two")])
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.has_answer) == (
        1,
        7,
        True,
    ) and leak.overlap < 0.5


def test_searches_large_benchmark_in_chunks_without_shuffling_corpus(spark):
    docs_df = make_docs_df(
        spark, [make_doc_with_passage(i, BENCHMARK_ITEMS[i]) for i in range(20)]
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS[:20])),
        part_bytes=1000,
    )
    assert collect_leak_pairs(leaks_df) == [(i, i) for i in range(20)]
    assert "hashpartitioning" not in get_executed_plan(leaks_df)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    contaminated_docs = [
        (20, f"{VERY_LONG_TEXT} {BENCHMARK_ITEMS[1]}"),
        (None, BENCHMARK_ITEMS[2]),
        (21, BENCHMARK_ITEMS[2] * 2),
        (21, BENCHMARK_ITEMS[2] * 2),
    ]
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS + contaminated_docs)
    benchmark_df = make_benchmark_df(spark, items).drop("answer")
    assert collect_leak_pairs(find_leaks(docs_df, benchmark_df)) == [
        (None, None),
        (20, 1),
        (20, 2),
        (21, None),
        (21, None),
    ]
    assert collect_sorted(drop_leaks(docs_df, benchmark_df)) == collect_sorted(
        make_docs_df(spark, EDGE_CASE_ROWS)
    )


def test_empty_tables(spark):
    assert find_leaks(
        make_docs_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[0])])
    ).isEmpty()
    assert find_leaks(
        make_docs_df(spark, [(1, None)]),
        make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[0])]),
    ).isEmpty()
    assert find_leaks(
        make_docs_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).isEmpty()


def test_query_finds_all_substring_matches(spark, recorded_dir, corpus, texts):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        item_id: normalize_text(text)
        for item_id, text in corpus.sql(
            "SELECT item_id, text FROM benchmark"
        ).fetchall()
    }
    documents = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in documents.items()
        for item_id, item_text in items.items()
        if item_text in text
    }
    detected_pairs = set(
        collect_leak_pairs(queries.benchmark_leaks(spark, recorded_dir))
    )
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) <= 1.15 * len(verbatim_pairs)
    )
