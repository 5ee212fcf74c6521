"""End-to-end pipeline tests on a synthetic corpus seeded with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import (
    generate_text,
    with_conflicting_columns,
    words,
    write_corpus,
)
from wordtide.llm.documents import read_corpus_table
from wordtide.sources.scratch import materialize


@pytest.fixture
def planted(tmp_path):
    texts = {n: generate_text(120, n, vocabulary=200) for n in range(40)}
    texts |= {
        n: "!! ".join(words(80, n, vocabulary=200)).upper() for n in range(40, 50)
    }
    texts |= {n: f"{texts[n]}\nw1 w2 w3" for n in range(10, 16)}
    texts |= {50: texts[1], 51: f"{texts[2]} w7", 52: "w1 w2 w3", 53: None}
    rows = [
        (n, text, "en", f"site {n % 8}", len(text or "")) for n, text in texts.items()
    ]
    return write_corpus(
        tmp_path,
        documents=[*rows, rows[20], (None, texts[21], None, None, None)],
        labels=[(n, int(n < 40)) for n in range(0, 50, 2)],
        benchmark=[(1, " ".join(texts[3].split()[50:65]))],
    )


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs = with_conflicting_columns(
        read_corpus_table(spark, planted), "key", "n_lines_removed", "found"
    )
    input_dtypes = docs.dtypes
    ids = [n for (n,) in collect_sorted_rows(docs.select("doc_id"))]
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted))
        dropped_ids[name], ids = ids, [
            n for (n,) in collect_sorted_rows(docs.select("doc_id"))
        ]
        for doc_id in ids:
            dropped_ids[name].remove(doc_id)
        assert docs.dtypes == input_dtypes
    assert dropped_ids == {
        "quality_classifier": [*range(40, 50), 53],
        "line_dedup": [52],
        "ngram_jaccard_join": [20, 50, 51, None],
        "benchmark_decontamination": [3],
    }
    assert collect_sorted_rows(
        docs.filter("text LIKE '%\nw1 w2 w3'").select("doc_id")
    ) == [(10,)]
    assert docs.filter("n_chars <> length(text)").isEmpty()


def test_run_resumes_after_last_completed_stage(spark, planted, tmp_path, monkeypatch):
    input_counts = []

    def flaky_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            return docs.filter("raise_error('made-up outage') IS NULL")
        return docs.limit(input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.run(spark, planted, f"{tmp_path}/out")
    assert corpus_pipeline.run(spark, planted, f"{tmp_path}/out").count() == 54
    assert input_counts == [56, 55, 55]


def test_full_run_encodes_remaining_documents_losslessly(spark, corpus_dir):
    n_documents = read_corpus_table(spark, corpus_dir).count()
    encoded = collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir))
    assert all(is_lossless and n == len(ids) > 0 for _, ids, n, is_lossless in encoded)
    assert 0 < len(encoded) < n_documents or n_documents == len(encoded) == 0
