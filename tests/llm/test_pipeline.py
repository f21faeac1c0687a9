import pytest

import corpus_pipeline
from tallyhouse.llm.tokenization import load_tokenizer, with_decoded
from tests.llm.corpus import make_df, make_words, make_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "\n".join(make_text(15, seed) for seed in "abc")
FOOTER = make_text(60, "footer")


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def write_inputs(spark, input_dir, texts, labels):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, rows, DOCUMENTS_SCHEMA), "score", "n_removed"
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_removes_expected_documents_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    clean = {doc_id: make_text(150, doc_id) for doc_id in range(40)}
    # Synthetic spam for the test.
    spam = {
        doc_id: "!!! ".join(make_words(150, doc_id)).upper() for doc_id in range(40, 60)
    }
    article = make_words(200, "article")
    stage_cases = {
        100: f"{make_text(90, 100)}\n{FOOTER}",
        101: f"{make_text(90, 101)}\n{FOOTER}",
        102: clean[0],
        103: wrap_words(article, 10),
        104: wrap_words(article, 25),
        105: f"{make_text(90, 105)} {ITEM}",
        106: f"{make_text(90, 106)} {ITEM}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(55)]
    texts = [*(clean | spam | stage_cases).items(), (1, clean[1])]
    documents = write_inputs(spark, tmp_path, texts, labels)

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    remaining_ids = {doc_id for doc_id, _ in texts}
    removed_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        assert stage_df.dtypes == documents.dtypes
        removed_by_stage[name] = remaining_ids - {
            row.doc_id for row in stage_df.collect()
        }
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "quality": set(spam),
        "line_dedup": {102},
        "near_dedup": {104},
        "decontamination": {105, 106},
    }
    decoded = with_decoded(result, load_tokenizer()).collect()
    expected = clean | {
        100: stage_cases[100],
        101: make_text(90, 101),
        103: stage_cases[103],
    }
    assert sorted((row.doc_id, row.decoded) for row in decoded) == sorted(
        expected.items()
    )
    assert all(row.round_trips and row.n_chars == len(row.decoded) for row in decoded)

    stub_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(expected)


@pytest.mark.parametrize(
    "texts", [[], [(None, "a"), (1, None), (2, ""), (3, "b" * 200_000)]]
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    write_inputs(spark, tmp_path, texts, labels=[])
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.n_tokens > 0 for row in result} == {
        d: bool(t) for d, t in texts
    }
