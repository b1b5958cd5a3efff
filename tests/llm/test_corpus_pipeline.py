"""End-to-end pipeline tests on a synthetic corpus with one type of defect per stage."""

import pytest
import sentencepiece

import corpus_pipeline
from scoresheet.llm.sentence_pieces import DEFAULT_MODEL
from scoresheet.llm.tables import load_table, tokenizer_path
from tests.llm.support import replace_random_words, random_text, table
from tests.support import assert_same_rows

# Both the toxic text and the credential are fake.
TOXIC_TEXT = "blort snarg"
TOKEN = 'token = "9f2c41d7be03a6581c7e90b4d2f6a83e5c10d7b9"'


def write_data_dir(spark, folder, docs, labels, benchmark):
    documents = [(n, text, None, None, None) for n, text in docs]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table(spark, rows, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = random_text("item", 25)
    secret_doc = (600, f"{random_text(600, 40)} {TOKEN}")
    clean = [(n, random_text(n, 80)) for n in range(200)]
    clean += [(700, None), (701, ""), (None, "no id"), (702, random_text(702, 100_000))]
    toxic = [(n, f"{random_text(n, 80)} {TOXIC_TEXT}") for n in range(300, 360)]
    duplicates = [
        (400, clean[0][1]),
        (401, replace_random_words(clean[1][1], 0, 1)),
        clean[2],
    ]
    contaminated = [(500, f"{random_text(500, 300)} {benchmark_text}")]
    labels = [(n, None, int(n >= 300)) for n in (*range(150), *range(300, 340))]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*clean, secret_doc, *contaminated, *duplicates, *toxic],
        labels,
        [(1, benchmark_text)],
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    masked_doc = (600, f'{random_text(600, 40)} token = "[SECRET]"')
    expected_by_stage = {
        "toxicity": [*clean, secret_doc, *contaminated, *duplicates],
        "near_duplicates": [*clean, secret_doc, *contaminated],
        "decontamination": [*clean, secret_doc],
        "secrets": [*clean, masked_doc],
    }
    for stage_name, docs in expected_by_stage.items():
        output_df = spark.read.parquet(f"{data_dir}/out/{stage_name}")
        assert output_df.dtypes == load_table(spark, data_dir, "documents").dtypes
        assert_same_rows(output_df.select("doc_id", "text"), docs)
    assert output_df.filter("doc_id = 600").first().n_chars == len(masked_doc[1])
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL)
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids", "lossless"),
        [
            (n, tokenizer.encode(text or "", add_eos=True), True)
            for n, text in [*clean, masked_doc]
        ],
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "some words")]], ids=["empty", "clashing"]
)
def test_stages_handle_empty_tables_and_extra_columns(spark, tmp_path, docs):
    data_dir = write_data_dir(spark, tmp_path, docs, [], [])
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, input_df, data_dir)
        assert len(result_df.collect()) == len(docs)
        assert result_df.columns == input_df.columns or stage_name == "sentence_pieces"
