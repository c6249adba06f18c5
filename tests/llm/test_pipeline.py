import pytest

import corpus_pipeline
from staygrade.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"early": "abcdefghijklm", "late": "nopqrstuvwxyz"}
FOOTER = random_text(12, 901, alphabet="abcdef")
ITEM = random_text(30, 902, alphabet="abcdef")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        n: random_text(120, n, alphabet=ALPHABETS["late" if n % 2 else "early"])
        for n in range(30)
    }
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(0, 12, 2)}
    texts |= {
        30: "1234 !!",
        32: texts[20],
        34: texts[22] + " abc",
        36: f"{random_text(40, 36)} {ITEM}",
    }
    rows = [
        (n, text, "late" if n % 2 else "early", "web", len(text))
        for n, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, rows, INPUT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = make_documents_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_packs_only_clean_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(range(30))


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_match(
    spark, tmp_path
):
    def make_text(count, seed):
        return random_text(count, seed, alphabet=ALPHABETS["early"])

    first_line = make_text(13, 911)
    middle_line = make_text(20, 912)
    last_line = make_text(6, 913)
    item = f"{first_line}\n{middle_line}\n{last_line}"
    texts = {n: f"{make_text(60, n)} {item} {make_text(60, 100 + n)}" for n in range(5)}
    texts |= {n: make_text(120, n) for n in range(5, 8)}
    rows = [(n, text, "early", "web", len(text)) for n, text in texts.items()]
    docs = make_documents_df(spark, rows, INPUT_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = make_documents_df(spark, [(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    deduped_rows = corpus_pipeline.remove_shared_lines(
        spark, docs, str(tmp_path)
    ).collect()
    assert [row.doc_id for row in deduped_rows if middle_line in row.text] == [4]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {5, 6, 7}


def test_line_dedup_updates_text_and_n_chars(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = corpus_pipeline.remove_shared_lines(spark, docs, corpus_dir).collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [10]
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]
    docs = with_clashing_columns(make_documents_df(spark, rows, INPUT_SCHEMA))
    result_df = materialize(stage(spark, docs, corpus_dir))
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        n_non_alpha_dropped = 4 if name == "language_id" else 0
        assert (result_df.dtypes, result_df.count()) == (
            docs.dtypes,
            len(rows) - n_non_alpha_dropped,
        )
    empty_df = stage(spark, docs.limit(0), corpus_dir)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
