import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from staygrade.llm import queries
from staygrade.llm.token_counts import (
    count_section_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    sort_rows,
    random_text,
    tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, length: int>>"
)


def reference_token_counts(rows, tokenizer, rule):
    for doc_id, text, sections in rows:
        text, spans, end = text or "", [], 0
        for name, length in sections or []:
            start, end = end, min(end + max(length or 0, 0), len(text))
            spans.append((name, start, end))
        if end < len(text) or not spans:
            spans.append((None, end, len(text)))
        char_sections = [
            index
            for index, (_, start, end) in enumerate(spans)
            for _ in range(start, end)
        ]
        token_sections = [
            char_sections[a:b]
            for a, b in tokenizer.encode(text, add_special_tokens=False).offsets
        ]
        assign_section = {
            "first": min,
            "last": max,
            "majority": lambda indices: max(indices, key=indices.count),
        }[rule]
        token_counts = Counter(map(assign_section, token_sections))
        crossing_counts = Counter(
            assign_section(indices)
            for indices in token_sections
            if indices[0] != indices[-1]
        )
        for index, span in enumerate(spans):
            yield doc_id, index, *span, token_counts[index], crossing_counts[
                index
            ], len(token_sections)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_assigns_tokens_to_sections_by_rule(spark, rule, name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        (
            n % 25 or None,
            f"The international 漢字 😀 committee\n\n{random_text(n % 7, n)}",
            [
                (f"part {index}", rng.choice([None, -1, 0, 1, 2, 3, 5, 9]))
                for index in range(n)
            ],
        )
        for n in range(40)
    ]
    rows += [
        (50, None, [("only", 4)]),
        (51, "", None),
        (52, "no sections", None),
        rows[9],
    ]
    result_df = count_section_tokens(
        make_documents_df(spark, rows, SECTIONED_SCHEMA), col("parts"), path, rule=rule
    )
    expected = sort_rows(reference_token_counts(rows, Tokenizer.from_file(path), rule))
    assert tuples(result_df) == expected and any(row[6] for row in expected)


def test_counts_field_tokens_from_concatenated_text(spark):
    text, sections = concat_fields_with_sections(
        ["title", "note", "body"], separator=" "
    )
    schema = "doc_id long, title string, note string, body string"
    docs = make_documents_df(
        spark, [(1, "Hello", None, "wide world")], schema
    ).withColumn("text", text)
    result_df = count_section_tokens(docs, sections, queries.tokenizer_path())
    # The token " wide" starts at the empty note's separator but falls mostly within the body.
    expected = [("body", 2, 1), ("note", 0, 0), ("title", 2, 0)]
    assert tuples(result_df, "section", "n_tokens", "n_crossing") == expected


def test_section_counts_sum_to_totals_for_edge_cases_and_empty_input(spark):
    path = queries.tokenizer_path()
    sections = line_sections(col("text"))
    result_df = count_section_tokens(
        with_clashing_columns(make_documents_df(spark, edge_case_documents())),
        sections,
        path,
    )
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in edge_case_documents():
        expected[doc_id] += len(tokenizer.encode(text or "").ids)
    assert dict(result_df.groupBy("doc_id").sum("n_tokens").collect()) == expected
    assert (
        count_section_tokens(make_documents_df(spark, []), sections, path).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir):
    def build_sections(text):
        return [
            ("paragraph" if n else "title", len(s) + 1)
            for n, s in enumerate(text.split("\n"))
        ]

    rows = [
        (d["doc_id"], d["text"], build_sections(d["text"]))
        for d in read_table_rows(sample_dir, "documents")
    ]
    expected = reference_token_counts(
        rows, Tokenizer.from_file(queries.tokenizer_path()), "majority"
    )
    assert tuples(queries.section_token_counts(spark, sample_dir)) == sort_rows(
        expected
    )
