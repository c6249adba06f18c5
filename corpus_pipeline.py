"""Five-stage pipeline from raw documents to packed training sequences. Part of ``staygrade.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input schema, including extra columns, and empty input produces empty output.
Stages that use Python workers configure small Arrow batches, because all stages share the same
executors, which release little memory between stages.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from staygrade.llm.batches import configure_arrow_batch_size
from staygrade.llm.decontamination import drop_contaminated
from staygrade.llm.jaccard import SimilarityConfig, drop_near_duplicates
from staygrade.llm.language import drop_ambiguous_language, fit_language_model
from staygrade.llm.line_dedup import drop_repeated_lines
from staygrade.llm.packing import pack_documents
from staygrade.llm.queries import tokenizer_path
from staygrade.llm.stages import RESULT, publish_stages
from staygrade.session import build_session
from staygrade.sources.scratch import materialize
from staygrade.sources.tables import read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The language model is trained on ``lang``. Unlabeled rows are classified like any other; if no
    row is labeled, every text containing a letter is kept. Long texts are not truncated, empty
    input produces empty output, and other columns pass through regardless of their names.
    """
    configure_arrow_batch_size(spark)
    return drop_ambiguous_language(docs, fit_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the last one.

    No rows are dropped, even if the text is null or becomes empty. ``n_chars`` is recomputed.
    Long texts are not truncated, empty input produces empty output, and other columns pass through.
    """
    deduped_df = drop_repeated_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Rows with no words or a null id are kept, and rows sharing an id are kept or dropped together.
    Long texts are not truncated, empty input produces empty output, and other columns pass through.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(5, 0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an excerpt of ``benchmark``. Null and empty texts are kept.

    Long texts are not truncated, empty input produces empty output, and other columns pass through.
    Logs a warning with the number of benchmark items too short to match.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each segment's ids and position.

    A null or empty text becomes a single end-of-document token, and long texts are split into as
    many segments as needed. Duplicate rows are each packed, other columns are ignored, and empty
    input produces empty output.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(docs, tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish each stage's output to durable storage. Rerun to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder that gets a subfolder for each stage"
    )
    args = parser.parse_args(argv)
    published = publish_stages(
        build_session(), STAGES, args.data_dir, args.out_dir, other_tables=["benchmark"]
    )
    for name, edition in published.items():
        rows_in = edition.details["rows_in"]
        rows_out = edition.details["rows_out"]
        print(
            f"{name}: {rows_in} rows in, {rows_out} rows out, at {edition.path(RESULT)}"
        )


if __name__ == "__main__":
    main()
