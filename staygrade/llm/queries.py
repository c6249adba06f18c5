"""Corpus queries over a directory with ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each query applies one operator to a whole table, and returns digests in place of large texts and
token id arrays.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    raise_error,
    sha2,
    substring_index,
    when,
)

from staygrade.llm import warc_writer
from staygrade.llm.decontamination import flag_contaminated
from staygrade.llm.exact_dedup import find_exact_duplicates
from staygrade.llm.jaccard import SimilarityConfig, find_near_duplicates
from staygrade.llm.language import fit_language_model, identify_languages
from staygrade.llm.line_dedup import drop_repeated_lines
from staygrade.llm.packing import pack_documents
from staygrade.llm.quality import fit_quality_model, score_quality
from staygrade.llm.sharding import HashRing, assign_shards
from staygrade.llm.token_counts import count_section_tokens, line_sections
from staygrade.llm.warc_reader import read_archives
from staygrade.sources.scratch import new_scratch_path
from staygrade.sources.tables import read_table


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts, using the text as the shard key."""
    text = coalesce("text", lit(""))
    # Compute the text metrics first, so that the text is not needed after the shuffle.
    metrics = {"size": octet_length(text).cast("long") + 1, "text_crc32": crc32(text)}
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .withColumns(metrics)
    )
    return assign_shards(docs, HashRing(16), key=text).select(
        "doc_id",
        *metrics,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and hash each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the labels and score every document, with a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard index of 0.9 or more."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first line and in each subsequent line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_section_tokens(docs, line_sections(col("text")), tokenizer_path())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives to shared scratch storage, and read their metadata back."""
    pages = read_table(spark, data_dir, "pages")
    records = read_archives(
        warc_writer.write_archives(pages, new_scratch_path(spark, "archives"))
    )

    def get_header(name: str) -> Column:
        return col("fields")[name.lower()]

    size = coalesce(
        get_header(warc_writer.PAYLOAD_LENGTH).cast("long"), octet_length("payload")
    )
    record_type = when(col("error").isNull(), get_header("WARC-Type")).otherwise(
        raise_error(col("error"))
    )
    return records.select(
        get_header(warc_writer.PAGE_ID).cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        get_header(warc_writer.REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an excerpt of a benchmark item, allowing up to 10% edits."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, and return the location of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )
