"""Test helpers and small corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from staygrade.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "row hash position cell rank shard slot _salt digest hot salt keep_id kept key block lane ids"
    " n_lines dropped text_hash score found ambiguous lang_pred component_id sections start length"
    " offset item_id content payload label draw id vector window fingerprint whitened part"
).split()


def random_words(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(n_words, seed, **options):
    return " ".join(random_words(n_words, seed, **options))


def edge_case_documents():
    """Return rows with nulls, empty and very long texts, duplicates, and one id with two texts."""
    long_text = "\n".join(random_text(40, line) for line in range(5000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "twice the same row"),
        (4, "twice the same row"),
        (5, "one id, first text"),
        (5, "one id, second text"),
        (None, "a text without an id"),
        (None, None),
        (-7, "Ünï ÇÖDÉ 漢字 😀 \x00 İ ß  end"),
        (2**62, long_text),
        (8, "x" * 30_000),
    ]


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_local_df(spark, rows, schema).repartition(partitions)


def with_clashing_columns(df):
    extra_columns = [f"'mine' AS `{name}`" for name in [*CLASHING_NAMES, "a.b"]]
    return df.selectExpr("*", *extra_columns)


def tuples(df, *names):
    return sort_rows(map(tuple, (df.select(*names) if names else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def to_string_array(strings):
    return pa.array(strings, pa.string())


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def null_lowest(doc_id):
    return (doc_id is not None, doc_id or 0)


def count_shuffled_text_rows(df, text_col="text"):
    """Collect ``df`` and count the records written by shuffles that include ``text_col``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange" and text_col in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
