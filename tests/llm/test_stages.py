from pathlib import Path

import pytest

from staygrade.llm.stages import RESULT, publish_stages
from staygrade.sources.scratch import materialize, get_scratch_root
from tests.llm.support import make_documents_df, tuples


class RecordingFilterStages:
    """Factory for stages that drop doc IDs divisible by a given number and record each run."""

    def __init__(self, failing=None):
        self.ran, self.failing = [], failing

    def of(self, divisor):
        def stage(spark, docs, data_dir):
            self.ran.append(divisor)
            if divisor == self.failing:
                raise OSError("the cluster is gone")
            return materialize(docs).filter(f"doc_id % {divisor} != 0")

        return f"without_{divisor}", stage


@pytest.fixture
def corpus(spark, folder):
    make_documents_df(spark, [(n, "text") for n in range(10)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    return folder


def test_failed_run_resumes_after_last_completed_stage(spark, corpus):
    faulty = RecordingFilterStages(failing=3)
    healthy = RecordingFilterStages()
    with pytest.raises(OSError):
        publish_stages(spark, [faulty.of(2), faulty.of(3)], corpus, f"{corpus}/out")
    for _ in range(2):
        published = publish_stages(
            spark, [healthy.of(2), healthy.of(3)], corpus, f"{corpus}/out"
        )
    assert healthy.ran == [3]
    assert tuples(published["without_3"].read(RESULT), "doc_id") == [(1,), (5,), (7,)]
    counts = [
        (output.details["rows_in"], output.details["rows_out"])
        for output in published.values()
    ]
    assert counts == [(10, 5), (5, 3)]


def test_changed_input_or_stage_reruns_downstream_stages(spark, corpus):
    def run_stages(*divisors):
        filters = RecordingFilterStages()
        stages = [filters.of(divisor) for divisor in divisors]
        publish_stages(spark, stages, corpus, f"{corpus}/out", other_tables=["terms"])
        return filters.ran

    spark.range(1).write.parquet(f"{corpus}/terms.parquet")
    assert run_stages(2, 3) == [2, 3]
    assert run_stages(2, 5, 3) == [5, 3]
    spark.range(1).write.parquet(f"{corpus}/terms.parquet", mode="append")
    assert run_stages(2, 5, 3) == [2, 5, 3]


def test_publishes_empty_results_and_cleans_up_intermediate_tables(spark, corpus):
    filters = RecordingFilterStages()
    scratch_dir = Path(get_scratch_root(spark))
    before = set(scratch_dir.iterdir())
    published = publish_stages(
        spark, [filters.of(1), filters.of(2)], corpus, f"{corpus}/out"
    )
    assert published["without_2"].read(RESULT).collect() == []
    assert set(scratch_dir.iterdir()) <= before


def test_rejects_duplicate_stage_names(spark, folder):
    with pytest.raises(ValueError, match="name of its own"):
        publish_stages(spark, [RecordingFilterStages().of(2)] * 2, folder, folder)
