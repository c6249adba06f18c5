"""Run each stream once per input batch, replaying its last micro-batch to simulate crash recovery.

All deliveries and files, including the malformed ones, are synthetic test data.
"""

import gzip
import math
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staygrade.listings import RATING
from staygrade.operators.dedup import deduplicate_stream
from staygrade.plans.model_store import RatingModel
from staygrade.plans.scoring import fit_table_model
from staygrade.sources import editions
from staygrade.sources.keyed_tables import read_keyed
from staygrade.streaming import feed, ingest, refit, runs
from staygrade.streaming.sinks import append_to, await_all
from tests import brute_force
from tests.odd_tables import make_delivery, feed_table


def await_queries(queries):
    await_all(queries if isinstance(queries, list) else [queries])


def delete_last_commits(folder):
    for commits_dir in Path(folder).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, tmp_path):
    """Write tables to the landing directory one at a time, restarting the job for each."""
    file_ids = count()

    def run(start_job, *batches):
        (tmp_path / "landing").mkdir()
        for table in batches:
            pq.write_table(table, tmp_path / "landing" / f"{next(file_ids)}.parquet")
            schema = spark.read.parquet(str(tmp_path / "landing")).schema
            await_queries(
                start_job(
                    spark.readStream.schema(schema).parquet(str(tmp_path / "landing"))
                )
            )
            delete_last_commits(tmp_path)

    return run


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_cleans_valid_rows_and_quarantines_invalid_rows(spark, folder, replay):
    valid = make_delivery(1, bathrooms=None, maximum_nights=999.0, price="$")
    invalid = make_delivery(2, host_since="soon")
    unreviewed = make_delivery(3, price="ask", review_scores_rating=math.nan)
    replay(
        lambda stream: feed.clean_listings(stream, folder),
        feed_table([valid, invalid, valid]),
        feed_table([unreviewed, invalid, valid, make_delivery(4)]),
    )
    clean_df = spark.read.parquet(f"{folder}/clean")
    actual = values(clean_df, "delivery_id", "bathrooms", "maximum_nights", "price")
    assert actual == [(1, 1, 0, 0), (4, 2, 2, 100)]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert values(quarantine_df, "delivery_id", "reasons.problem") == [
        (2, ["bad_date"])
    ]


def test_scores_each_delivery_once(spark, folder, replay):
    train_df = spark.range(9).selectExpr(
        "id", "id * 50 AS price", f"id / 2 AS {RATING}"
    )
    fit_table_model(train_df).save(spark, f"{folder}/model")
    first = make_delivery(1, listing_id=None, review_scores_rating=None)
    replay(
        lambda stream: feed.score_listings(
            stream, f"{folder}/model", f"{folder}/scores"
        ),
        feed_table([first]),
        feed_table([first, make_delivery(2, price="ask")]),
    )
    scores = values(spark.read.parquet(f"{folder}/scores"), "*")
    assert scores == [(1, None, pytest.approx(1)), (2, 1, pytest.approx(0))]


def test_deduplicates_records_across_batches(spark, folder, replay):
    replay(
        lambda stream: feed.deduplicate_records(stream, f"{folder}/records"),
        feed_table(
            [make_delivery(5, beds=None), make_delivery(6, city="new york", beds=None)]
        ),
        feed_table(
            [make_delivery(2, day=9, beds=math.nan), make_delivery(5, beds=None)]
        ),
    )
    records_df = feed.read_distinct_records(spark, f"{folder}/records")
    assert values(records_df, "delivery_id", "n_deliveries") == [(2, 2), (6, 1)]
    assert values(records_df, "delivery_id", "city") == [
        (2, "New York"),
        (6, "new york"),
    ]


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    spark.range(0, 30_000, 1, 2).selectExpr("id % 3 AS key").write.parquet(
        str(tmp_path / "in")
    )
    stream = spark.readStream.schema("key long").parquet(str(tmp_path / "in"))
    query = append_to(deduplicate_stream(stream, ["key"]), str(tmp_path / "out"), None)
    await_queries(query)
    assert values(spark.read.parquet(str(tmp_path / "out")), "key") == [
        (0,),
        (1,),
        (2,),
    ]
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 20


def test_late_record_updates_first_rating_without_replacing_latest(
    spark, folder, replay
):
    latest = make_delivery(1, day=9, price=None, review_scores_rating=5.0)
    null_key_record = make_delivery(2, listing_id=None)
    replay(
        lambda stream: feed.upsert_latest_listings(stream, folder),
        feed_table([latest, null_key_record]),
        feed_table(
            [make_delivery(3, day=1, review_scores_rating=3.5), latest, null_key_record]
        ),
    )
    listings_df = read_keyed(spark, f"{folder}/listings")
    actual = values(
        listings_df, "delivery_id", "n_deliveries", "price", "rating_change"
    )
    assert actual == [(1, 2, None, 1.5)]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


def test_updates_amenity_counts(spark, folder, replay):
    first = make_delivery(1, amenities="['a', 'a', 'b']")
    replay(
        lambda stream: feed.update_amenity_counts(stream, ["b"], f"{folder}/counts"),
        feed_table([first]),
        feed_table(
            [
                first,
                make_delivery(2, amenities="['a']"),
                make_delivery(3, amenities="['cut"),
            ]
        ),
    )
    counts_df = read_keyed(spark, f"{folder}/counts")
    assert values(counts_df, "*") == [("a", 3, 2, False), ("b", 1, 1, True)]


def test_late_delivery_updates_daily_quality_metrics(spark, folder, replay):
    first = make_delivery(1, maximum_nights=math.nan)
    bad_values = {
        "price": "ask",
        "minimum_nights": 366.0,
        "host_response_rate": None,
        RATING: math.nan,
    }
    replay(
        lambda stream: feed.update_daily_quality(stream, f"{folder}/days"),
        feed_table([first, make_delivery(2, day=30)]),
        feed_table([first, make_delivery(3, **bad_values)]),
    )
    assert values(read_keyed(spark, f"{folder}/days").drop("city"), "*") == [
        (date(2024, 4, 1), 2, 1, 1, 1, 1, 2.0),
        (date(2024, 4, 30), 1, 0, 0, 0, 0, 2.0),
    ]


def test_updates_run_metrics(spark, folder, replay):
    def make_predictions(ids, actual, predicted):
        constant_columns = {"run_id": [1] * len(ids), "split": ["test"] * len(ids)}
        return pa.table(
            {**constant_columns, "id": ids, "y_true": actual, "y_pred": predicted}
        )

    replay(
        lambda stream: runs.update_run_metrics(stream, f"{folder}/metrics"),
        make_predictions([1, 2], [1.0, 2.0], [1.0, 2.0]),
        make_predictions([2, 3, 4], [2.0, 3.0, math.nan], [2.0, 5.0, 1.0]),
    )
    (row,) = values(read_keyed(spark, f"{folder}/metrics"), "*")
    assert row[2:] == pytest.approx((3, math.sqrt(4 / 3), 2 / 3, -1, 2))


def test_late_round_retracts_early_stop_signal(spark, folder, replay):
    replay(
        lambda stream: runs.update_early_stop_signals(stream, folder),
        pa.table(
            {"run_id": [1, 1, 2, 2], "round_no": [0, 20, 0, 25], "val_rmse": [0.5] * 4}
        ),
        pa.table(
            {"run_id": [1, 1, 1], "round_no": [7, 20, 21], "val_rmse": [0.4, 0.5, None]}
        ),
    )
    signals_df = read_keyed(spark, f"{folder}/verdicts")
    actual = values(signals_df, "run_id", "n_rounds", "best_round", "stop_round")
    assert actual == [(1, 3, 7, None), (2, 2, 0, 25)]


def test_refit_joins_features_and_labels_across_batches(spark, odd_dir, tmp_path):
    tables = {side: pq.read_table(f"{odd_dir}/{side}_train.parquet") for side in "xy"}
    model_path = str(tmp_path / "model")
    for offset, size in ((0, 50), (50, 150), (200, 100)):
        streams = []
        for side, table in tables.items():
            (tmp_path / side).mkdir(exist_ok=True)
            pq.write_table(
                table.slice(offset, size), tmp_path / side / f"{offset}.parquet"
            )
            schema = spark.read.parquet(str(tmp_path / side)).schema
            streams.append(
                spark.readStream.schema(schema).parquet(str(tmp_path / side))
            )
        await_queries(refit.refit_linear(*streams, model_path))
        delete_last_commits(tmp_path)

    labelled_rows, features = brute_force.load_labelled_split(odd_dir, "train")
    model = RatingModel.load(spark, model_path).regressor
    assert model.scaler.n_rows == len(labelled_rows)
    assert model.coefficients == pytest.approx(
        brute_force.LeastSquares(labelled_rows, features).coefficients
    )
    assert len(list(editions.iter_editions(spark, model_path))) == 2
    # Matched rows are evicted from state. One label row and one feature row remain unmatched.
    assert values(refit.read_unmatched_rows(spark, model_path), "id", "side") == [
        (-99, "y"),
        (598, "x"),
    ]


def test_ingests_each_export_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "raw")
    partition_dir = landing_dir / "city=New%20York"
    partition_dir.mkdir(parents=True)
    assert ingest.read_load_log(spark, output_dir).isEmpty()
    ragged_csv = 'beds,price\n2,"a\nb"\nmany\n1,2,3\n'
    for files in ({1: ragged_csv, 2: "beds\n"}, {3: ragged_csv}, {4: ""}):
        for file_id, content in files.items():
            (partition_dir / f"{file_id}.csv").write_text(content)
        await_queries(ingest.ingest_exports(spark, str(landing_dir), output_dir))
        delete_last_commits(output_dir)

    assert values(ingest.read_load_log(spark, output_dir), "*") == [
        (1, "New York", 3, 2, 1, 1),
        (2, "New York", 0, 0, 0, 0),
        (3, "New York", 3, 2, 1, 1),
        (4, "New York", 0, 0, 0, 0),
    ]
    records = values(
        ingest.read_loaded(spark, output_dir), "file_id", "record_no", "beds", "price"
    )
    assert records == [
        (1, 0, 2, "a\nb"),
        (1, 1, None, None),
        (3, 0, 2, "a\nb"),
        (3, 1, None, None),
    ]
    assert (
        values(ingest.read_loaded(spark, output_dir, "quarantine"), "record")
        == [("1,2,3",)] * 2
    )
    assert (
        values(ingest.read_loaded(spark, output_dir, "unreadable"), "raw_value")
        == [("many",)] * 2
    )


def test_ingestion_continues_after_malformed_files(spark, tmp_path, setting):
    setting("spark.sql.streaming.fileSource.log.compactInterval", 2)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "raw")
    (landing_dir / "city=A").mkdir(parents=True)
    for files in (
        {"1": 'price\n55" TV\n"open\n7\n', "notes": "x\n1\n"},
        {"2": "price\n9\n", "3": ""},
    ):
        for name, content in files.items():
            (landing_dir / "city=A" / f"{name}.csv").write_text(content)
        if "2" in files:
            (landing_dir / "city=A" / "4.csv.gz").write_bytes(
                gzip.compress(b'price\n"open\n8\n')
            )
        await_queries(ingest.ingest_exports(spark, str(landing_dir), output_dir))
    load_log = values(
        ingest.read_load_log(spark, output_dir), "file_id", "n_loaded", "n_rejected"
    )
    assert load_log == [(1, 2, 1), (2, 1, 0), (3, 0, 0), (4, 1, 1)]
    prices = values(ingest.read_loaded(spark, output_dir), "price")
    assert prices == [('55" TV',), ("7",), ("8",), ("9",)]
    quarantine_df = ingest.read_loaded(spark, output_dir, "quarantine")
    assert (
        values(quarantine_df, "problem", "record") == [("broken_quoting", '"open')] * 2
    )
