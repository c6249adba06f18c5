import pytest

from staygrade.plans.incremental import CurrentListings, DistinctListings
from staygrade.sources import filesystem
from tests.odd_tables import city_table, make_delivery, feed_table, make_listing


def make_city_sources(spark, rows):
    return {"New York": spark.createDataFrame(city_table(rows))}


def make_feed_df(spark, *deliveries):
    return spark.createDataFrame(feed_table(list(deliveries)))


def stop(*arguments):
    raise RuntimeError("stopped")


def test_merge_handles_late_replayed_and_interrupted_batches(
    spark, folder, monkeypatch
):
    def read_state():
        return sorted(
            map(tuple, table.read().select("listing_id", "status", "price").collect())
        )

    table = CurrentListings(spark, folder)
    rows = [
        make_listing(price="old"),
        make_listing(),
        make_listing(listing_id=2),
        make_listing(listing_id=None),
    ]
    table.start(make_city_sources(spark, rows))
    newer_df = make_feed_df(
        spark,
        make_delivery(1, day=9, price=None),
        make_delivery(2, listing_id=3),
        make_delivery(3, listing_id=None),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(filesystem, "write_json", stop)
        table.merge(newer_df)
    assert read_state() == [(1, "kept", "$100.00"), (2, "kept", "$100.00")]

    table.start(make_city_sources(spark, rows[:1]))
    late_df = make_feed_df(
        spark,
        make_delivery(4, day=2, price="late"),
        make_delivery(5, listing_id=3, price="resent"),
    )
    for batch_df in (newer_df, late_df, newer_df):
        table.merge(batch_df)
    assert read_state() == [
        (1, "updated", None),
        (2, "kept", "$100.00"),
        (3, "inserted", "resent"),
    ]
    assert table.quarantined().count() == 2


def test_append_preserves_ids_and_skips_duplicates(spark, folder, monkeypatch):
    table = DistinctListings(spark, folder)
    table.start(
        make_city_sources(spark, [make_listing(beds=None), make_listing(beds=None)])
    )
    first_batch = [
        make_delivery(10, beds=float("nan")),
        make_delivery(11, price="a"),
        make_delivery(12, price="a"),
    ]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(filesystem, "write_json", stop)
        table.append(make_feed_df(spark, *first_batch))
    table.append(make_feed_df(spark, *first_batch))
    table.append(
        make_feed_df(
            spark,
            *first_batch,
            make_delivery(13, price="a"),
            make_delivery(14, price="b")
        )
    )
    stored_ids = sorted(map(tuple, table.read().select("id", "delivery_id").collect()))
    assert stored_ids == [(0, None), (3, 11), (6, 14)]
