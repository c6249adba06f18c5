"""Check queries on a small synthetic dataset against hand-calculated results."""

from math import nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staygrade.listings import RATING
from staygrade.queries import cleaning, encoding, exploration, feed, preparation, runs
from tests.odd_tables import city_table, make_delivery, feed_table, make_listing

ALL, MISSING = "(all)", "(missing)"
EMAIL = "host_verifications_email"
LA, NY = "Los Angeles", "New York"
DAY = "2023-06-01"


def table(column_names, *rows):
    return pa.table(dict(zip(column_names.split(), zip(*rows))))


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory, odd_dir):
    def make_row(listing_id, host_id, rating, price, amenities, **overrides):
        fields = {"price": price, "amenities": amenities, RATING: rating}
        return make_listing(
            listing_id=listing_id, host_id=host_id, **fields, **overrides
        )

    duplicate_row = make_row(1, 7, 5.0, "$100", "['Wifi', 'Wifi', 'Oven']")
    dirty_row = make_row(
        3, 8, None, "ask", "[", bathrooms=nan, bathrooms_text="1.5 shared baths"
    )
    dirty_row.update(host_is_superhost="f", instant_bookable="T")
    dirty_row.update(minimum_nights=365.0, maximum_nights=366.0)
    la_rows = [
        duplicate_row,
        duplicate_row,
        make_row(2, 7, 3.0, "$300", "['Oven']", beds=nan),
        dirty_row,
    ]
    ny_rows = [make_row(1, 7, 4.5, "$40", '["Wifi"]', room_type="Loft", beds=None)]
    deliveries = [
        make_delivery(1, amenities="['Oven', 'Sauna']"),
        make_delivery(2, city="Rome", room_type=None),
    ]
    prepared = table(
        f"id city neighbourhood room_type price beds {RATING}",
        (1, "A", "North", "Room", 10.0, 1.0, 3.0),
        (2, "A", "North", "Home", 20.0, 1.0, 4.0),
        (3, "A", None, "Room", 60.0, 2.0, 5.0),
        (4, None, None, None, nan, 9.0, None),
    )
    schema = pq.read_schema(f"{odd_dir}/listings_prepared.parquet")
    tables = {
        "listings_la": city_table([row | {"license": None} for row in la_rows]),
        "listings_ny": city_table(
            [row | {"number_of_reviews": 1.0} for row in ny_rows]
        ),
        "listing_feed": feed_table(deliveries + deliveries[:1]),
        "listings_prepared": pa.Table.from_pylist(prepared.to_pylist(), schema),
        "x_train": table("id size", (1, 2.0), (2, 3.0), (3, 100.0)),
        "y_train": table(f"id {RATING}", (2, 5.0), (1, 4.0)),
        "x_test": table("id size", (1, 7.0)),
        "y_test": table(f"id {RATING}", (1, 3.0), (9, 1.0)),
        "model_runs": table(
            "run_id version model",
            (1, "v1", "linear"),
            *((n, "v1", "boosted") for n in (2, 3, 4)),
        ),
        "run_rounds": table(
            "run_id round_no val_rmse",
            *[(2, 0, 0.5), (4, 0, 0.6), (4, 1, 0.4), (4, 2, 0.4), (3, 0, nan)],
            *[(5, 0, 0.5), (5, 20, 0.5), (5, 21, 0.1)],
        ),
        # Run 1 has test residuals of 1, 0 and -2; run 2 has 0 and 1 on the first two of those rows.
        "run_predictions": table(
            "run_id id split y_true y_pred",
            *[(1, 1, "test", 3.0, 2.0)] * 2,
            (1, 3, "test", 2.0, 2.0),
            (1, 9, "test", 4.0, 6.0),
            (1, 5, "test", 1.0, nan),
            (1, 6, "train", 5.0, 4.5),
            (2, 3, "test", 2.0, 1.0),
            (2, 1, "test", 3.0, 3.0),
        ),
    }
    folder = tmp_path_factory.mktemp("small")
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


EXAMPLES = {
    preparation.numeric_feature_table: ("id = 4", [(4, *[0] * 10, 9, *[0] * 5)]),
    cleaning.drop_repeated_listings: (
        "true",
        [(0, LA, -5, 1, 2), (2, LA, 1, 2, 1), (3, LA, 4, 3, 1), (4, NY, -5, 1, 1)],
    ),
    cleaning.fill_bathrooms: ("row_no > 0", [(LA, 1, 1, 2), (LA, 4, 1.5, 1.5)]),
    cleaning.encode_flags_and_response_time: (
        "row_no > 0",
        [(LA, 1, 1, 1, 1, 2), (LA, 4, 0, 1, None, 2)],
    ),
    cleaning.null_night_outliers: ("n_outliers > 0", [(LA, 4, 365, None, *[2] * 6, 1)]),
    cleaning.validate_listings: (
        "true",
        [
            ("listings_la", 4, "amenities", "[", "bad_list", False),
            ("listings_la", 4, "instant_bookable", "T", "bad_flag", False),
            ("listings_la", 4, "price", "ask", "bad_amount", True),
        ],
    ),
    encoding.parse_list_columns: (
        "row_no IN (-2, 4)",
        [(LA, -2, ["email"], ["Wifi", "Wifi", "Oven"]), (LA, 4, ["email"], [])],
    ),
    encoding.top_amenities: ("true", [("Oven", 2, 3), ("Wifi", 1, 5)]),
    encoding.keep_top_amenities: (
        "row_no IN (-2, 4)",
        [(LA, -2, ["Wifi", "Wifi", "Oven"], 0), (LA, 4, [], 0)],
    ),
    encoding.multi_hot_verifications: (
        "row_no = -5",
        [(LA, -5, EMAIL, 1), (NY, -5, EMAIL, 1)],
    ),
    encoding.multi_hot_top_amenities: (
        "row_no != -2",
        [
            (LA, -5, [1, 1], 2),
            (LA, 1, [1, 0], 1),
            (LA, 4, [0, 0], 0),
            (NY, -5, [0, 1], 1),
        ],
    ),
    encoding.one_hot_categories: (
        "row_no = -5",
        [
            (LA, -5, "city_New York", 0),
            (LA, -5, "room_type_Private room", 1),
            (NY, -5, "city_New York", 1),
            (NY, -5, "room_type_Private room", 0),
        ],
    ),
    feed.upsert_listings: (
        "listing_id = 1",
        [
            (LA, 1, "kept", None, 7, DAY, "$100", 5),
            (NY, 1, "updated", 1, 1, DAY, "$100.00", 2),
            ("Rome", 1, "inserted", 2, 1, DAY, "$100.00", 2),
        ],
    ),
    feed.append_new_listings: (
        "true",
        [(1, 5, NY, 1, DAY, "$100.00"), (2, 6, "Rome", 1, DAY, "$100.00")],
    ),
    runs.early_stop_rounds: (
        "true",
        [(2, 0, 0.5, 0, False), (4, 1, 0.4, 2, False), (5, 0, 0.5, 20, True)],
    ),
    cleaning.count_missing_values: (
        "column_name IN ('beds', 'number_of_reviews')",
        [
            (LA, "beds", 4, 1, 0.25),
            (LA, "number_of_reviews", 4, 4, 1),
            (NY, "beds", 1, 1, 1),
            (NY, "number_of_reviews", 1, 0, 0),
        ],
    ),
    encoding.category_counts: (
        "column_name = 'room_type'",
        [("room_type", "Loft", 1, 0.2), ("room_type", "Private room", 4, 0.8)],
    ),
    encoding.list_vocabulary: (
        "true",
        [
            ("amenities", "Oven", 0, 3, 3),
            ("amenities", "Wifi", 1, 5, 3),
            ("host_verifications", "email", 0, 5, 5),
        ],
    ),
    encoding.encode_new_listings: (
        "true",
        [
            (1, ["amenities_Oven", "city_New York", EMAIL, "room_type_Private room"]),
            (2, ["amenities_Wifi", EMAIL]),
        ],
    ),
    preparation.write_split_files: (
        "true",
        [
            ("v1_X_test", "size", 1, 1, 7),
            ("v1_X_train", "size", 1, 2, 5),
            ("v1_processed", RATING, 2, 3, 12),
            ("v1_processed", "size", 1, 3, 12),
            ("v1_y_test", RATING, 1, 1, 3),
            ("v1_y_train", RATING, 1, 2, 9),
        ],
    ),
    runs.prediction_range: (
        "run_id = 1",
        [(1, "test", 2, 4, 2, 6, 2, 6), (1, "train", 5, 5, 4.5, 4.5, 4.5, 5)],
    ),
    runs.prediction_preview: (
        "run_id = 1",
        [(1, 1, 1, 3, 2, 1), (1, 2, 3, 2, 2, 0), (1, 3, 9, 4, 6, -2)],
    ),
    runs.residual_profile: (
        "run_id = 1",
        [(1, 0, 2, 2, 0.5, 0.5), (1, 19, 1, 6, -2, 0)],
    ),
    runs.actual_vs_predicted: (
        "run_id = 1",
        [(1, 0, 0, 1, 2, 6), (1, 5, 0, 1, 2, 6), (1, 10, 19, 1, 2, 6)],
    ),
    runs.rank_trials: (
        "true",
        [(2, "v1", 2, 0.5, 0), (3, "v1", 3, None, None), (4, "v1", 1, 0.4, 1)],
    ),
    runs.error_by_segment: (
        "run_id = 1",
        [(1, MISSING, MISSING, 1, -2, 2, 2), (1, "A", "Room", 2, 0.5, 0.5, sqrt(0.5))],
    ),
    runs.trials_against_baseline: ("true", [(2, 1, 2, sqrt(0.5), sqrt(0.5), 1, 1)]),
    runs.export_metrics_summary: (
        "run_id = 1",
        [(1, "mae", 0.5, 1), (1, "r2", 0, -1.5), (1, "rmse", 0.5, sqrt(5 / 3))],
    ),
    exploration.numeric_profile: (
        "column_name IN ('latitude', 'price')",
        [
            ("latitude", 0, 4, *[None] * 7),
            ("price", 3, 1, 30, sqrt(700), 10, 15, 20, 40, 60),
        ],
    ),
    exploration.feature_rating_correlation: (
        "n_rows > 0",
        [("beds", 3, sqrt(3) / 2, sqrt(3) / 2), ("price", 3, 50 / sqrt(2800), 1)],
    ),
    exploration.amenity_rating_lift: (
        "true",
        [
            (LA, "Oven", 2, 4, None, None),
            (LA, "Wifi", 1, 5, 3, 2),
            (NY, "Wifi", 1, 4.5, None, None),
        ],
    ),
    exploration.rating_by_segment: (
        "depth < 2 OR neighbourhood = 'North'",
        [
            (0, ALL, ALL, ALL, 4, 3, 4, 4, 20),
            (1, MISSING, ALL, ALL, 1, 0, None, None, None),
            (1, "A", ALL, ALL, 3, 3, 4, 4, 20),
            (2, "A", "North", ALL, 2, 2, 3.5, 3.5, 15),
            (3, "A", "North", "Home", 1, 1, 4, 4, 20),
            (3, "A", "North", "Room", 1, 1, 3, 3, 10),
        ],
    ),
    exploration.host_portfolios: (
        "true",
        [(7, 3, 2, 0.75, 12.5 / 3, 100), (8, 1, 1, 0.25, None, None)],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_expected_rows(spark, small_dir, query):
    predicate, expected = EXAMPLES[query]
    actual = sorted(map(tuple, query(spark, small_dir).filter(predicate).collect()))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(v) if isinstance(v, int | float) else v for v in expected_row
        )
