"""Builders for a small edge-case dataset. All data, including malformed text, is synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from staygrade import listings

NAN = math.nan
DATES = [
    *(
        "2024-01-01",
        "2023-12-31 23:00:00",
        "2024-02-29",
        "1500-03-01",
        "2019-07-14",
        "2021-01-30",
    ),
    *(
        "2023-02-30",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "2024-01-01\n",
        "0000-01-01",
        "",
        None,
    ),
]
AMOUNTS = [
    *("95%", "100%", "$1,250.00", "-$40", " 7 ", "1e2", ".5", "5.", "+3"),
    *("$", " % ", "", "€95", "1d", "NaN", "1 2", "0x10", "٣", "7\n", None, None, None),
]
LISTS = [
    *(
        "['email', 'phone']",
        '["Wifi", "WiFi", "Wifi"]',
        " [ 'a.b' , \"`tick`\" ] ",
        "[]",
        "['']",
    ),
    r"""['it\'s', "say \"hi\"", "caf\u00e9", "cafe\u0301", "\ud83c\udf31", "a\\"]""",
    """["a,b", "]", "it's", '\uff5e']""",
    *("['cut", "['a',]", "[1]", "[null]", "['a'] x", "", None),
]
_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}


def make_listing(**overrides):
    """Return a valid raw listing with optional field overrides."""
    numeric_defaults = {
        name: 2.0
        for name, dtype in listings.LISTING_TYPES.items()
        if dtype.typeName() == "double"
    }
    row = {
        **numeric_defaults,
        **dict.fromkeys(listings.DATE_COLUMNS, "2023-06-01"),
        **dict.fromkeys(listings.FLAG_COLUMNS, "t"),
        **dict.fromkeys(listings.RATE_COLUMNS, "90%"),
        "listing_id": 1,
        "host_id": 1,
        "description": "A room.",
        "host_response_time": "within a day",
        "host_verifications": "['email']",
        "property_type": "Flat",
        "room_type": "Private room",
        "bathrooms_text": "1 bath",
        "amenities": '["Wifi"]',
        "price": "$100.00",
    }
    return {name: row[name] for name in listings.LISTING_COLUMNS} | overrides


def make_edge_case_listing(rng):
    choice = rng.choice
    amenities = [f"item {rng.randrange(70)}" for _ in range(rng.randrange(9))]
    return make_listing(
        listing_id=choice([None, 7, 7, 7, *range(-3, 25)]),
        host_id=choice([None, 1, 1, 1, 2, 3, 2**62]),
        description=choice(
            [None, "", 'Say "hi",\r\nthen\n\nleave \\', "Café ", "x" * 40_000]
        ),
        host_response_time=choice([*listings.RESPONSE_TIMES, "Within a day", "", None]),
        host_verifications=choice(LISTS),
        amenities=choice([str(amenities)] * len(LISTS) + LISTS),
        property_type=choice(
            ["Flat"] * 8 + ["House"] * 3 + ["flat", "Flat ", "Other", "", None]
        ),
        room_type=choice(["Private room", "Entire home/apt", "Ünit", None]),
        bathrooms=choice([None, NAN, 0.0, 1.5]),
        bathrooms_text=choice(
            [None, "Half-bath", ".5 bath", "1,5 baths", "-2.5 or 3", "4. bath"]
        ),
        accommodates=choice([None, NAN, 1.0, 2.0, 4.0]),
        latitude=rng.uniform(33, 41),
        review_scores_rating=choice(
            [None, NAN, 0.0, *(rng.randrange(30, 51) / 10 for _ in range(20))]
        ),
        **{name: choice(DATES[:6] * 4 + DATES) for name in listings.DATE_COLUMNS},
        **{name: choice(AMOUNTS[:9] * 2 + AMOUNTS) for name in listings.AMOUNT_COLUMNS},
        **{
            name: choice(["t", "f", "T", " t", "", None])
            for name in listings.FLAG_COLUMNS
        },
        **{
            name: choice([None, NAN, -1.0, 30.0, 365.0, 365.5])
            for name in listings.NIGHT_COLUMNS
        },
    )


def listing_table(rows, **leading_types):
    """Build an Arrow table of listings, with the columns in ``leading_types`` placed first."""
    optional_columns = [
        name for name in listings.DATA_COLUMNS[-2:] if rows and name in rows[0]
    ]
    columns = (*listings.LISTING_COLUMNS, *optional_columns)
    types = {
        name: _ARROW_TYPES[listings.DATA_TYPES[name].typeName()] for name in columns
    }
    return pa.Table.from_pylist(rows, pa.schema(leading_types | types))


def city_table(rows):
    numbered_rows = [{"row_no": 3 * index - 5, **row} for index, row in enumerate(rows)]
    return listing_table(numbered_rows[::-1], row_no=pa.int64())


def feed_table(rows):
    return listing_table(
        rows, delivery_id=pa.int64(), captured_at=pa.timestamp("us"), city=pa.string()
    )


def make_delivery(number, day=1, city="New York", **overrides):
    captured_at = datetime(2024, 4, day, 23, 30)
    return {
        "delivery_id": number,
        "captured_at": captured_at,
        "city": city,
        **make_listing(**overrides),
    }


def as_csv(rows, columns, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [columns, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def _listing_tables(rng):
    la = [
        make_edge_case_listing(rng) | {"license": rng.choice([None, "A-1"])}
        for _ in range(150)
    ]
    ny = [
        make_edge_case_listing(rng) | {"number_of_reviews": rng.choice([NAN, 3.0, 8.0])}
        for _ in range(110)
    ]
    la += [la[0]] * 100 + [
        la[1] | {"beds": None},
        la[1] | {"beds": NAN},
        la[2] | {"license": "B"},
    ]
    ny += [la[3] | {"number_of_reviews": None}]

    listing_pool = [
        *(make_edge_case_listing(rng) for _ in range(50)),
        *la[:10],
        *ny[:10],
    ]
    feed_cities = ["Los Angeles", "New York", "new york"]
    feed = [
        make_delivery(
            10 * i,
            rng.randint(1, 3),
            rng.choice(feed_cities),
            **rng.choice(listing_pool),
        )
        for i in range(140)
    ]
    feed += feed[:9] + [feed[20]] * 70

    columns = list(listings.DATA_COLUMNS)
    malformed_csv = (
        as_csv(la[20:30], columns) + "1,2\n\n" + "," * 39 + '\n9.5,"N/A",x,y,,,,,,lots'
    )
    contents = [
        as_csv(la[:20], columns),
        as_csv(la[:20], columns),
        "\ufeff" + as_csv(ny[:60], columns[::-1], "\r\n") + "\r\n",
        as_csv(ny[60:70], ["id", *columns[1:20], " price"]),
        *(malformed_csv, "", "\ufeff", "\n\r\n", "only,a,header", '""\n""\n'),
    ]
    file_cities = [
        "Los Angeles",
        "Los Angeles",
        "New York",
        "São Paulo/+[1]%20",
        "",
    ] * 2
    files = pa.table(
        {"file_id": range(-1, 9), "city": file_cities, "content": contents}
    )
    return {
        "listings_la": city_table(la),
        "listings_ny": city_table(ny),
        "listing_feed": feed_table(feed),
        "listing_files": files,
    }


def _prepared_table(rng):
    def sample_column(values, dtype):
        return pa.array([rng.choice(values) for _ in range(120)], dtype)

    host_columns = ["host_is_superhost", "host_response_time", *listings.RATE_COLUMNS]
    property_columns = ["bathrooms", "bedrooms", "beds", "price", "minimum_nights"]
    double_values = [None, NAN, 0.0, -0.0, 1.0, 1.0, 2.5, -7.0, 400.0]
    return pa.table(
        {
            "id": [3 * i for i in range(120)],
            "city": sample_column([None, "A", "a", "(all)"], pa.string()),
            "neighbourhood": sample_column(
                [None, "(missing)", "", "North"], pa.string()
            ),
            "room_type": sample_column([None, "Room", "Home"], pa.string()),
            "instant_bookable": sample_column([None, True, False], pa.bool_()),
            "last_review": sample_column([None, date(2024, 1, 1)], pa.date32()),
            **{
                name: sample_column(double_values, pa.float64())
                for name in host_columns
            },
            "host_listings_count": sample_column([None, 1, 2**31 - 1], pa.int32()),
            "latitude": [rng.uniform(33, 41) for _ in range(120)],
            "longitude": sample_column([0.1], pa.float64()),
            "accommodates": sample_column([None, 1, 2, 3], pa.int32()),
            **{
                name: sample_column(double_values, pa.float64())
                for name in property_columns
            },
            "maximum_nights": sample_column([None, NAN], pa.float64()),
            "estimated_occupancy_l365d": [5.0] + [None] * 119,
            listings.RATING: sample_column(
                [None, NAN, 3.0, 4.1, 4.5, 4.5, 4.9, 5.0], pa.float64()
            ),
        }
    )


def _feature_tables(split, ids, seed):
    rng, n = np.random.default_rng(seed), len(ids)
    has_soap, is_new_york = rng.integers(0, 2, (2, n), dtype=np.int32)
    x = {
        "id": ids,
        "latitude": 34 + 6 * is_new_york + rng.normal(0, 0.1, n),
        "longitude": rng.normal(-100, 1, n),
        "price": rng.lognormal(5, 1, n),
        "minimum_nights": rng.choice([0.0, 2.0, 30.0], n),
        "host_response_rate": np.full(n, 0.1),
        "amenities_soap": has_soap,
        "amenities_shampoo": has_soap,
        "room_type_shared_room": 1 - has_soap,
        "city_new_york": is_new_york,
    }
    y = 4 + 0.3 * has_soap + 0.4 * (x["price"] > 150) + rng.normal(0, 0.1, n)
    # The last feature row has no label, and one label has no matching feature row.
    labels = pa.table({"id": [*ids[:-1], -99][::-1], listings.RATING: y[::-1]})
    return {f"x_{split}": pa.table(x), f"y_{split}": labels}


def _run_tables(rng):
    base_time = datetime(2024, 5, 1)
    runs, rounds, predictions = [], [], []
    for run_id in range(12):
        float_params = (
            "learning_rate",
            "subsample",
            "colsample_bytree",
            "gamma",
            "reg_alpha",
            "reg_lambda",
        )
        model = (
            "linear" if run_id in (0, 1, 2) else "Boosted" if run_id == 3 else "boosted"
        )
        version = {8: "007", 9: "a/b=c d", 10: ""}.get(run_id, f"v{run_id % 2}")
        runs.append(
            {
                "run_id": run_id,
                "version": version,
                "model": model,
                "started_at": base_time,
            }
            | {"n_estimators": None if run_id == 4 else 200, "max_depth": 12}
            | {
                name: NAN if (run_id, name) == (5, "gamma") else rng.random()
                for name in float_params
            }
        )
    for run_id in (*range(4, 11), 99):
        round_numbers = rng.sample(
            [*range(90), 70_000, 2**31 - 1], rng.choice([1, 30, 80])
        )
        for number in round_numbers:
            val_rmse = rng.choice(
                [None, NAN, *(rng.randrange(20, 40) / 100 for _ in range(9))]
            )
            rounds.append(
                {
                    "run_id": run_id,
                    "round_no": number,
                    "val_rmse": val_rmse,
                    "logged_at": base_time,
                }
            )
    for run_id in (*range(11), 99):
        for number in rng.sample(range(90), {6: 1, 0: 80}.get(run_id, 25)):
            y_true = (
                0.1
                if run_id in (7, 8)
                else rng.choice([None, NAN, 3.0, 4.0, 4.5, 4.5, 5.0])
            )
            y_pred = (
                y_true
                if run_id == 7
                else rng.choice([None, NAN, 4.0, 4.25, rng.uniform(3, 6)])
            )
            split = rng.choice(["test", "test", "test", "train", "Test"])
            predictions.append(
                {
                    "run_id": run_id,
                    "id": number,
                    "split": split,
                    "y_true": y_true,
                    "y_pred": y_pred,
                }
                | {"logged_at": base_time + timedelta(hours=number)}
            )

    def build_downcast_table(rows):
        table = pa.Table.from_pylist(rows)
        int32_columns = ("n_estimators", "max_depth", "round_no")
        types = {
            field.name: pa.int32() if field.name in int32_columns else field.type
            for field in table.schema
        }
        return table.cast(pa.schema(types))

    return {
        "model_runs": build_downcast_table(runs),
        "run_rounds": build_downcast_table(rounds + rounds[::7]),
        "run_predictions": build_downcast_table(
            predictions + predictions[::5] + [predictions[3]] * 150
        ),
    }


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    tables = {
        **_listing_tables(rng),
        "listings_prepared": _prepared_table(rng),
        **_feature_tables("train", list(range(0, 600, 2)), seed),
        **_feature_tables("test", list(range(500, 590)), seed + 1),
        **_run_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
