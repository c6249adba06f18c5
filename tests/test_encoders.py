import json
import math
import random
from collections import Counter

import pytest

from staygrade.operators.encoders import Encoder, fit_multi_hot, fit_one_hot
from staygrade.operators.vocabulary import collapse_rare_levels, top_elements
from staygrade.queries.encoding import encode_from_training_rows
from staygrade.session import MAX_FEATURES, create_local_df
from tests import brute_force
from tests.support import collect_dicts


def make_tags_df(spark, values):
    return create_local_df(
        spark, list(enumerate(values))[::-1], "id long, tags array<string>"
    )


def levels(spark, values):
    return create_local_df(spark, enumerate(values), "id long, kind string")


def collect_indicators(encoder, df):
    return [tuple(row)[1:] for row in sorted(encoder.transform(df).collect())]


@pytest.mark.parametrize(
    ("kinds", "k"), [(3, 5), (12, 5), (12, 12), (60, 10), (3000, 60)]
)
def test_top_elements_breaks_ties_by_first_occurrence(spark, kinds, k):
    rng = random.Random(kinds)
    values = [[str(rng.randrange(kinds)) for _ in range(5)] for _ in range(60)]
    expected = Counter(tag for tags in values for tag in tags).most_common(k)
    assert (
        list(top_elements(make_tags_df(spark, values), "tags", ["id"], k).items())
        == expected
    )


def test_top_elements_breaks_ties_within_long_array_by_position(spark):
    df = make_tags_df(spark, [[str(n) for n in range(900, 0, -1)], ["5"]])
    assert list(top_elements(df, "tags", ["id"], 3)) == ["5", "900", "899"]
    assert top_elements(df, "tags", ["id"], 0) == {}


def test_multi_hot_ignores_duplicates_nulls_and_unseen_elements(spark):
    encoder = Encoder.of(
        [fit_multi_hot(make_tags_df(spark, [["b", "a", "a"], []]), "tags")]
    )
    assert encoder.names == ["tags_a", "tags_b"]
    new_df = make_tags_df(spark, [["a", "a", "new"], [], None, [None, "b"]])
    assert collect_indicators(encoder, new_df) == [(1, 0), (0, 0), (0, 0), (0, 1)]


def test_one_hot_drops_first_sorted_level(spark):
    df = levels(spark, ["b", "a", "c", None])
    encoder = Encoder.of([fit_one_hot(df, "kind")])
    assert collect_indicators(encoder, df) == [(1, 0), (0, 0), (0, 1), (0, 0)]
    assert fit_one_hot(df, "kind", drop_first=False).values == ["a", "b", "c"]


def test_rare_and_unseen_levels_map_to_other(spark):
    df = levels(spark, ["A"] * 3 + ["Z"] * 3 + ["rare"] * 2 + [None])
    collapsed = collapse_rare_levels(df, "kind", 3).collect()
    assert Counter(row.kind for row in collapsed) == {
        "A": 3,
        "Z": 3,
        "Other": 2,
        None: 1,
    }
    encoder = Encoder.of([fit_one_hot(df, "kind", min_rows=3)])
    assert encoder.names == ["kind_other", "kind_z"]
    new_df = levels(spark, ["A", "Z", "rare", "new", None])
    assert collect_indicators(encoder, new_df) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 0),
        (0, 0),
    ]


def test_column_names_are_sanitized_and_survive_json_round_trip(spark):
    values = ["Wifi", "WiFi", "wifi 2", "a.b", "`", "畳", "Café", "count"]
    df = make_tags_df(spark, [[value] for value in sorted(values)])
    encoder = Encoder.of([fit_multi_hot(df, "tags")], reserved=["TAGS_COUNT"])
    assert len({*encoder.names, "tags_count"}) == len(values) + 1
    assert all(
        name.isidentifier() and name.isascii() and name.islower()
        for name in encoder.names
    )
    loaded = Encoder.from_json(json.loads(json.dumps(encoder.to_json())))
    assert loaded == encoder
    assert [row.index(1) for row in collect_indicators(loaded, df)] == list(
        range(len(values))
    )


def test_encoder_handles_empty_vocabulary(spark):
    df = make_tags_df(spark, [[], None])
    encoder = Encoder.of([fit_multi_hot(df, "tags")])
    encoded_df = encoder.transform(df)
    assert tuple(
        encoded_df.select(encoder.active_labels(), encoder.as_array()).first()
    ) == ([], [])
    assert encoder.long_form(encoded_df, ["id"]).count() == 0


def test_exceeding_max_features_raises_instead_of_truncating(spark, setting):
    setting(MAX_FEATURES.setting, 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_one_hot(levels(spark, "abc"), "kind")


def test_test_rows_do_not_leak_into_encoding(spark, data_dir):
    actual = {
        (row["city"], row["row_no"]): row
        for row in collect_dicts(encode_from_training_rows(spark, data_dir))
    }
    rows = [
        row | actual[row["city"], row["row_no"]]
        for row in brute_force.city_rows(data_dir)
    ]
    assert sum(row["split"] == "test" for row in rows) == math.ceil(len(actual) / 5)
    _, get_labels = brute_force.fit_indicator_encoder(
        [row for row in rows if row["split"] == "train"]
    )
    assert all(row["indicators"] == get_labels(row) for row in rows)
