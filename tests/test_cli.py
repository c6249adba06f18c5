import json

from staygrade.cli import main
from staygrade.listings import LISTING_COLUMNS
from staygrade.sources import editions
from staygrade.streaming.ingest import read_loaded
from tests.odd_tables import as_csv, make_listing


def test_cli_commands_end_to_end(spark, tmp_path, capsys):
    rows = [
        make_listing(listing_id=n, price=f"${n}", review_scores_rating=n / 10)
        for n in range(30)
    ]
    csv_path = tmp_path / "exports" / "city=Town" / "1.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(as_csv(rows + rows[:5], LISTING_COLUMNS))

    def run_cli(command):
        main(command.format(home=tmp_path, file=csv_path).split())
        return capsys.readouterr().out

    dir_args = (
        "--data-dir {home}/data --model-dir {home}/models --results-dir {home}/results"
    )
    run_cli(
        "prepare --exports {home}/exports --data-dir {home}/data --version v2 --no-drop-repeats"
    )
    edition = editions.require_latest(spark, f"{tmp_path}/data/v2")
    assert edition.read("v2_processed").count() == 35
    assert run_cli("editions --output {home}/data/v2") == f"current {edition.folder}\n"
    assert "rmse" in run_cli(f"train {dir_args} --version v2")

    scores_path = run_cli(
        "score --listings {file} --city Town --keep listing_id price"
        " --model {home}/models/v2_linear_regression --output-dir {home}/scores"
    )
    scores_df = spark.read.parquet(scores_path.strip())
    assert scores_df.filter("abs(y_pred - listing_id / 10) < 1e-9").count() == 35
    assert scores_df.filter("price = concat('$', listing_id)").count() == 35

    report = json.loads(run_cli(f"regress --table {edition.path('v2_processed')}"))
    assert report["sizes"] == {"train": 28, "test": 7}

    run_cli("ingest --landing {home}/exports --output-dir {home}/raw")
    assert read_loaded(spark, f"{tmp_path}/raw").count() == 35
    assert "|loaded|   35|" in run_cli(
        "salvage --exports {home}/exports --output-dir {home}/saved"
    )
    dir_args = "--model-dir {home}/models --results-dir {home}/results"
    assert "rmse" in run_cli("train-wide --city Town {file} " + dir_args)
