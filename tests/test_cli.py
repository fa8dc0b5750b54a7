"""CLI tests that chain commands as an operator would."""

import json
import shutil

import pytest

from playworth.cli import COMMANDS, main
from playworth.cli.options import OutputPath
from playworth.queries.catalog import discover_queries
from tests.helpers import read_csv_folder, collect_sorted

DATE_ARGS = "--history-start 2025-01-01 --kpi-start 2025-12-01"
SCOPE_ARGS = f"{DATE_ARGS} --sites SITE01 SITE02 --provider STUDIO_A --default-rtp 0.9"
PRICING_ARGS = "--max-clusters 3 --offer-rate 0.2 --offer-step 5"
RESPONSE_ARGS = "--label Regulars --redemption-rate 0.5"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("playworth.cli.job_session", lambda _: spark)
    return lambda command: main(command.split())


def test_individual_stages_match_plan_command_report(run, spark, awkward_dir, tmp_path):
    out = tmp_path
    run(f"extract --warehouse {awkward_dir} {SCOPE_ARGS} --output {out}/weekly")
    output_args = (
        f"--users {out}/users --summary {out}/summary --centres {out}/centres.json"
    )
    run(f"segment --input {out}/weekly {output_args} {PRICING_ARGS}")
    run(
        f"publish --input {out}/users --cohort table:regulars --quarantine {out}/set_aside"
    )
    run(f"project --cohort table:regulars {RESPONSE_ARGS} --output {out}/report")
    run(
        f"plan --warehouse {awkward_dir} {SCOPE_ARGS} {PRICING_ARGS} {RESPONSE_ARGS} --output {out}/all"
    )

    (report,) = read_csv_folder(out / "report")
    assert (report["cohort_type"], report["redemption_rate"]) == ("Regulars", "0.5")
    assert read_csv_folder(out / "all" / "roi_report") == [report]

    run(
        f"label --cohort table:regulars --centres {out}/all/centres.json --output {out}/labelled"
    )
    run(
        f"follow-scores --input {out}/weekly --centres {out}/centres.json --output {out}/stream"
    )
    run(f"snapshot --table {out}/stream/scores --output {out}/streamed")
    expected_clusters = collect_sorted(
        spark.table("regulars").selectExpr("ggpass_id", "cluster - 1")
    )
    for name in ("labelled", "streamed"):
        assert (
            collect_sorted(spark.read.parquet(f"{out}/{name}"), "ggpass_id", "cluster")
            == expected_clusters
        )

    run(f"holdout --cohort table:regulars --control-share 1 --output {out}/split")
    control_rows = read_csv_folder(out / "split" / "control")
    assert len(control_rows) == int(report["num_targeted_players"]) > 0


@pytest.mark.parametrize(
    "command",
    [
        "suppress --warehouse {data} --strict-exclusions --output {out}",
        "load --delivery {data}/gameplay.parquet --name first --warehouse {out}",
        "refresh --delivery {data}/gameplay.parquet --name first --warehouse {data} "
        "--output {out} " + SCOPE_ARGS,
        "freeze --warehouse {data} --cutoff 2026-01-05 --output {out}",
        "merge --history wallets --batch {data}/wallets.parquet --output {out}",
        "predict-lapse --warehouse {data} --as-of 2026-01-05 --output {out}",
        "predict-value --warehouse {data} --as-of 2026-01-05 --horizon-days 7 --output {out}",
        "recommend-offers --warehouse {data} --as-of 2026-01-20 --output {out}",
        "query latest_game_rtp --warehouse {data} --output {out}",
        "follow-weekly-theo --warehouse {data} --output {out}",
        "follow-consent --warehouse {data} --output {out}",
        "follow-eligibility --warehouse {data} --output {out}",
        "follow-nicknames --warehouse {data} --history-start 2025-01-01 --output {out}",
        "follow-restricted-play --warehouse {data} --output {out}",
        "follow-site-totals --warehouse {data} --output {out}",
        "follow-mailing-spend --sends {data}/bonus_offers.parquet "
        "--claims {data}/bonus_offers.parquet --output {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_standalone_commands_write_output(run, awkward_dir, tmp_path, command):
    run(command.format(data=awkward_dir, out=tmp_path))
    assert list(tmp_path.rglob("part-*"))


def test_trained_model_reports_metrics_and_rescores_offers(
    run, spark, awkward_dir, tmp_path
):
    out = tmp_path
    warehouse_arg = f"--warehouse {awkward_dir}"
    run(f"learn-redemption {warehouse_arg} --as-of 2026-01-01 --output {out}")
    offers_arg = f"--offers {awkward_dir}/bonus_offers.parquet"
    run(
        f"score-offers {warehouse_arg} {offers_arg} --model {out}/model.json --output {out}/again"
    )

    predictions = collect_sorted(spark.read.parquet(f"{out}/predictions"))
    assert (
        json.loads((out / "quality.json").read_text())["rows"] == len(predictions) > 0
    )
    assert set(predictions) < set(collect_sorted(spark.read.parquet(f"{out}/again")))


def test_fixed_k_segmentation_saves_model_for_label_and_refit(
    run, spark, tiny_dir, tmp_path
):
    out = tmp_path
    gameplay_arg = f"--source gameplay={tiny_dir}/gameplay.parquet"
    run(f"extract --warehouse {tiny_dir} {SCOPE_ARGS} --output {out}/weekly")
    model_args = f"--models {out}/models --model-name tiers"
    output_args = (
        f"--users {out}/users --summary {out}/summary --centres {out}/centres.json"
    )
    run(
        f"segment --input {out}/weekly --clusters 4 {output_args} {model_args} --model-date 2026-01-01"
    )
    bonuses = [
        (row["cluster"], int(row["cb_amount"]))
        for row in read_csv_folder(out / "summary")
    ]
    assert [tier for tier, _ in sorted(bonuses, key=lambda pair: pair[1])] == [
        "1",
        "2",
        "3",
        "4",
    ]

    refit_args = f"--first-day 2026-01-05 --last-day 2026-01-11 --first-centres {out}/centres.json"
    run(
        f"refit {gameplay_arg} --source game_rtp={tiny_dir}/game_rtp.parquet {model_args} {refit_args}"
    )
    run(
        f"import --input {out}/users --cohort {out}/imported --quarantine {out}/set_aside"
    )
    run(
        f"publish --input {out}/users --cohort {out}/cohort --quarantine {out}/set_aside"
    )
    saved_model_args = (
        f"--centres {out}/models --model-name tiers --model-date 2026-01-04"
    )
    run(f"label --cohort {out}/cohort {saved_model_args} --output {out}/labelled")

    assert spark.read.parquet(f"{out}/models").count() == 8
    imported_df = spark.read.parquet(f"{out}/imported")
    labelled_rows = collect_sorted(
        spark.read.parquet(f"{out}/labelled"), "ggpass_id", "cluster", "cb_amount"
    )
    assert labelled_rows == collect_sorted(
        imported_df.selectExpr("ggpass_id", "cluster - 1", "cb_amount")
    )


@pytest.mark.parametrize(
    "command",
    [
        "label --cohort {data}/cohort.parquet --centres {data}.json --output {data}/cohort.parquet",
        "label --cohort table:linked --centres {data}.json --output {data}/cohort.parquet",
        "query assign_offers --warehouse {data} --output {data}/cohort.parquet",
        "query assign_offers --warehouse {data} --output table:linked",
        "suppress --warehouse {data} --output {data}",
        "suppress --source players={data}/cohort.parquet --output {data}/cohort.parquet/inside",
        "holdout --cohort {data}/cohort.parquet --output {data}",
    ],
)
def test_rejects_output_path_overlapping_input(
    run, spark, tiny_dir, tmp_path, capsys, command
):
    cohort_dir = tmp_path / "cohort.parquet"
    cohort_dir.mkdir()
    shutil.copy(f"{tiny_dir}/cohort.parquet", cohort_dir / "part-0.parquet")
    table_name = f"linked_{tmp_path.name}"
    spark.catalog.createTable(table_name, str(cohort_dir))
    with pytest.raises(SystemExit, match="1"):
        run(command.replace("linked", table_name).format(data=tmp_path))
    assert "overlap" in capsys.readouterr().err
    assert [path.name for path in cohort_dir.iterdir()] == ["part-0.parquet"]


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_declares_an_output_path(name):
    _, flags = COMMANDS[name]
    assert any(settings.get("type") is OutputPath for settings in flags.values())


def test_invalid_input_exits_with_error_message(run, empty_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            f"project --cohort {empty_dir}/players.parquet {RESPONSE_ARGS} --output {tmp_path}"
        )
    assert "lacks the columns: ggpass_id" in capsys.readouterr().err


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"usage: playworth {name}" in capsys.readouterr().out


def test_every_named_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
