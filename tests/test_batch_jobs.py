"""Test batch job outputs, rerun behaviour and crash recovery."""

from dataclasses import replace
from datetime import date, datetime
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from playworth.config import Segmentation
from playworth.operators.versions import ACCOUNT_STATUS
from playworth.operators.weekly_kpi import EXTRACT_TABLES, weekly_kpi
from playworth.plans import campaign, freeze, load, upkeep
from playworth.plans.extract import run_extraction
from playworth.plans.project import run_projection
from playworth.plans.publish import export_holdout, import_user_list, publish_user_list
from playworth.plans.upkeep import (
    RefreshConflictError,
    upsert_latest_versions,
    refresh_weekly_table,
)
from playworth.queries import segmentation
from playworth.queries.extraction import WEEKLY_KPI_SQL
from playworth.queries.standard import CAMPAIGN, SCOPE
from playworth.sources.schemas import COHORT, GAMEPLAY, WEEKLY_COLUMNS, SchemaError
from playworth.sources.warehouse import Warehouse
from tests.helpers import (
    make_arrow_table,
    connect_duckdb,
    read_csv_folder,
    collect_sorted,
    write_csv_file,
)
from tests.warehouses import (
    generate_edge_case_tables,
    make_eligible_player_tables,
    make_table_dfs,
    make_gameplay_row,
    write_warehouse,
)

SMALL_CAMPAIGN = replace(CAMPAIGN, segmentation=Segmentation(max_clusters=4))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


def test_extraction_rerun_overwrites_export(spark, tmp_path):
    gameplay_rows = [
        make_gameplay_row(),
        make_gameplay_row("2025-12-08", bet=50, ggr=0, general_game_type="STUDIO_B"),
    ]
    warehouse = Warehouse(
        spark,
        write_warehouse(
            tmp_path, {**make_eligible_player_tables(1), "gameplay": gameplay_rows}
        ),
    )
    run_extraction(warehouse, SCOPE, f"{tmp_path}/export")
    run_extraction(warehouse, replace(SCOPE, provider="STUDIO_B"), f"{tmp_path}/export")

    (record,) = read_csv_folder(tmp_path / "export")
    assert tuple(record) == WEEKLY_COLUMNS
    assert record["game_week"] == "2025-12-08"
    assert (record["ggr"], record["theo_win"]) == ("0.0000000", "2.000000000")


def test_export_preserves_seven_decimal_bet_precision(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, make_eligible_player_tables(1))
    )
    gameplay_rows = [
        make_gameplay_row(bet="0.0000004"),
        make_gameplay_row(bet="12.3456789"),
    ]
    high_precision_table = make_arrow_table(
        gameplay_rows, {**GAMEPLAY, "bet": "decimal(20,7)"}
    )
    pq.write_table(high_precision_table, warehouse.location("gameplay"))
    run_extraction(warehouse, SCOPE, f"{tmp_path}/export")
    (record,) = read_csv_folder(tmp_path / "export")
    assert (record["bet"], record["theo_win"]) == ("12.3456793", "0.49382717200")


def test_missing_column_fails_jobs_before_writing_output(spark, tmp_path):
    warehouse = Warehouse(spark, write_warehouse(tmp_path, {}))
    output_dir = tmp_path / "output"
    pq.write_table(
        make_arrow_table([], {"gp_id": "bigint"}), tmp_path / "accounts.parquet"
    )
    with pytest.raises(SchemaError, match="accounts.parquet lacks .*is_self_excluded"):
        run_extraction(warehouse, SCOPE, str(output_dir))
    with pytest.raises(SchemaError):
        campaign.plan_campaign(warehouse, CAMPAIGN, str(output_dir))
    with pytest.raises(SchemaError, match="cb_amount"):
        run_projection(spark, warehouse.location("players"), "label", str(output_dir))
    assert not output_dir.exists()


def test_interrupted_campaign_resumes_at_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, awkward_dir)
    output_dir = tmp_path / "stopped"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(campaign, "segment_audience", stop)
        campaign.plan_campaign(warehouse, SMALL_CAMPAIGN, str(output_dir))
    with monkeypatch.context() as patch:
        patch.setattr(campaign, "weekly_kpi", stop)
        report = campaign.plan_campaign(
            warehouse, SMALL_CAMPAIGN, str(output_dir)
        ).first()
        # A completed run is not resumed, so the next run repeats the extraction.
        with pytest.raises(SimulatedCrash):
            campaign.plan_campaign(warehouse, SMALL_CAMPAIGN, str(output_dir))

    assert (
        report
        == campaign.plan_campaign(
            warehouse, SMALL_CAMPAIGN, f"{tmp_path}/whole"
        ).first()
    )
    query = f"""SELECT avg(theo_win) AS theo FROM ({WEEKLY_KPI_SQL}) WHERE ggpass_id <> ''
                GROUP BY ggpass_id HAVING theo >= 10"""
    theo_per_user = connect_duckdb(awkward_dir).sql(query).df().theo
    assert report.num_targeted_players == len(theo_per_user)
    assert len(read_csv_folder(output_dir / "segmented_users")) == len(theo_per_user)
    assert report.avg_total_theo_per_player_week == pytest.approx(
        theo_per_user.mean(), abs=0.005
    )
    assert 0 <= report.avg_offer_amount - theo_per_user.mean() / 10 < 10
    assert (
        float(read_csv_folder(output_dir / "roi_report")[0]["roi_pct"])
        == report.roi_pct
    )
    assert read_csv_folder(output_dir / "weekly_kpi") and read_csv_folder(
        output_dir / "cluster_summary"
    )


def test_interrupted_campaign_restarts_when_config_changes(
    spark, empty_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, empty_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(campaign, "segment_audience", stop)
        campaign.plan_campaign(warehouse, CAMPAIGN, str(tmp_path))
    monkeypatch.setattr(campaign, "weekly_kpi", stop)
    with pytest.raises(SimulatedCrash):
        campaign.plan_campaign(warehouse, SMALL_CAMPAIGN, str(tmp_path))


def test_campaign_without_users_reports_zero_counts_and_null_roi(spark, empty_dir):
    report = segmentation.plan_campaign(spark, empty_dir).first()
    assert (report.num_targeted_players, report.responding_users, report.roi_pct) == (
        0,
        0,
        None,
    )


def test_publish_quarantines_invalid_rows_and_preserves_table_on_failure(
    spark, tmp_path
):
    def publish_csv(filename, *rows):
        padded_rows = [[*row, *[""] * (len(COHORT) - len(row))] for row in rows]
        path = write_csv_file(tmp_path / filename, list(COHORT), padded_rows)
        return publish_user_list(
            spark, path, f"{tmp_path}/table", f"{tmp_path}/set_aside"
        )

    publish_csv("old.csv", ["gone", 1])
    published_df = publish_csv("new.csv", ["007", 5, 2], ["007", 3, ""], ["", 4, 1])
    assert collect_sorted(published_df, "ggpass_id", "row_no", "cluster") == [
        ("007", 3, None)
    ]
    quarantine_reasons = {
        row["row_no"]: row["reason"] for row in read_csv_folder(tmp_path / "set_aside")
    }
    assert quarantine_reasons == {"4": "no_user", "5": "repeated_user"}

    with pytest.raises(Exception, match="cluster is not int"):
        publish_csv("broken.csv", ["u", 1, "gold"])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/table"), "ggpass_id") == [
        ("007",)
    ]


def test_holdout_export_writes_separate_mailing_and_control_lists(
    spark, tiny_dir, tmp_path
):
    users_df = Warehouse(spark, tiny_dir).table("cohort")
    assignments = export_holdout(
        users_df, str(tmp_path), Fraction(1, 3), seed=1
    ).collect()
    for name, is_control in (("mailing", False), ("control", True)):
        exported_ids = sorted(
            record["ggpass_id"] for record in read_csv_folder(tmp_path / name)
        )
        assert exported_ids
        assert exported_ids == sorted(
            row.ggpass_id for row in assignments if row.is_control == is_control
        )


def test_batches_are_loaded_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    def make_batch_df(*rows):
        return make_table_dfs(spark, {"gameplay": rows})["gameplay"]

    store = load.GameplayStore(spark, str(tmp_path))
    assert store.totals().isEmpty()
    store.load(
        make_batch_df(
            make_gameplay_row(),
            make_gameplay_row(),
            make_gameplay_row(None),
            make_gameplay_row(player=None),
        ),
        "01",
    )
    late_df = make_batch_df(
        make_gameplay_row(bet=7),
        make_gameplay_row("2025-12-02"),
        make_gameplay_row(None, player=None),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(load.files, "write_json", stop)
        store.load(late_df, "1")
    assert [store.load(late_df, "1"), store.load(late_df, "1")] == [True, False]

    assert collect_sorted(
        store.totals(), "aggregated_at", "outcome", "row_count", "bet"
    ) == [
        (date(2025, 12, 1), "no_player", 1, 100),
        (date(2025, 12, 1), "stored", 3, 207),
        (date(2025, 12, 2), "stored", 1, 100),
        (None, "no_date", 2, 200),
    ]
    assert (tmp_path / "gameplay.parquet" / "aggregated_at=2025-12-02").is_dir()
    assert Warehouse(spark, str(tmp_path)).table("gameplay").count() == 4
    with pytest.raises(ValueError):
        store.load(late_df, "../elsewhere")


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    early_rows = [make_gameplay_row(player=player) for player in (1, 2, 3, 4)]
    late_rows = [
        make_gameplay_row("2025-12-02", player=2),
        make_gameplay_row("2025-06-01", player=99, nickname="nick3"),
        make_gameplay_row("2025-12-09", player=4, bet=0, site_id=None),
    ]
    initial_tables = make_table_dfs(
        spark,
        {
            **make_eligible_player_tables(1, 2, 3, 4),
            "game_rtp": [],
            "gameplay": early_rows,
        },
    )
    incremental_tables = initial_tables | make_table_dfs(spark, {"gameplay": late_rows})
    full_tables = initial_tables | make_table_dfs(
        spark, {"gameplay": early_rows + late_rows}
    )
    refresh_weekly_table(initial_tables, "early", SCOPE, str(tmp_path))
    table, changes_df = refresh_weekly_table(
        incremental_tables, "late", SCOPE, str(tmp_path)
    )

    assert collect_sorted(changes_df, "ggpass_id", "site_id", "change_type") == [
        ("u-1", "SITE01", "unchanged"),
        ("u-2", "SITE01", "updated"),
        ("u-3", "SITE01", "deleted"),
        ("u-4", "SITE01", "deleted"),
        ("u-4", None, "inserted"),
    ]
    assert spark.read.parquet(f"{tmp_path}/*-changes").count() == 4
    _, rerun_changes_df = refresh_weekly_table(
        incremental_tables, "late", SCOPE, str(tmp_path)
    )
    assert collect_sorted(rerun_changes_df, "change_type") == [("unchanged",)] * 3
    assert collect_sorted(table.read()) == collect_sorted(
        weekly_kpi(full_tables, SCOPE)
    )


def test_large_batch_leaves_state_tables_compacted(spark, tmp_path):
    early_rows = [make_gameplay_row(player=player) for player in range(1, 81)]
    late_rows = [
        make_gameplay_row("2025-12-02", player=player) for player in range(1, 61)
    ]
    tables = make_table_dfs(
        spark,
        {
            **make_eligible_player_tables(*range(1, 81)),
            "game_rtp": [],
            "gameplay": early_rows,
        },
    )
    _, initial_changes_df = refresh_weekly_table(tables, "early", SCOPE, str(tmp_path))
    assert (
        collect_sorted(initial_changes_df, "bet", "change_type")
        == [(100, "inserted")] * 80
    )

    tables |= make_table_dfs(spark, {"gameplay": late_rows})
    _, changes_df = refresh_weekly_table(tables, "late", SCOPE, str(tmp_path))
    expected = [(100, 1, "unchanged")] * 20 + [(200, 2, "updated")] * 60
    assert collect_sorted(changes_df, "bet", "days_played", "change_type") == expected
    assert spark.read.parquet(f"{tmp_path}/*-changes").count() == 60
    for state_table in ("history", "weeks"):
        assert not list(tmp_path.glob(f"_state/{state_table}/*-changes"))


def test_refresh_applies_rate_and_account_updates_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    old_data = generate_edge_case_tables(seed=2)
    new_data = generate_edge_case_tables(seed=1)
    table_dir = str(tmp_path)
    first_batch = make_table_dfs(
        spark, old_data | {"gameplay": new_data["gameplay"][40:]}
    )
    second_batch = make_table_dfs(
        spark, new_data | {"gameplay": new_data["gameplay"][:40]}
    )
    refresh_weekly_table(first_batch, "first", SCOPE, table_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(upkeep, "eligible_players", stop)
        refresh_weekly_table(second_batch, "second", SCOPE, table_dir)
    with pytest.raises(RefreshConflictError, match="second was stopped"):
        refresh_weekly_table(second_batch, "third", SCOPE, table_dir)
    with pytest.raises(RefreshConflictError, match="another scope"):
        refresh_weekly_table(
            second_batch, "second", replace(SCOPE, provider="STUDIO_B"), table_dir
        )

    table, _ = refresh_weekly_table(second_batch, "second", SCOPE, table_dir)
    assert collect_sorted(table.read()) == collect_sorted(
        weekly_kpi(make_table_dfs(spark, new_data), SCOPE)
    )


def test_spreadsheet_import_computes_offers_and_quarantines_invalid_rows(
    spark, tmp_path
):
    header = ["GGPASS_ID", "Cluster", "AVG_WEEKLY_THEO_WIN", "AVG_WEEKLY_DAYS_PLAYED"]
    # The users and malformed values are synthetic test data.
    rows = [
        ["007", 1, "1,234.56", "2.00"],
        ["007", 1, "-34.56", "1.00"],
        ["a", 1, "1,5", ""],
        ["", 1, "9,000.00", "1.00"],
        ["b", 2, "0.01", "1.00"],
    ]
    upload_path = write_csv_file(tmp_path / "upload.csv", header, rows)
    table_dir = f"{tmp_path}/table"
    quarantine_dir = f"{tmp_path}/set_aside"
    import_user_list(spark, upload_path, table_dir, quarantine_dir)
    assert collect_sorted(
        import_user_list(
            spark, upload_path, table_dir, quarantine_dir, single_line=True
        )
    ) == [
        (2, "007", 1, 1234.56, 2, 60, "loaded"),
        (3, "007", 1, -34.56, 1, 60, "loaded"),
        (4, "a", 1, None, None, None, "unreadable"),
        (5, None, 1, 9000, 1, None, "incomplete"),
        (6, "b", 2, 0.01, 1, 10, "loaded"),
    ]
    quarantine_reasons = {
        row["avg_weekly_theo_win"]: row["reason"]
        for row in read_csv_folder(quarantine_dir)
    }
    assert quarantine_reasons == {"1,5": "unreadable", "9,000.00": "incomplete"}
    assert (
        run_projection(spark, table_dir, "list", f"{tmp_path}/roi")
        .first()
        .num_targeted_players
        == 2
    )


def test_snapshot_is_atomic_and_usable_for_extraction(spark, tmp_path, monkeypatch):
    cutoff = datetime(2026, 1, 5)
    snapshot_dir = tmp_path / "snapshot"
    gameplay_rows = [
        make_gameplay_row(loaded_at=loaded_at)
        for loaded_at in (None, datetime(2026, 1, 4), cutoff)
    ]
    warehouse_dir = write_warehouse(
        tmp_path / "live", {**make_eligible_player_tables(1), "gameplay": gameplay_rows}
    )
    rates_sql = "SELECT 'game0' game_code, 0.900000 GAME_RTP, timestamp(NULL) updated_at, 1 extra"
    spark.sql(rates_sql).write.parquet(f"{tmp_path}/rates")
    warehouse = Warehouse(spark, warehouse_dir, {"game_rtp": f"{tmp_path}/rates"})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(freeze.files, "rename", stop)
        freeze.freeze_sources(warehouse, cutoff, str(snapshot_dir))
    assert not list(snapshot_dir.iterdir())

    assert freeze.freeze_sources(warehouse, cutoff, str(snapshot_dir)).count() == 44
    assert (
        spark.read.parquet(f"{snapshot_dir}/game_rtp.parquet").dtypes
        == spark.sql(rates_sql).dtypes
    )
    weekly_df = weekly_kpi(
        Warehouse(spark, str(snapshot_dir)).tables(EXTRACT_TABLES), SCOPE
    )
    assert collect_sorted(weekly_df, "bet", "theo_win") == [(200, 20)]
    for conflicting_path in (str(snapshot_dir), f"{tmp_path}/rates/inside"):
        with pytest.raises(FileExistsError):
            freeze.freeze_sources(warehouse, cutoff, conflicting_path)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_upsert_result_is_independent_of_batch_order(spark, tmp_path, order):
    old_ts = datetime(2025, 1, 1)
    new_ts = datetime(2025, 2, 1)
    batches = [
        [
            (1, "A", "ACTIVE", old_ts),
            (2, "B", "ACTIVE", new_ts),
            (None, "A", "ACTIVE", new_ts),
        ],
        [(1, "A", None, new_ts), (2, "A", "CLOSED", new_ts), (3, None, "ACTIVE", None)],
        [(1, "A", "CLOSED", None), (2, "A", None, new_ts), (3, "A", "PENDING", None)],
    ]
    for batch_index in order:
        batch_df = make_table_dfs(spark, {"account_status": batches[batch_index]})[
            "account_status"
        ]
        table = upsert_latest_versions(batch_df, ACCOUNT_STATUS, str(tmp_path))
    assert collect_sorted(table.read()) == [
        (1, "A", None, new_ts),
        (2, "A", "CLOSED", new_ts),
        (3, "A", "PENDING", None),
    ]
