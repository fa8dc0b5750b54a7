"""Streaming jobs match their batch results across restarts and a replayed micro-batch."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from playworth.config import ContactRules
from playworth.operators.versions import HISTORIES
from playworth.plans.load import GameplayStore
from playworth.queries import audience, extraction, streams
from playworth.queries.standard import SAVED_CENTROIDS, SCOPE
from playworth.sources.schemas import CLAIMS, INGESTED_GAMEPLAY, SENDS, WEEKLY_COLUMNS
from playworth.sources.warehouse import Warehouse, stream_table, write_table
from playworth.streaming import accounts, play, site_totals
from playworth.streaming.mailings import build_mailing_spend_job
from playworth.streaming.scores import build_segment_scores_job
from playworth.streaming.site_totals import follow_site_totals
from tests.helpers import (
    assert_matches_sql,
    make_df,
    read_csv_folder,
    collect_sorted,
    write_csv_file,
)
from tests.warehouses import (
    generate_edge_case_tables,
    make_eligible_player_tables,
    make_table_dfs,
    make_gameplay_row,
    write_table_file,
)

HISTORY_NAMES = [history.name for history in HISTORIES]


class StreamingWarehouse(Warehouse):
    """A warehouse whose tables start empty and gain one Parquet file per ``deliver`` call."""

    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.folder, self.deliveries = folder, 0
        for name in (*HISTORY_NAMES, "gameplay"):
            (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, **tables):
        self.deliveries += 1
        for name, rows in tables.items():
            write_table_file(
                self.folder / f"{name}.parquet/{self.deliveries}.parquet", name, rows
            )

    def histories(self):
        return {name: self.stream(name) for name in HISTORY_NAMES}


def crash_before_commit(job):
    """Run a job and fail it after it writes a micro-batch but before the checkpoint commit."""

    def inject_failure(write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return write_and_fail

    flows = [flow._replace(store=inject_failure(flow.store)) for flow in job.flows]
    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, flows=flows).catch_up()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingWarehouse(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def static(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def replay(inbox):
    """Stream the edge-case tables in three batches, restarting the job for each batch."""

    def run(table_names, build_job):
        tables = generate_edge_case_tables(seed=1)
        for batch_index in range(3):
            inbox.deliver(
                **{name: tables[name][batch_index::3] for name in table_names}
            )
            if batch_index == 1:
                crash_before_commit(build_job())
            else:
                result_df = build_job().catch_up()
        return result_df

    return run


def test_weekly_theo(replay, inbox, static, folder):
    rtp_df = static.table("game_rtp")
    result_df = replay(
        ["gameplay"],
        lambda: play.build_weekly_theo_job(inbox.stream("gameplay"), rtp_df, folder),
    )
    assert_matches_sql(result_df, extraction.WEEKLY_USER_THEO_SQL, static.root)


def test_weekly_theo_streams_incremental_fact_table_loads(
    spark, static, tmp_path, folder
):
    store = GameplayStore(spark, f"{tmp_path}/store")
    gameplay = generate_edge_case_tables(seed=1)["gameplay"]
    for batch_index, batch_name in enumerate(["7", "late"]):
        store.load(
            make_table_dfs(spark, {"gameplay": gameplay[batch_index::2]})["gameplay"],
            batch_name,
        )
        gameplay_stream = Warehouse(spark, store.folder).stream("gameplay")
        result_df = play.build_weekly_theo_job(
            gameplay_stream, static.table("game_rtp"), folder
        ).catch_up()
    loaded_rows_cte = "WITH gameplay AS (FROM gameplay WHERE gp_id IS NOT NULL)"
    assert_matches_sql(
        result_df, f"{loaded_rows_cte} {extraction.WEEKLY_USER_THEO_SQL}", static.root
    )


def test_streams_from_catalog_table(spark, static, folder):
    write_table(static.table("consent"), "table:default.consent")
    consent_stream = Warehouse(spark, "table:default").stream("consent")
    result_df = accounts.build_consent_job(consent_stream, folder).catch_up()
    assert_matches_sql(result_df, streams.CONSENT_STATE_SQL, static.root)


def test_shared_nicknames(replay, inbox, static, folder):
    history_start = SCOPE.history_start
    result_df = replay(
        ["gameplay"],
        lambda: play.build_shared_nicknames_job(
            inbox.stream("gameplay"), history_start, folder
        ),
    )
    assert_matches_sql(result_df, streams.SHARED_NICKNAMES_SQL, static.root)


def test_restricted_play(replay, inbox, static, folder):
    limits_df = static.table("game_limits")
    result_df = replay(
        ["gameplay"],
        lambda: play.build_restricted_play_job(
            inbox.stream("gameplay"), limits_df, folder
        ),
    )
    assert_matches_sql(result_df, streams.RESTRICTED_PLAY_SQL, static.root)


def test_site_totals(replay, inbox, static, folder):
    result_df = replay(
        ["gameplay"],
        lambda: follow_site_totals(inbox.stream("gameplay", INGESTED_GAMEPLAY), folder),
    )
    assert_matches_sql(result_df, streams.DAILY_SITE_TOTALS_SQL, static.root)


def test_large_day_is_deduplicated_with_bounded_task_size(inbox, folder, monkeypatch):
    monkeypatch.setattr(site_totals, "_ROWS_PER_TASK", 100, raising=False)
    records = [
        make_gameplay_row(bet=bet, loaded_at=datetime(2025, 12, 9))
        for bet in range(3000)
    ]
    duplicates = [
        record | {"loaded_at": datetime(2025, 12, 2)} for record in records[::10]
    ]
    inbox.deliver(gameplay=records)
    inbox.deliver(gameplay=duplicates)
    totals_df = follow_site_totals(
        inbox.stream("gameplay", INGESTED_GAMEPLAY), folder
    ).catch_up()

    assert collect_sorted(totals_df) == [
        (date(2025, 12, 1), "SITE01", 3000, 300, 2700, 4_498_500, 3000)
    ]
    # Each task writes one file, so a file's row count is the size of its task.
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(folder, "arrivals").rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 3000 and max(rows_per_file) <= 200


def test_consent(replay, inbox, static, folder):
    result_df = replay(
        ["consent"], lambda: accounts.build_consent_job(inbox.stream("consent"), folder)
    )
    assert_matches_sql(result_df, streams.CONSENT_STATE_SQL, static.root)


def test_eligibility(replay, inbox, static, folder):
    players_df = static.table("players")
    result_df = replay(
        HISTORY_NAMES,
        lambda: accounts.build_eligibility_job(players_df, inbox.histories(), folder),
    )
    assert_matches_sql(result_df, streams.CONTACT_LIST_SQL, static.root)


def test_strict_eligibility(replay, inbox, static, folder):
    players_df = static.table("players")
    rules = ContactRules(strict=True)
    result_df = replay(
        HISTORY_NAMES,
        lambda: accounts.build_eligibility_job(
            players_df, inbox.histories(), folder, rules
        ),
    )
    eligible_df = result_df.where("is_eligible").select("gp_id")
    assert_matches_sql(eligible_df, audience.ELIGIBLE_PLAYERS_STRICT_SQL, static.root)


def test_player_loses_and_regains_eligibility(spark, inbox, folder):
    histories = make_eligible_player_tables(1, 2, 4)
    first_player, second_player, late_player = histories.pop("players")
    registrations = [first_player, second_player, (103, 3, 203, "A")]

    def collect_eligibility():
        players_df = make_table_dfs(spark, {"players": registrations})["players"]
        return collect_sorted(
            accounts.build_eligibility_job(
                players_df, inbox.histories(), folder
            ).catch_up()
        )

    inbox.deliver(**histories)
    assert collect_eligibility() == [(1, True), (2, True), (3, False)]
    inbox.deliver(wallets=[(201, "A", False, datetime(2025, 3, 1))])
    assert collect_eligibility() == [(1, False), (2, True), (3, False)]
    assert spark.read.parquet(f"{folder}/players/*-changes").count() == 1

    registrations.append(late_player)
    inbox.deliver(
        wallets=[(201, "A", True, datetime(2025, 4, 1)), (202, "A", False, None)]
    )
    assert collect_eligibility() == [(1, True), (2, True), (3, False), (4, True)]


def test_players_are_listed_before_any_history_records_arrive(spark, inbox, folder):
    def collect_eligibility(*player_ids):
        players_df = make_table_dfs(
            spark, {"players": make_eligible_player_tables(*player_ids)["players"]}
        )["players"]
        job = accounts.build_eligibility_job(players_df, inbox.histories(), folder)
        return collect_sorted(job.catch_up())

    assert collect_eligibility(1, 2) == [(1, False), (2, False)]
    assert collect_eligibility(2, 3) == [(2, False), (3, False)]


@pytest.fixture
def parts_read(monkeypatch, folder):
    """Run a job's next micro-batch and return the partitions it reads from each given table."""
    read_parquet = DataFrameReader.parquet
    read_paths = []

    def parquet_spy(reader, *paths):
        read_paths.extend(map(Path, paths))
        return read_parquet(reader, *paths)

    def run(job, *table_names):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", parquet_spy)
            replace(job, result=lambda: None, prepare=None).catch_up()
        paths_per_table = [
            [path for path in read_paths if path.is_relative_to(f"{folder}/{name}")]
            for name in table_names
        ]
        return [
            {path.name for path in paths if "changes" not in path.name}
            for paths in paths_per_table
        ]

    return run


@pytest.mark.parametrize("table", ["alerts", "arrivals", "totals", "holders"])
def test_small_gameplay_batch_reads_one_partition(
    spark, inbox, folder, parts_read, table
):
    limits_df = make_table_dfs(
        spark, {"game_limits": [(1, "A", True, None, None, None)]}
    )["game_limits"]

    def build_job():
        gameplay_stream = inbox.stream("gameplay", INGESTED_GAMEPLAY)
        if table == "holders":
            return play.build_shared_nicknames_job(
                gameplay_stream, SCOPE.history_start, folder
            )
        if table == "alerts":
            return play.build_restricted_play_job(gameplay_stream, limits_df, folder)
        return follow_site_totals(gameplay_stream, folder)

    inbox.deliver(
        gameplay=[
            make_gameplay_row(f"2025-12-{day}", nickname=str(day))
            for day in range(10, 22)
        ]
    )
    build_job().catch_up()
    inbox.deliver(gameplay=[make_gameplay_row("2025-12-15", nickname="20")])
    assert [len(partitions) for partitions in parts_read(build_job(), table)] == [1]


def test_small_history_batch_reads_few_buckets(spark, inbox, folder, parts_read):
    histories = make_eligible_player_tables(*range(1, 60))
    players_df = make_table_dfs(spark, {"players": histories.pop("players")})["players"]
    inbox.deliver(**histories)
    accounts.build_eligibility_job(players_df, inbox.histories(), folder).catch_up()
    inbox.deliver(account_status=[(7, "A", "CLOSED", datetime(2025, 3, 1))])
    job = accounts.build_eligibility_job(players_df, inbox.histories(), folder)
    index_buckets, record_buckets, player_buckets = parts_read(
        job, "index", "records", "players"
    )
    assert (
        len(index_buckets) == 1 and 1 <= len(record_buckets) <= 3 and not player_buckets
    )
    assert collect_sorted(job.result().where("NOT is_eligible")) == [(7, False)]


def test_claims_are_counted_once_regardless_of_arrival_order(spark, tmp_path, folder):
    def append_and_build_job(sends, claims):
        input_streams = []
        for name, rows, schema in (("sends", sends, SENDS), ("claims", claims, CLAIMS)):
            make_df(spark, rows, **schema).write.parquet(
                f"{tmp_path}/{name}", mode="append"
            )
            input_streams.append(stream_table(spark, f"{tmp_path}/{name}", schema))
        return build_mailing_spend_job(*input_streams, folder)

    sent_at = datetime(2026, 1, 5, 8)
    sends = [(1, sent_at, False, 100), (2, sent_at, None, None), (3, sent_at, True, 0)]
    initial_df = append_and_build_job(sends, [(4, sent_at, 33)]).catch_up()
    assert collect_sorted(initial_df, "offers", "claims", "cash_paid") == [(1, 0, 0)]
    crash_before_commit(
        append_and_build_job(
            [(4, sent_at, False, 300), (5, None, False, 0)], [(1, sent_at, None)]
        )
    )
    assert collect_sorted(
        append_and_build_job(sends[:1], [(2, sent_at, 0), (3, sent_at, 9)]).catch_up()
    ) == [
        (sent_at.date(), 3, 3, 1, 400, 33, pytest.approx(66), pytest.approx(0.5)),
        (None, 1, 0, 0, 0, 0, 0, None),
    ]


def test_running_job_drops_reversed_week_and_restores_it_on_new_bet(
    spark, inbox, folder
):
    rtp_df = make_table_dfs(spark, {"game_rtp": []})["game_rtp"]
    job = play.build_weekly_theo_job(inbox.stream("gameplay"), rtp_df, folder)
    original_conf = spark.conf.getAll
    (query,) = job.start(every="100 milliseconds")
    assert spark.conf.getAll == original_conf
    snapshots = []
    try:
        for row in (
            make_gameplay_row(bet=10),
            make_gameplay_row("2025-12-02", bet=-10),
            make_gameplay_row(bet=3),
        ):
            inbox.deliver(gameplay=[row])
            query.processAllAvailable()
            snapshots.append(
                collect_sorted(job.result(), "game_week", "bet", "days_played")
            )
    finally:
        query.stop()
    assert snapshots == [[(date(2025, 12, 1), 10, 1)], [], [(date(2025, 12, 1), 3, 2)]]


def test_segment_scores_update_as_files_arrive(spark, tmp_path, folder):
    def write_csv_and_build_job(filename, *records):
        csv_rows = [
            [days, theo, *[""] * 7, user, "2025-12-01"] for user, theo, days in records
        ]
        write_csv_file(tmp_path / "weekly" / filename, WEEKLY_COLUMNS[::-1], csv_rows)
        return build_segment_scores_job(
            spark, f"{tmp_path}/weekly", SAVED_CENTROIDS, 10, folder
        )

    initial_df = write_csv_and_build_job(
        "1.csv", ("rises", "15", "1"), ("falls", "15", "1"), ("", "99", "1")
    ).catch_up()
    assert collect_sorted(initial_df) == [
        ("falls", 1, 15, 1, 0),
        ("rises", 1, 15, 1, 0),
    ]
    crash_before_commit(
        write_csv_and_build_job(
            "2.csv", ("rises", "1,185", "7"), ("rises", "#VALUE!", "1")
        )
    )
    final_df = write_csv_and_build_job(
        "3.csv", ("falls", "NA", "1"), ("rises", "600", "7")
    ).catch_up()
    assert collect_sorted(final_df) == [("rises", 3, 600, 5, 3)]
    assert [row["theo_win"] for row in read_csv_folder(f"{folder}/quarantine")] == [
        "#VALUE!"
    ]


def test_segment_scores_read_single_line_csv_without_bet_or_ggr(
    spark, tmp_path, folder
):
    header = [name for name in WEEKLY_COLUMNS if name not in ("bet", "ggr")]
    write_csv_file(
        tmp_path / "weekly" / "1.csv", header, [["", "u", *[""] * 5, "15", "1"]]
    )
    job = build_segment_scores_job(
        spark, f"{tmp_path}/weekly", SAVED_CENTROIDS, 10, folder, True
    )
    assert collect_sorted(job.catch_up()) == [("u", 1, 15, 1, 0)]
