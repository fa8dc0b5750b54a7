"""Tests for schemas, CSV I/O, keyed tables and the shared scratch directory."""

import math
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playworth.sources import scratch
from playworth.sources.csv_files import read_csv, write_csv
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.running_totals import RunningTotals
from playworth.sources.schemas import SchemaError, conform_to_schema
from playworth.sources.warehouse import Warehouse, write_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_csv_folder,
    collect_sorted,
    session_settings,
    write_csv_file,
)
from tests.warehouses import EDGE_CASE_TEXTS


def test_conform_selects_columns_by_name_and_widens_numeric_types(spark):
    source_df = make_df(
        spark, [("x", 1, "007")], extra="string", AMOUNT="int", id="string"
    )
    conformed_df = conform_to_schema(
        source_df, {"id": "string", "amount": "decimal(18,5)"}, "input"
    )
    assert conformed_df.dtypes == [("id", "string"), ("amount", "decimal(18,5)")]


def test_conform_reports_missing_columns_and_type_mismatches(spark):
    source_df = make_df(spark, [(7,)], id="bigint")
    with pytest.raises(SchemaError, match="input lacks the columns: flag, amount"):
        conform_to_schema(
            source_df, {"id": "bigint", "flag": "boolean", "amount": "double"}, "input"
        )
    with pytest.raises(SchemaError, match="id is bigint, not string"):
        conform_to_schema(source_df, {"id": "string"}, "input")


@pytest.mark.parametrize(
    ("fitting", "too_fine", "declared"),
    [
        ("0.96540", "0.96545", "decimal(6,4)"),
        ("0.000010", "0.000004", "decimal(18,5)"),
        ("7.0D", "7.9D", "bigint"),
        ("0.96D", "1e30D", "decimal(6,4)"),
        ("7L", "5000000000L", "int"),
    ],
)
def test_conform_rejects_lossy_numeric_casts(spark, fitting, too_fine, declared):
    def conform_literal(literal):
        source_df = spark.sql(f"SELECT explode(array({literal}, NULL)) AS Amount")
        return collect_sorted(
            conform_to_schema(source_df, {"amount": declared}, "input")
        )

    assert conform_literal(fitting) == [(Decimal(fitting.rstrip("DL")),), (None,)]
    with pytest.raises(Exception, match="in input, Amount does not fit"):
        conform_literal(too_fine)


def test_warehouse_supports_per_table_locations(spark, tiny_dir, empty_dir):
    locations = {"players": f"{tiny_dir}/players.parquet"}
    warehouse = Warehouse(spark, empty_dir, locations)
    assert (
        warehouse.table("wallets").isEmpty()
        and not warehouse.table("players").isEmpty()
    )
    with pytest.raises(SchemaError, match="nor a location is given for wallets"):
        Warehouse(spark, locations=locations).table("wallets")


def test_warehouse_supports_catalog_database(spark, tiny_dir):
    players_df = Warehouse(spark, tiny_dir).table("players")
    write_table(players_df.limit(1), "table:default.players")
    write_table(players_df, "table:default.players")
    assert collect_sorted(
        Warehouse(spark, "table:default").table("players")
    ) == collect_sorted(players_df)


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    # Synthetic strings that CSV parsers often mishandle.
    csv_edge_cases = [
        "cr\rlf\r\n",
        "\r",
        '\\"',
        "ends\\",
        "#hash",
        "\t",
        '"',
        '""',
        "null",
        "\0",
        "x" * 5000,
    ]
    texts = [text for text in EDGE_CASE_TEXTS if text] + csv_edge_cases + ["007", None]
    doubles = [
        0.1 + 0.2,
        1e-310,
        123456789.12345678,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [(text, i, doubles[i % len(doubles)]) for i, text in enumerate(texts)]
    schema = {"text": "string", "position": "bigint", "value": "double"}
    write_csv(make_df(spark, rows, **schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema).collect(), rows)
    assert {record["text"] or None for record in read_csv_folder(tmp_path)} == set(
        texts
    )


@pytest.mark.usefixtures("spread_out")
def test_line_numbers_follow_sort_order_of_multi_file_export(spark, tmp_path):
    ids = [f"user\n{i:03d}" for i in range(200)]
    write_csv(
        make_df(spark, [(user_id,) for user_id in reversed(ids)], id="string"),
        str(tmp_path),
        ["id"],
    )
    assert len(list(tmp_path.glob("*.csv"))) > 1
    numbered_df = read_csv(
        spark, str(tmp_path), {"line": "bigint", "id": "string"}, position="line"
    )
    assert collect_sorted(numbered_df) == list(enumerate(ids, 2))


def test_single_line_mode_splits_file_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    ids = [f"user {i}" for i in range(3000)]
    path = write_csv_file(
        tmp_path / "large.csv", ["id"], [[user_id] for user_id in ids]
    )
    schema = {"line": "bigint", "id": "string"}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        numbered_df = read_csv(spark, path, schema, position="line", single_line=True)
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_sorted(numbered_df) == list(enumerate(ids, 2))


def test_csv_columns_are_read_by_name(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "a.csv", ["AMOUNT", "OTHER", "ID"], [["5", "x", "007"]]
    )
    assert collect_sorted(read_csv(spark, path, {"id": "string", "amount": "int"})) == [
        ("007", 5)
    ]
    with pytest.raises(SchemaError, match="days"):
        read_csv(spark, path, {"id": "string", "days": "int"})


def test_read_csv_parses_thousands_separators(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "a.csv", ["theo", "bonus"], [["-1,234.50", "1,000"]]
    )
    assert collect_sorted(
        read_csv(spark, path, {"theo": "double", "bonus": "int"})
    ) == [(-1234.5, 1000)]


@pytest.mark.parametrize(
    ("header", "line", "complaint"),
    [
        (["id", "amount"], ["u", "1,5"], "amount is not int: 1,5"),
        (["id", "amount"], ["u", "many"], "amount is not int: many"),
        (["id", "amount"], ["u", "1", "234"], "MALFORMED"),
        (["amount", "id"], ["1", "2"], "header does not conform"),
    ],
)
def test_read_csv_raises_on_malformed_input(spark, tmp_path, header, line, complaint):
    write_csv_file(tmp_path / "good.csv", ["id", "amount"], [["user", "1"]] * 5)
    write_csv_file(tmp_path / "other.csv", header, [line])
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), {"id": "string", "amount": "int"}).collect()


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        for write in (write_csv, write_table):
            with pytest.raises(FileExistsError):
                write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def batch(spark, values):
    return make_df(spark, list(values.items()), key="string", value="int")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), batch(spark, {}).schema, ["key"], max_change_sets=2
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, table):
    assert collect_sorted(table.read()) == []
    expected_state = {}
    batches = [
        {"a": 1, None: 2, "b": 0},
        {"a": 0, "b": 3},
        {},
        {None: 0, "a": 4},
        {None: 5},
        {"b": 0},
    ]
    for values in batches:
        table.upsert(batch(spark, values), deleted=F.col("value") == 0)
        expected_state |= values
        assert_same_rows(
            table.read().collect(), [item for item in expected_state.items() if item[1]]
        )


def test_compacts_only_buckets_over_change_set_limit_and_supersedes_old_dirs(
    spark, table
):
    def list_superseded_dirs():
        return [Path(path).name.lstrip("0") for path in table.superseded()]

    table.upsert(batch(spark, {str(key): key for key in range(100)}))
    for value in range(5):
        table.upsert(batch(spark, {"7": value}))
    assert list_superseded_dirs() == [
        "2-changes",
        "3-changes",
        "4-snapshot",
        "5-changes",
        "6-changes",
    ]
    assert spark.read.parquet(f"{table.folder}/*7-snapshot").count() < 25
    assert table.read().count() == 100
    table.replace(table.read())
    assert list_superseded_dirs()[:4] == [
        "1-snapshot",
        "2-changes",
        "3-changes",
        "4-snapshot",
    ]


def test_key_lookup_reads_only_matching_buckets(spark, table):
    table.upsert(batch(spark, {None: -1, **{str(key): key for key in range(100)}}))
    table.upsert(batch(spark, {"7": 70, "8": 80}))
    matched_df = table.matching(batch(spark, {"7": 0, None: 0}).select("key"))
    assert collect_sorted(matched_df) == [("7", 70), (None, -1)]
    assert len({Path(path).parent.name for path in matched_df.inputFiles()}) <= 2


def test_running_totals_are_idempotent_per_batch_id(spark, tmp_path):
    totals = RunningTotals(batch(spark, {}), str(tmp_path), ["key"])
    for batch_id, values in [
        (0, {"a": 1, None: 2}),
        *[(1, {"a": 10, "b": None, None: 20})] * 2,
    ]:
        totals.add(batch(spark, values), batch_id)
    assert collect_sorted(totals.read()) == [("a", 11), ("b", None), (None, 22)]


def test_running_totals_rewrite_for_large_batch_and_upsert_for_small_batch(
    spark, tmp_path
):
    totals = RunningTotals(batch(spark, {}), str(tmp_path), ["key"])
    keys = [None, *map(str, range(399))]
    totals.add(batch(spark, dict.fromkeys(keys, 1)), 0)
    large_batch_df = batch(spark, dict.fromkeys(keys[:200], 5))
    for _ in range(2):
        updated_df = totals.add(large_batch_df.union(large_batch_df), 1)
        assert_same_rows(updated_df.collect(), [(key, 11) for key in keys[:200]])
    assert len({Path(path).parent.parent for path in totals.read().inputFiles()}) == 1

    assert collect_sorted(totals.add(batch(spark, {"398": 2}), 2)) == [("398", 3)]
    assert spark.read.parquet(f"{tmp_path}/*-changes").count() == 1
    expected = dict.fromkeys(keys, 1) | dict.fromkeys(keys[:200], 11) | {"398": 3}
    assert_same_rows(totals.read().collect(), expected.items())


def test_interrupted_upsert_preserves_previous_state(spark, table, tmp_path):
    table.upsert(batch(spark, {"a": 1}))
    table.upsert(batch(spark, {"a": 2, "b": 2}))
    # Remove the second batch's _SUCCESS marker to simulate an interrupted write.
    next(tmp_path.glob("*-changes/_SUCCESS")).unlink()
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(batch(spark, {"c": 3}))
    assert collect_sorted(KeyedTable.open(spark, str(tmp_path)).read()) == [
        ("a", 1),
        ("c", 3),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch.new_scratch_path(spark, "test")
    second_path = scratch.new_scratch_path(spark, "test")
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_DIR_KEY, None
    ) or scratch.get_checkpoint_dir(spark)
    assert first_path != second_path
    assert second_path.startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
