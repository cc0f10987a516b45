"""Tests for delimited exports, versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from offerlens import schemas
from offerlens.operators.attribution import attribute_offers
from offerlens.sources import delimited
from offerlens.sources.scratch import CHECKPOINT_DIR_KEY, get_shared_folder
from offerlens.sources.versioned import AppendTable, UpsertTable
from tests.campaigns import EDGE_CASE_CAMPAIGN, make_events_df, make_df
from tests.compare import assert_same_table, to_sorted_rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}

# Synthetic strings that a naive CSV writer or reader would corrupt.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    'x;"y"',
    '""',
    "a\nb",
    "a\r\nb",
    "\\",
    "#",
    "null",
    "person",
    "ミ\t",
    "x" * 50_000,
]


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), schemas.to_ddl(KEY_VALUE_SCHEMA))


def test_offers_round_trip_with_edge_case_strings(spark, tmp_path):
    person_offer_pairs = [
        (text, offer)
        for text in EDGE_CASE_STRINGS
        for offer in (text, "silent", "a-b-1.0")
    ]
    events = [
        (person, "offer received", 0, {"offer id": offer})
        for person, offer in person_offer_pairs
    ]
    offers = attribute_offers(
        make_events_df(spark, events),
        make_df(spark, "portfolio", EDGE_CASE_CAMPAIGN["portfolio"]),
    )
    delimited.save_offers(offers.repartition(5), str(tmp_path))
    assert_same_table(delimited.load_offers(spark, str(tmp_path)), offers, tolerance=0)


def test_save_customers_writes_header_and_overwrites_previous_export(
    spark, golden, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    delimited.save_customers(golden.customers, str(tmp_path))
    delimited.save_customers(
        golden.customers.where("person = 'p6'").coalesce(1), str(tmp_path)
    )
    (part_file,) = (tmp_path / delimited.CUSTOMER_TABLE).glob("part-*")
    header, line = part_file.read_text().splitlines()
    assert header == ";".join(schemas.CUSTOMERS_SCHEMA)
    assert line.startswith(";;p6;2018;;3.25;")
    assert (tmp_path / "notes.txt").exists()


def test_loading_incomplete_export_raises(spark, tmp_path):
    (tmp_path / delimited.OFFER_TABLE / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="not saved completely"):
        delimited.load_offers(spark, str(tmp_path))


def test_tables_saved_by_pandas_can_be_loaded(spark, golden, tmp_path):
    customers = golden.customers.toPandas().astype({"offers_viewed": float})
    offers = golden.offers.toPandas()
    customers.to_csv(tmp_path / delimited.CUSTOMER_TABLE, sep=";", index=False)
    offers.assign(channels=offers.channels.map(list)).to_csv(
        tmp_path / delimited.OFFER_TABLE, sep=";", index=False
    )
    assert_same_table(delimited.load_customers(spark, str(tmp_path)), golden.customers)
    assert_same_table(delimited.load_offers(spark, str(tmp_path)), golden.offers)

    customers.assign(age=55.5).to_csv(
        tmp_path / delimited.CUSTOMER_TABLE, sep=";", index=False
    )
    with pytest.raises(PySparkException, match="age is not a whole number"):
        delimited.load_customers(spark, str(tmp_path)).collect()


def test_writing_same_version_twice_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.latest_version() == -1 and table.batches().count() == 0
    for version in (0, 1, 1):
        table.write(rows(spark, a=version), version)
    assert to_sorted_rows(table.batches()) == [("a", 0, 0), ("a", 1, 1)]


def test_version_range_reads_are_unchanged_after_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    versions = [0, 3, 7, 7, 8, 15, 20, 63, 64]
    for version in versions:
        table.write(
            spark.range(1).selectExpr("'a' AS key", f"{version} AS value"), version
        )
    assert len(table.batches().inputFiles()) < len(
        list(tmp_path.glob("batch-*/*.parquet"))
    )
    for first, last in [(0, 64), (0, 62), (0, 6), (3, 15), (8, 63), (7, 7)]:
        assert to_sorted_rows(table.batches(first, last)) == [
            ("a", v, v) for v in sorted(set(versions)) if first <= v <= last
        ]


def test_writing_stale_version_after_checkpoint_loss_raises(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(rows(spark, a=1), 5)
    with pytest.raises(ValueError, match="past version 0"):
        table.write(rows(spark, a=2), 0)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.write(rows(spark, a=1))
    failing_df = rows(spark, a=2, b=3).withColumn(
        "value", expr("if(key = 'b', raise_error('stopped'), value)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.write(failing_df)
    assert dict(table.read().collect()) == {"a": 1}
    table.write(rows(spark, a=2, b=3))
    assert dict(table.read().collect()) == {"a": 2, "b": 3}


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=3
    )
    expected = [{}]
    for version, keys in enumerate(["ab", "bc", "c", "d", "ad", "a"]):
        table.write(rows(spark, **dict.fromkeys(keys, version)))
        expected.append(expected[-1] | dict.fromkeys(keys, version))
    assert len(list(tmp_path.glob("full-*"))) == 1
    assert [
        dict(table.read(as_of=version).collect()) for version in range(-1, 6)
    ] == expected


def make_stub_session(master, conf, checkpoint_dir=None):
    """Build a stub SparkSession, since a second real session would share the existing SparkContext."""
    checkpoint_dirs = [checkpoint_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1234"])
def test_shared_folder_uses_configured_checkpoint_dir(in_use):
    session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///work"}, in_use)
    assert (
        get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///work"
    )


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session) != ""


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_stub_session("yarn", {}))
