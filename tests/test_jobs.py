"""Tests for persisted batch job output, including failure recovery and idempotent reruns."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.datasets import make_delivery, create_dataframe, make_visit, write_rows
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tillwise.__main__ import main
from tillwise.models.releases import StoredModels
from tillwise.operators.feed import FeedChanges
from tillwise.operators.history import VisitHistory
from tillwise.operators.pricing import predict_visit_prices
from tillwise.plans import prediction, refresh
from tillwise.schema import FEED_SCHEMA
from tillwise.sources.editions import get_latest_snapshot
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import read_feed
from tillwise.sources.visit_files import CSV_SCHEMA

VISITS = [
    make_visit(
        seq,
        card=seq % 12,
        day=seq,
        brand=seq % 5,
        units=1 + seq % 12,
        precio_marca_1=1 + seq / 99,
    )
    for seq in range(120)
] + [make_visit(120, card=1, day=1, brand=99)]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def visits_path(tmp_path):
    return write_rows(tmp_path / "visits.parquet", VISITS)


@pytest.fixture
def csv_dir(tmp_path):
    lines = [",".join(str(row[name]) for name in CSV_SCHEMA.names) for row in VISITS]
    (tmp_path / "in").mkdir()
    for name, file_lines in {
        "a.csv": lines[:50],
        "b.csv": [*lines[50:], "not a visit"],
    }.items():
        (tmp_path / "in" / name).write_text(
            "\n".join([",".join(CSV_SCHEMA.names), *file_lines])
        )
    return str(tmp_path / "in")


def test_cli_writes_csv_profiles_from_csv_input(spark, csv_dir, tmp_path):
    for _ in range(2):
        main(
            [
                "profile-visit-files",
                "--input-path",
                csv_dir,
                "--output-dir",
                f"{tmp_path}/out",
            ]
        )

    expected_df = VisitHistory(create_dataframe(spark, VISITS)).profiles()
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/out/profiles", expected_df.schema, header=True),
        expected_df,
    )
    assert spark.read.csv(f"{tmp_path}/out/enriched_visits", header=True).count() == 120
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected_lines"), "line_no"
    ) == [(73,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/invalid_visits"), "failed_column"
    ) == [("id_marca",)]


def test_cli_writes_csv_prices_and_failed_publish_preserves_latest_snapshot(
    spark, csv_dir, small_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")
    format_args = ["--input-format", "csv", "--output-format", "csv"]
    main(
        [
            "predict-workflow",
            "--visits-path",
            csv_dir,
            "--model-dir",
            small_dir,
            "--output-dir",
            output_dir,
            *format_args,
        ]
    )
    snapshot_path = capsys.readouterr().out.strip()
    with pytest.raises(PySparkException, match="stopped"):
        prediction.publish(
            spark.range(5).selectExpr("bigint(raise_error('stopped')) AS id"),
            output_dir,
            "predictions",
            "csv",
        )

    assert get_latest_snapshot(spark, f"{output_dir}/predictions") == snapshot_path
    prices_df = spark.read.csv(snapshot_path, header=True)
    assert (prices_df.columns, prices_df.dropna().count()) == (
        ["visit_seq", "id_marca", "id", "cluster", "prices"],
        120 * 5,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/rejected_lines"), "line_text"
    ) == [("not a visit",)]
    republished = prediction.publish(prices_df, output_dir, "predictions", "csv")
    assert (republished.location, republished.rows.count()) == (
        get_latest_snapshot(spark, f"{output_dir}/predictions"),
        120 * 5,
    )


def test_feed_merge_is_idempotent_and_handles_out_of_order_feeds(
    spark, visits_path, tmp_path
):
    feeds = {
        "newer": [
            make_delivery(3, 9, make_visit(0, card=0, day=7, edad=None)),
            make_delivery(2, 9, make_visit(0, card=0, day=8)),
        ],
        "older": [
            make_delivery(8, 1, make_visit(0, card=0, day=9)),
            make_delivery(9, 1, make_visit(500, card=None, day=5)),
        ]
        * 2,
    }
    feed_paths = {
        name: write_rows(tmp_path / name, rows, FEED_SCHEMA)
        for name, rows in feeds.items()
    }
    for name in ("newer", "older", "newer"):
        visits_df = refresh.merge_visit_feed(
            spark, visits_path, feed_paths[name], str(tmp_path / "store")
        )
    upserted_rows = collect_sorted_tuples(
        visits_df.where("delivery_id IS NOT NULL"),
        "visit_seq",
        "delivery_id",
        "dia_visita",
        "edad",
    )
    assert (visits_df.count(), upserted_rows) == (
        122,
        [(0, 3, 7, None), (500, 9, 5, 1)],
    )
    assert len(list((tmp_path / "store" / "visits").iterdir())) == 2


def test_refresh_recovers_from_failure_before_commit(spark, tmp_path, monkeypatch):
    existing_visits = [
        make_visit(1, card=1, day=1, brand=1, units=1),
        make_visit(2, card=2, day=2),
        make_visit(3, 3, day=3, brand=3, units=1),
    ]
    reassigned_visit = make_visit(1, card=2, day=1, brand=1, units=1)
    paths = (
        write_rows(tmp_path / "visits.parquet", existing_visits),
        write_rows(
            tmp_path / "feed.parquet",
            [make_delivery(1, 1, reassigned_visit)],
            FEED_SCHEMA,
        ),
        str(tmp_path / "store"),
    )
    original_upsert = KeyedTable.upsert

    def fail_on_visits_upsert(table, *args, **kwargs):
        if table.path.endswith("visits"):
            raise SimulatedFailure
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(KeyedTable, "upsert", fail_on_visits_upsert)
        refresh.refresh_profiles(spark, *paths)
    for _ in range(2):
        profiles_df = refresh.refresh_profiles(spark, *paths)
    assert collect_sorted_tuples(profiles_df, "id", "touched") == [
        (2, True),
        (3, False),
    ]
    assert_same_rows(
        profiles_df.drop("touched"),
        VisitHistory(
            create_dataframe(spark, [reassigned_visit, *existing_visits[1:]])
        ).profiles(),
    )


def test_prediction_refresh_deduplicates_stored_prices_and_drops_stale_visits(
    spark, small_dir, tmp_path
):
    existing_visits = [
        make_visit(seq, card=seq % 4, day=seq, brand=1 + seq % 5, units=1)
        for seq in range(200)
    ]
    changed_visits = [
        {**existing_visits[0], "id": 1},
        {**existing_visits[1], "id_marca": 99},
        {**existing_visits[2], "ultima_marca_comprada": None},
    ]
    visits_path = write_rows(tmp_path / "visits.parquet", existing_visits)
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        [
            make_delivery(delivery_id, 1, row)
            for delivery_id, row in enumerate(changed_visits)
        ],
        FEED_SCHEMA,
    )
    prices_df = refresh.refresh_predictions(
        spark, visits_path, feed_path, small_dir, str(tmp_path / "store")
    )

    merged_history = VisitHistory(
        create_dataframe(spark, changed_visits + existing_visits[3:])
    )
    expected_df = predict_visit_prices(
        merged_history, *StoredModels.open(spark, small_dir).load()
    ).selectExpr("*", "id != 3 AS touched")
    assert_same_rows(prices_df, expected_df)
    assert spark.read.parquet(f"{tmp_path}/store/prediction*/*").count() < 20


@pytest.mark.parametrize("heavy_visits", [0, 140])
def test_large_feed_merge_shares_shuffle_with_profile_aggregation(
    scaled_out, spark, tmp_path, capsys, heavy_visits
):
    customer_ids = [i % 10 for i in range(100)] + [20, 21] * (heavy_visits // 2)
    existing_visits = {
        seq: make_visit(seq, customer_id, day=seq % 17, brand=1 + seq % 3, units=1)
        for seq, customer_id in enumerate(customer_ids)
    }
    updates = {
        0: {"id": 1},
        2: {"id_marca": 99},
        3: {"id": None},
        4: {"dia_visita": 50},
        5: {"id": 20},
        100: {"id": 6},
    }
    updates |= {900: {"id": 30}, 901: {"id": 7, "cantidad": -1}}
    changed_visits = {
        seq: {
            **existing_visits.get(seq, existing_visits[0]),
            "visit_seq": seq,
            **update,
        }
        for seq, update in updates.items()
    }
    base_df = create_dataframe(scaled_out, list(existing_visits.values()), FEED_SCHEMA)
    table = KeyedTable(
        scaled_out, str(tmp_path / "visits"), FEED_SCHEMA, ["visit_seq"], base_df
    )
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        [make_delivery(seq, 1, row) for seq, row in changed_visits.items()],
        FEED_SCHEMA,
    )
    history = FeedChanges.of(
        table, read_feed(scaled_out, feed_path), version=0
    ).touched_histories()

    expected = VisitHistory(
        create_dataframe(
            spark,
            [
                row
                for row in (existing_visits | changed_visits).values()
                if row["id"] not in (8, 9, 21)
            ],
        )
    )
    assert_same_rows(history.profiles(), expected.profiles())
    assert_same_rows(history.visits.select(*expected.visits.columns), expected.visits)
    assert history.cards.ids == ((20, 21) if heavy_visits else ())
    if not heavy_visits:
        history.profiles().explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.fixture
def profile_passes(monkeypatch):
    """Spy on `VisitHistory.profiles` and return a list that records the instance used in each call."""
    calls = []
    original_profiles = VisitHistory.profiles

    def record_call(history, *args, **kwargs):
        calls.append(history)
        return original_profiles(history, *args, **kwargs)

    monkeypatch.setattr(VisitHistory, "profiles", record_call)
    return calls
