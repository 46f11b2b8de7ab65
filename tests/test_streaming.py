"""Tests that streaming jobs match the batch result regardless of arrival order, crashes and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.datasets import (
    BASE_TIMESTAMP,
    UNBALANCED_BODIES,
    create_dataframe,
    read_table,
    make_visit,
    write_rows,
)
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    get_selected_cases,
    collect_sorted_tuples,
)
from tillwise.operators import distribution
from tillwise.operators.history import VisitHistory
from tillwise.operators.recency import RECENCY_COLUMNS
from tillwise.plans.prediction import load_pricing_inputs
from tillwise.queries.folder import visits_path
from tillwise.schema import REQUEST_SCHEMA, SEGMENT_FEATURES
from tillwise.sources.filesystem import list_names
from tillwise.sources.scratch import checkpoint, get_checkpoint_dir
from tillwise.streaming.feed import BrandDemandJob, PriceErrorJob
from tillwise.streaming.requests import (
    PriceScoringJob,
    RequestTrafficJob,
    RoutedScoringJob,
    SegmentScoringJob,
)
from tillwise.streaming.visits import CustomerSegmentationJob, VisitEnrichmentJob


def price_error(spark, data_dir, output_dir):
    data, models = load_pricing_inputs(spark, visits_path(data_dir), data_dir)
    return PriceErrorJob(spark, checkpoint(data.customers), models, output_dir)


def ignore_model_dir(job_cls):
    return lambda spark, _, output_dir: job_cls(spark, output_dir)


STREAMS = {
    "stream_customer_segments": ("visits", CustomerSegmentationJob),
    "stream_enrich_visits": ("visits", ignore_model_dir(VisitEnrichmentJob)),
    "stream_price_error": ("visit_feed", price_error),
    "stream_brand_demand": ("visit_feed", ignore_model_dir(BrandDemandJob)),
    "stream_routed_scoring": ("scoring_requests", RoutedScoringJob),
    "stream_price_scoring": ("scoring_requests", PriceScoringJob),
    "stream_segment_scoring": ("scoring_requests", SegmentScoringJob),
    "stream_request_traffic": ("scoring_requests", ignore_model_dir(RequestTrafficJob)),
}


def run_with_a_crash(name, spark, data_dir, folder):
    """Stream randomly ordered rows from three files. Crash after writing batch 1, before its commit, then restart."""
    source_name, job_factory = STREAMS[name]
    table = read_table(data_dir, source_name)
    input_dir = folder / "inbox"
    indices_by_file = np.array_split(
        np.random.default_rng(9).permutation(table.num_rows), 3
    )
    input_dir.mkdir()
    for file_no in (0, 1):
        pq.write_table(
            table.take(indices_by_file[file_no]), input_dir / f"{file_no}.parquet"
        )

    failing_job = job_factory(spark, data_dir, str(folder / "out"))
    original_process = failing_job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up(str(input_dir), max_files=1)
    pq.write_table(table.take(indices_by_file[2]), input_dir / "2.parquet")
    return (
        job_factory(spark, data_dir, str(folder / "out"))
        .catch_up(str(input_dir), max_files=1)
        .toArrow()
    )


@pytest.fixture(scope="module")
def outcomes(request, pool, spark, medium_dir, tmp_path_factory):
    names = [case["name"] for case in get_selected_cases(request)]
    return {
        name: pool.submit(
            run_with_a_crash, name, spark, medium_dir, tmp_path_factory.mktemp(name)
        )
        for name in names
    }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart(outcomes, medium_dir, name):
    assert_same_rows(outcomes[name].result(), run_reference_query(name, medium_dir))


def test_invalid_visits_and_malformed_requests_are_quarantined(
    spark, small_dir, tmp_path
):
    VisitEnrichmentJob(spark, str(tmp_path / "visits")).catch_up(visits_path(small_dir))
    expected_invalid = (
        run_reference_query("validate_visits", small_dir)
        .select(["visit_seq", "failed_column"])
        .drop_null()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/visits/invalid_visits").select(
            *expected_invalid.column_names
        ),
        expected_invalid,
    )

    # Synthetic requests with malformed bodies, each logged twice.
    bodies = dict(enumerate(['{"instances": [{', *UNBALANCED_BODIES]))
    requests = [
        dict(zip(REQUEST_SCHEMA.names, (request_id, BASE_TIMESTAMP, "segment", body)))
        for request_id, body in bodies.items()
    ]
    input_path = write_rows(tmp_path / "inbox.parquet", requests * 2, REQUEST_SCHEMA)
    assert (
        SegmentScoringJob(spark, small_dir, str(tmp_path / "requests"))
        .catch_up(input_path)
        .isEmpty()
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/requests/rejected_requests")
    assert collect_sorted_tuples(rejected_df, "request_id", "request_body") == list(
        bodies.items()
    )
    assert collect_sorted_tuples(
        RequestTrafficJob(spark, str(tmp_path / "traffic")).catch_up(input_path),
        "n_rejected",
    ) == [(len(bodies),)]


def get_io_bytes(spark) -> np.ndarray:
    """Return the cumulative filesystem bytes read and written by the session's JVM."""
    fs_statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return np.sum(
        [(stats.getBytesRead(), stats.getBytesWritten()) for stats in fs_statistics],
        axis=0,
    )


def test_micro_batch_io_does_not_grow_with_customer_history(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    job = CustomerSegmentationJob(session, small_dir, str(tmp_path / "out"))
    batch_io_bytes = []
    visits_per_day = 20_000
    initial_checkpoints = list_names(spark, get_checkpoint_dir(spark))
    rng = np.random.default_rng(2)
    for day in range(10):
        visit_seqs = (day << 50 | rng.integers(1 << 50, size=visits_per_day)).tolist()
        rows = [
            make_visit(seq, card=max(seq % 8 - 4, 0), day=day, brand=seq % 3, units=1)
            for seq in visit_seqs
        ]
        write_rows(tmp_path / "inbox" / f"{day}.parquet", rows)
        bytes_before = get_io_bytes(spark)
        job.catch_up(str(tmp_path / "inbox"))
        batch_io_bytes.append(get_io_bytes(spark) - bytes_before)
    assert (batch_io_bytes[1] > 6 * visits_per_day).all() and (
        np.max(batch_io_bytes[2:], axis=0) < 1.15 * batch_io_bytes[1]
    ).all()
    assert list_names(spark, get_checkpoint_dir(spark)) == initial_checkpoints


def test_recency_counters_handle_ties_late_visits_and_negative_days(
    scaled_out, tmp_path
):
    rng = np.random.default_rng(4)
    samples = rng.integers((-25, -3, 0, 0, 0), (30, 5, 3, 2, 2), size=(450, 5)).tolist()
    rows = [
        make_visit(seq, max(customer_id, 0), *rest)
        for seq, (customer_id, *rest) in zip(rng.permutation(450).tolist(), samples)
    ]
    for file_no in range(3):
        write_rows(tmp_path / "inbox" / f"{file_no}.parquet", rows[file_no::3])
    enriched_df = VisitEnrichmentJob(scaled_out, str(tmp_path / "out")).catch_up(
        str(tmp_path / "inbox"), max_files=1
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(enriched_df, "visit_seq", *RECENCY_COLUMNS)
    } == brute_force.compute_recency_counters(rows)


def test_only_skewed_customers_use_distributed_ranking(
    scaled_out, spark, small_dir, tmp_path, monkeypatch
):
    rows = [
        make_visit(
            seq, card=max(seq % 20 - 12, 0), day=seq % 37, brand=seq % 3, units=seq % 7
        )
        for seq in range(300)
    ]
    for file_no in range(2):
        write_rows(
            tmp_path / "inbox" / f"{file_no}.parquet",
            rows[150 * file_no : 150 * (file_no + 1)],
        )
    ranked_ids = set()
    original_running_totals = distribution.running_totals

    def spy_running_totals(counts_df, *args):
        ranked_ids.update(collect_sorted_tuples(counts_df, "id"))
        return original_running_totals(counts_df, *args)

    monkeypatch.setattr(distribution, "running_totals", spy_running_totals)
    job = CustomerSegmentationJob(scaled_out, small_dir, str(tmp_path / "out"))
    segments_df = job.catch_up(str(tmp_path / "inbox"), max_files=1)
    assert ranked_ids == {(0,)}
    feature_exprs = (f"double({name}) AS {name}" for name in SEGMENT_FEATURES)
    assert_same_rows(
        segments_df.drop("cluster"),
        VisitHistory(create_dataframe(spark, rows))
        .profiles()
        .selectExpr("id", *feature_exprs),
    )
