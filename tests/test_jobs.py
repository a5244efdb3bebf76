"""Tests for job outputs, idempotent reruns and recovery after interruption."""

import csv
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, run_sql, get_reference_sql
from tests.rows import create_df, collect_as_dict, collect_sorted, write_tables
from tillroll.integrity.database import Database
from tillroll.integrity.travel_schema import TRAVEL_SCHEMA
from tillroll.jobs import (
    archive,
    cards,
    forecasts,
    order_export,
    order_log,
    published_reports,
    reporting_run,
    segments,
    travel,
)
from tillroll.operators import lifecycle, profiling, rfm
from tillroll.operators.cleaning import ORDER_SCHEMA
from tillroll.plans import (
    cards_sql,
    cleanup_sql,
    forecasts_sql,
    inspection_sql,
    quality_sql,
    segments_sql,
)
from tillroll.sources.orders import RetailOrderSource
from tillroll.sources.tables import read_table
from tillroll.sources.travel import read_travel_tables
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import DataQualityError, run_concurrently


@pytest.fixture
def run(spark, odd_data_dir, warehouse):
    """Return a helper that runs a job on the edge-case data with the test warehouse and collects its sorted rows."""
    return lambda job, **options: collect_sorted(
        job(spark, odd_data_dir, warehouse.root, **options)
    )


def exported(warehouse: Warehouse, name: str) -> list[dict]:
    rows = []
    for path in sorted(Path(warehouse.exported(name)).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    return rows


def test_ingest_writes_rejected_and_typed_rows_idempotently(
    run, warehouse, odd_data_dir
):
    assert run(order_export.export_ingest_job) == run(order_export.export_ingest_job)
    empty_as_null = "nullif(price, '') AS price, nullif(o_date, '') AS o_date"
    rejected_sql = (
        f"SELECT * REPLACE ({empty_as_null}) FROM ({quality_sql.INVALID_ORDERS})"
    )
    assert_matches_sql(warehouse.read("export_rejected"), rejected_sql, odd_data_dir)
    assert_matches_sql(
        warehouse.read("export_typed"), cleanup_sql.TYPED_EXPORT, odd_data_dir
    )
    assert warehouse.read("order_export_unfit_lines").isEmpty()


def test_kpi_job_exports_audits(run, warehouse):
    order_count = sum(row[1] for row in run(order_export.export_kpi_report_job))
    assert exported(warehouse, "overall_figures")[0]["orders"] == str(order_count)
    assert exported(warehouse, "order_id_audit")[0]["ids_unique"] == "false"
    assert {
        row["order_date"] for row in exported(warehouse, "orders_from_export_day")
    } == {"2019-08-22"}
    assert exported(warehouse, "churn")[0]["base_year"] == "2016"
    assert {"revenue", "mean_order"} <= exported(warehouse, "monthly_report")[0].keys()


def test_cleanup_job_is_idempotent(spark, run, warehouse, tmp_path):
    report = run(order_log.order_log_cleanup_job)
    assert [
        tuple(map(int, row.values())) for row in exported(warehouse, "monthly_report")
    ] == report
    assert all("" in row.values() for row in exported(warehouse, "rows_with_nulls"))
    (audit,) = collect_sorted(
        profiling.key_uniqueness(warehouse.read("clean_orders"), "order_id")
    )
    assert list(exported(warehouse, "order_id_audit")[0].values()) == [
        str(value).lower() for value in audit
    ]
    clean_df = warehouse.read("clean_orders").toDF("id_o", "user_id", "price", "o_date")
    clean_df.write.parquet(f"{tmp_path}/again/order_log.parquet")
    assert (
        collect_sorted(order_log.order_log_cleanup_job(spark, f"{tmp_path}/again"))
        == report
    )


def test_merge_deduplicates_repeated_and_late_deliveries(spark, warehouse):
    january_df = create_df(
        spark, ORDER_SCHEMA, [(1, 5, 900, "2017-01-31"), (2, None, 10, "2017-01-01")]
    )
    february_df = create_df(
        spark, ORDER_SCHEMA, [(1, 5, 100, "2017-02-01"), (1, 6, 100, "2017-02-01")]
    )
    for name, delivery_df in [
        ("b", february_df),
        ("a", january_df),
        ("a", january_df),
        ("b again", february_df),
    ]:
        merged_df = order_log.merge_order_delivery(warehouse, delivery_df, name)
    assert collect_sorted(merged_df) == [(1, 6, 100, date(2017, 2, 1))]
    assert collect_sorted(warehouse.read("incomplete_orders"), "order_id") == [(2,)]


def test_reused_delivery_dir_is_upserted_only_when_files_change(
    spark, warehouse, tmp_path
):
    for count in (1, 2):
        input_dir = write_tables(
            tmp_path / "inbox",
            order_log=[(count, 5, 900, "2017-01-31"), (None,) * 4] * count,
        )
        for _ in range(2):
            assert (
                order_log.upsert_delivery(spark, input_dir, warehouse.root).count()
                == count
            )
    assert warehouse.read("incomplete_orders").count() == 3


def test_incremental_load_applies_batches_once_and_rejects_overlaps(run, warehouse):
    totals = run(order_log.incremental_user_totals)
    version = warehouse.version("user_totals")
    date_ranges = [batch.split()[0] for batch in version.batches]
    assert len(date_ranges) == 4 and date_ranges[1:3] == [
        "2017-10-01..2017-10-31",
        "2017-11-01..2017-11-30",
    ]
    assert (
        run(
            order_log.add_to_user_totals,
            start=date(2017, 11, 1),
            end=date(2017, 11, 30),
        )
        == totals
    )
    with pytest.raises(DataQualityError):
        run(
            order_log.add_to_user_totals,
            start=date(2017, 11, 30),
            end=date(2017, 11, 30),
        )
    assert warehouse.version("user_totals") == version


def test_incremental_load_rejects_different_orders_for_loaded_date_range(
    spark, warehouse, tmp_path
):
    first_dir, late_dir = (
        write_tables(tmp_path / str(n), order_log=[(n, 5, 900, "2017-01-31")])
        for n in (1, 2)
    )
    order_log.add_to_user_totals(spark, first_dir, warehouse.root)
    with pytest.raises(DataQualityError, match="other orders"):
        order_log.add_to_user_totals(spark, late_dir, warehouse.root)


def test_incremental_load_scans_orders_once_and_leaves_nothing_cached(
    spark, warehouse, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    logged_orders = order_log.logged_orders

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        order_log,
        "logged_orders",
        lambda *args: logged_orders(*args).mapInArrow(count_rows, ORDER_SCHEMA),
    )
    input_dir = write_tables(
        tmp_path / "log",
        order_log=[(1, 5, 900, "2017-01-31"), (2, 5, 100, "2017-02-01")],
    )
    order_log.add_to_user_totals(
        spark, input_dir, warehouse.root, end=date(2017, 1, 31)
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for _ in range(2):
        rows_read.value = 0
        totals_df = order_log.add_to_user_totals(
            spark, input_dir, warehouse.root, start=date(2017, 2, 1)
        )
        assert (
            collect_sorted(totals_df, "user_id", "orders", "spend") == [(5, 2, 1000)]
            and rows_read.value == 2
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_totals_count_duplicates_and_skip_incomplete_orders_and_empty_ranges(
    spark, warehouse, tmp_path
):
    base = (1, 5, 900, "2017-09-30")
    late = (2, 6, 50, "2017-12-01")
    october = "2017-10-01"
    incomplete = [
        (None, 5, 900, october),
        (3, None, 900, october),
        (4, 5, None, october),
        (5, 5, 900, None),
    ]
    input_dir = write_tables(
        tmp_path / "log",
        order_log=[base, base, late, late, (1, 5, 60, "2017-11-30"), *incomplete],
    )
    assert collect_sorted(
        order_log.incremental_user_totals(spark, input_dir, warehouse.root)
    ) == [
        (5, 3, 1860, date(2017, 9, 30), date(2017, 11, 30)),
        (6, 2, 100, date(2017, 12, 1), date(2017, 12, 1)),
    ]
    assert len(warehouse.version("user_totals").batches) == 4


def test_second_order_gap_job_exports_summary_statistics(run, warehouse):
    gaps = [days for _, days in run(order_export.second_order_gap_job)]
    (statistics,) = exported(warehouse, "second_order_statistics")
    expected = [len(gaps), min(gaps), max(gaps), sum(gaps) / len(gaps)]
    assert list(map(float, statistics.values())) == pytest.approx(expected)


def test_cohort_job_exports_sorted_cells(run, warehouse):
    cells = run(segments.cohort_revenue_job)
    assert [tuple(row.values()) for row in exported(warehouse, "cohort_revenue")] == [
        tuple(map(str, c)) for c in cells
    ]


def test_edits_of_unknown_travellers_are_quarantined(run, warehouse, odd_data_dir):
    run(travel.traveller_edit_merge)
    unmatched_sql = "SELECT * FROM traveller_edits WHERE traveller_id = 999"
    assert_matches_sql(
        warehouse.read("edits_of_unknown_travellers"), unmatched_sql, odd_data_dir
    )


def test_price_trimming_publishes_orders_without_outliers(spark, warehouse, tmp_path):
    inliers = [(n, 1, 1000 + n, "2017-01-01") for n in range(50)]
    rows = [*inliers, (98, 1, 10**9, "2017-01-01"), (99, 1, 0, "2017-01-01")]
    input_dir = write_tables(tmp_path / "tables", order_log=rows)
    order_log.iterative_price_trimming(spark, input_dir, warehouse.root)
    assert collect_sorted(warehouse.read("trimmed_orders"), "order_id") == [
        (n,) for n in range(50)
    ]


def test_win_back_list_appends_each_date_once(run):
    march_rows = run(segments.win_back_list, as_of=date(2017, 3, 31))
    rows = run(segments.win_back_list)
    assert (
        march_rows
        and rows[: len(march_rows)] == march_rows
        and {row[0] for row in rows[len(march_rows) :]} == {date(2017, 6, 30)}
    )
    assert run(segments.win_back_list, as_of=date(2017, 3, 31)) == rows


def test_jobs_match_sql_when_reading_published_clean_table(
    spark, run, warehouse, odd_data_dir
):
    run(order_log.order_log_cleanup_job)
    clean_source = RetailOrderSource(clean_dir=warehouse.root)
    segment_jobs = (
        segments.rfm_report_job,
        segments.cohort_revenue_job,
        segments.lifecycle_map_job,
    )
    for job in (*segment_jobs, forecasts.next_month_forecast_job):
        assert_matches_sql(
            job(spark, "nowhere", retail=clean_source),
            get_reference_sql(job),
            odd_data_dir,
        )


def test_reports_are_published_from_catalog_table(spark, run, warehouse, odd_data_dir):
    buyer_count = len(run(published_reports.published_reports_job))
    assert_matches_sql(
        spark.sql("SELECT * FROM clean_orders"),
        cleanup_sql.LOG_WITHOUT_BULK_ACCOUNTS,
        odd_data_dir,
    )
    assert_matches_sql(
        warehouse.read("cohort_revenue"), segments_sql.COHORT_REVENUE, odd_data_dir
    )
    for name in ("rfm_report", "lifecycle_counts"):
        assert (
            sum(n for (n,) in collect_sorted(warehouse.read(name), "users"))
            == buyer_count
        )
    (may_row,) = warehouse.read("next_month_forecast").collect()
    expected_forecast = (may_row.light_revenue + may_row.frequent_revenue) * Decimal(
        "1.635"
    )
    assert may_row.forecast == pytest.approx(expected_forecast, abs=Decimal("0.005"))


def test_rfm_export_is_sorted_by_status_share_then_user_share(run, warehouse):
    codes = run(segments.rfm_report_job)
    report = exported(warehouse, "rfm_report")
    sort_keys = [
        (Decimal(row["status_revenue_pct"]), Decimal(row["users_pct"]))
        for row in report
    ]
    assert len(sort_keys) == len(codes) and sort_keys == sorted(sort_keys, reverse=True)


def test_rfm_job_exports_nothing_on_buyer_count_mismatch(run, warehouse, monkeypatch):
    code_totals = rfm.code_totals
    monkeypatch.setattr(
        rfm,
        "code_totals",
        lambda scores_df: code_totals(scores_df.filter("orders > 1")),
    )
    with pytest.raises(DataQualityError):
        run(segments.rfm_report_job)
    with pytest.raises(LookupError):
        warehouse.exported("rfm_report")


def test_overlapping_lifecycle_runs_do_not_duplicate_snapshots(
    spark, run, warehouse, odd_data_dir
):
    run(segments.lifecycle_map_job, months=4)
    run(segments.lifecycle_map_job, start=date(2017, 3, 1), months=4)
    history_df = warehouse.read("lifecycle_history").drop("revenue")
    assert_matches_sql(history_df, segments_sql.LIFECYCLE_COUNTS, odd_data_dir)
    assert_matches_sql(
        warehouse.read("lifecycle_users"), segments_sql.LIFECYCLE_SEGMENTS, odd_data_dir
    )
    june_counts = collect_as_dict(
        history_df.filter("as_of = '2017-06-30'"), "segment", "users"
    )
    assert all(
        spark.table(f"{name}_users").count() == june_counts.get(name, 0)
        for name in lifecycle.SEGMENTS
    )


def test_archive_repair_rerun_does_not_duplicate_estimated_order(
    run, warehouse, odd_data_dir
):
    first_run = run(archive.archive_repair_job)
    second_run = run(archive.archive_repair_job)
    assert first_run == second_run
    assert [row[:2] for row in second_run if row[-1]] == [(10985369, 9900290)]
    assert {row["o_date"].strip() for row in exported(warehouse, "zero_date_rows")} == {
        "00.00.0000"
    }
    incomplete = run_sql(inspection_sql.INCOMPLETE_ARCHIVE_ROWS, odd_data_dir)
    assert len(exported(warehouse, "blank_rows")) == incomplete.num_rows
    assert exported(warehouse, "order_id_audit")[0]["ids_unique"] == "false"


def test_new_buyer_statistics_have_two_rows_per_month_after_rerun(run, warehouse):
    assert run(archive.new_buyer_report_job) == run(archive.new_buyer_report_job)
    keys = collect_sorted(warehouse.read("buyer_statistics"), "month_start", "buyers")
    assert len(keys) == len(set(keys)) == 72


def test_next_month_job_publishes_history_and_light_buyers(
    run, warehouse, odd_data_dir
):
    run(forecasts.next_month_forecast_job)
    history_sql = f"{cleanup_sql.LOG_WITHOUT_BULK_ACCOUNTS} WHERE order_date BETWEEN '2016-04-01' AND '2017-04-30'"
    assert_matches_sql(warehouse.read("forecast_history"), history_sql, odd_data_dir)
    assert_matches_sql(
        warehouse.read("light_buyers"), forecasts_sql.ACTIVE_LIGHT_BUYERS, odd_data_dir
    )


def test_annual_job_exports_history_followed_by_forecast(run, warehouse):
    forecast = {
        str(month): str(value)
        for month, _, value, _ in run(forecasts.annual_forecast_job)
        if value
    }
    timeline = exported(warehouse, "history_and_forecast")
    assert {
        row["month_start"]: row["forecast"] for row in timeline if row["forecast"]
    } == forecast
    assert timeline[0]["revenue"] and warehouse.read("annual_forecast").count() == 12


def test_card_job_exports_alerts_and_reports_unknown_accounts(
    run, warehouse, odd_data_dir
):
    assert len(run(cards.card_report_job)) == len(
        exported(warehouse, "account_summary")
    )
    alert_ids = run_sql(cards_sql.LIMIT_UTILIZATION, odd_data_dir)[
        "id_client"
    ].to_pylist()
    assert sorted(
        int(row["id_client"]) for row in exported(warehouse, "accounts_near_limit")
    ) == sorted(alert_ids)
    assert sorted(
        (row["column"], row["rule"]) for row in exported(warehouse, "key_audit")
    ) == [
        ("card_accounts.id_client", "range"),
        ("card_transactions.id_client", "foreign_key"),
        ("card_transactions.id_transaction", "range"),
    ]


VALID_TRANSACTIONS_SQL = """
SELECT * FROM card_transactions SEMI JOIN card_accounts USING (id_client)
WHERE id_client >= 0 AND id_transaction >= 0"""


def test_card_tables_have_comments_and_reject_orphans_and_negative_ids(
    spark, run, odd_data_dir
):
    assert all(comment for _, _, _, _, comment, *_ in run(cards.create_card_tables))
    assert "loaded_card_accounts" in {
        table.name for table in spark.catalog.listTables()
    }
    assert_matches_sql(
        spark.sql("SELECT * FROM loaded_card_transactions"),
        VALID_TRANSACTIONS_SQL,
        odd_data_dir,
    )


def test_feed_audit_publishes_valid_rows_and_quarantines_invalid_rows(
    spark, run, warehouse, odd_data_dir
):
    findings = run(cards.card_feed_audit_job)
    assert_matches_sql(
        spark.sql("SELECT * FROM audited_card_transactions"),
        VALID_TRANSACTIONS_SQL,
        odd_data_dir,
    )
    for name in ("card_accounts", "card_transactions"):
        quarantined_rows = warehouse.read(f"{name}_rejected").collect()
        rejections = {
            (name, row[0], finding, True)
            for row in quarantined_rows
            for finding in row.findings
        }
        assert rejections == {row for row in findings if row[0] == name and row[3]}


def test_renumbering_writes_both_card_tables(spark, warehouse):
    accounts_df = create_df(spark, "card_accounts", [(1, 0), (2, 500)])
    transactions_df = create_df(
        spark, "card_transactions", [(10, 1, 0, 0, 5), (11, 2, 0, 0, 6)]
    )
    id_map_df = create_df(spark, "old_id int, new_id int", [(1, 3)])
    result_df = cards.renumber_accounts(
        warehouse, accounts_df, transactions_df, id_map_df
    )
    assert collect_sorted(warehouse.read("card_accounts")) == [(2, 500), (3, 0)]
    assert collect_sorted(
        result_df, "id_transaction", "id_client", "old_id_client"
    ) == [(10, 3, 1), (11, 2, 2)]


def test_edit_screening_applies_quarantines_and_counts_updates(run, warehouse):
    journal = run(travel.traveller_edit_screening_job)
    counts = {
        row["outcome"]: int(row["count"]) for row in exported(warehouse, "edit_counts")
    }
    assert counts == Counter(row[2] for row in journal)
    rejected_edits = [
        row[:3] for row in journal if row[2] not in ("applied", "unchanged")
    ]
    assert (
        collect_sorted(
            warehouse.read("refused_edits"), "edit_id", "traveller_id", "outcome"
        )
        == rejected_edits
    )
    assert warehouse.read("travellers").count() == 122


def test_id_change_job_resumes_without_data_loss(
    spark, run, warehouse, odd_data_dir, stop_before
):
    with stop_before("tickets"):
        run(travel.travel_id_change_job)
    outcomes = run(travel.travel_id_change_job)
    assert outcomes == collect_sorted(
        spark.createDataFrame(
            run_sql(get_reference_sql(travel.travel_id_change_job), odd_data_dir)
        )
    )
    assert sum(
        int(row["count"]) for row in exported(warehouse, "id_change_counts")
    ) == len(outcomes)
    changed_df = warehouse.read("id_changes").filter(
        "table_name = 'travellers' AND outcome = 'changed'"
    )
    id_map = collect_as_dict(changed_df, "old_id", "new_id")
    for name, column in [("travellers", "traveller_id"), ("tickets", "client_id")]:
        expected = Counter(
            id_map.get(old, old)
            for (old,) in collect_sorted(read_table(spark, odd_data_dir, name), column)
        )
        assert (
            id_map
            and Counter(new for (new,) in collect_sorted(warehouse.read(name), column))
            == expected
        )


def test_schema_enforcement_leaves_no_violations_and_row_counts_reconcile(
    spark, run, warehouse, odd_data_dir
):
    journal = run(travel.travel_schema_enforcement_job)
    database = Database(warehouse, TRAVEL_SCHEMA)
    assert database.audit().isEmpty()
    quarantine_tables = {name: database.rejected(name) for name in database}
    source_counts, stored_counts, rejected_counts = (
        profiling.row_counts(**tables).first()
        for tables in (
            read_travel_tables(spark, odd_data_dir),
            database,
            quarantine_tables,
        )
    )
    for name in TRAVEL_SCHEMA:
        entries = [
            (operation, outcome, n)
            for operation, table, outcome, n in journal
            if table == name
        ]
        assert source_counts[name] == sum(
            n for operation, _, n in entries if operation == "load"
        )
        assert stored_counts[name] == sum(
            {"accepted": n, "deleted": -n}.get(outcome, 0) for _, outcome, n in entries
        )
        assert rejected_counts[name] == sum(
            n for _, outcome, n in entries if ":" in outcome
        )
    sources_by_step = {
        "update": "traveller_edits WHERE traveller_id NOT NULL",
        "change_ids": "travel_id_changes",
    }
    for step, source_sql in sources_by_step.items():
        request_count = run_sql(
            f"SELECT DISTINCT * FROM {source_sql}", odd_data_dir
        ).num_rows
        assert (
            sum(n for operation, _, _, n in journal if operation == step)
            == request_count
        )


def test_account_id_collisions_are_rejected_before_writing(spark, warehouse):
    accounts_df = create_df(spark, "card_accounts", [(1, 0), (2, 500)])
    id_map_df = create_df(spark, "old_id bigint, new_id bigint", [(1, 2)])
    with pytest.raises(DataQualityError):
        cards.renumber_accounts(
            warehouse, accounts_df, create_df(spark, "card_transactions", []), id_map_df
        )
    assert not warehouse.exists("card_accounts")


def test_channel_delete_publishes_remaining_rows(spark, run, warehouse, odd_data_dir):
    outcomes = run(travel.delete_channel_travellers)
    for name in ("travellers", "tickets"):
        deleted_ids = {
            row_id
            for table, row_id, outcome in outcomes
            if (table, outcome) == (name, "deleted")
        }
        expected = [
            row
            for row in collect_sorted(read_table(spark, odd_data_dir, name))
            if row[0] not in deleted_ids
        ]
        assert deleted_ids and collect_sorted(warehouse.read(name)) == expected
    blocking_ids = {
        (row_id,) for _, row_id, outcome in outcomes if outcome == "blocking"
    }
    assert (
        set(collect_sorted(warehouse.read("blocking_ticket_statuses"), "id_ticket"))
        == blocking_ids
    )


def test_registration_leaves_existing_travellers_untouched(
    spark, run, warehouse, odd_data_dir
):
    new_ids = [row[0] for row in run(travel.traveller_registration)]
    existing = collect_sorted(read_table(spark, odd_data_dir, "travellers"))
    stored = collect_sorted(warehouse.read("travellers"))
    assert stored[: len(existing)] == existing
    assert [row[0] for row in stored[len(existing) :]] == new_ids


def test_reporting_resumes_from_partially_written_table(
    spark, warehouse, odd_data_dir, stop_before
):
    def resume(**settings) -> list[str]:
        return reporting_run.run_reporting(
            spark, odd_data_dir, warehouse.root, reporting_run.RunSettings(**settings)
        )

    with stop_before("forecast_history"):
        resume()
    assert resume() == ["forecast_history", "user_totals", "cohort_revenue"]
    assert resume() == []
    assert resume(max_orders=5) == list(reporting_run.TABLES)


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
