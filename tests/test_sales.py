from __future__ import annotations

from datetime import date, datetime

import pytest

from basketlens import Config, DateRange, Run
from basketlens.config import SalesRules
from basketlens.operators import masters, sales
from basketlens.plans import jobs, sales_loads
from basketlens.sources.tables import Table
from tests.rows import (
    get_data_file_mtimes,
    append_input_file,
    make_input_df,
    line,
    collect_dict,
    collect_tuples,
    write_inputs,
)

YEAR = DateRange(date(2018, 1, 1), date(2019, 1, 1))

OUTCOMES = [
    ({}, "kept"),
    ({"trxn_date": date(2018, 1, 1), "member_card": "", "sales_amt": None}, "kept"),
    ({"trxn_date": date(2019, 1, 1), "member_card": None}, "outside_window"),
    ({"member_account": None, "member_card": None}, "no_account"),
    ({"member_card": None}, "no_card"),
    ({"dept_code": "22"}, "department"),
    ({"dept_code": None}, "department"),
    ({"bp_flag": ""}, "bulk"),
    ({"sales_qty": 0}, "quantity"),
    ({"sales_qty": None, "pos_group": 9}, "quantity"),
    ({"pos_group": 9}, "pos_group"),
    ({"pos_group": None}, "pos_group"),
]


def test_outcome_is_first_failed_rule_and_cleaning_keeps_valid_lines(spark):
    rows = [line(ticket_id=n, **overrides) for n, (overrides, _) in enumerate(OUTCOMES)]
    lines_df = make_input_df(spark, "till_lines", rows)
    outcomes_df = sales.with_outcome(lines_df, SalesRules(), YEAR)
    assert collect_dict(outcomes_df, "ticket_id", "outcome") == dict(
        enumerate(outcome for _, outcome in OUTCOMES)
    )
    assert collect_tuples(
        sales.clean_member_sales(lines_df, SalesRules(), YEAR), "ticket_id"
    ) == [(0,), (1,)]


def test_exclusions_and_cities_are_configurable(spark):
    rows = [line(dept_code="22", pos_group=9), line(ticket_id=2, city_code="C2")]
    rules = SalesRules(
        excluded_departments=(), excluded_pos_groups=(8,), cities=("C1",)
    )
    cleaned_df = sales.clean_member_sales(
        make_input_df(spark, "till_lines", rows), rules
    )
    assert collect_tuples(cleaned_df, "ticket_id") == [(1,)]


def test_transaction_time_is_not_shifted_by_daylight_saving(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 5, 250_000)
    lines_df = make_input_df(
        spark, "till_lines", [line(trxn_time=dst_gap_time), line(trxn_time=None)]
    )
    actual = collect_tuples(
        sales.clean_member_sales(lines_df, SalesRules()), "day_of_week", "time_of_day"
    )
    assert actual == [(None, None), (1, "02:30:05")]


def test_department_takes_all_columns_from_latest_record(spark):
    history = [
        ("1", "10", "old", "Old", "1", "20180101"),
        ("1", "10", "tied", "Tied", "1", "20180201"),
        ("2", "10", None, "New", "1", "20180201"),
        ("3", "10", "undated", "Undated", "1", None),
        ("4", None, "no code", None, None, None),
    ]
    assert collect_tuples(
        masters.get_latest_departments(make_input_df(spark, "dept_history", history))
    ) == [
        ("2", "10", None, "New", "1"),
        ("4", None, "no code", None, None),
    ]


def test_dropped_lines_are_quarantined_unchanged(spark, tmp_path):
    invalid_line = line(sales_qty=-1, sales_amt=-10)
    run = Run(
        spark,
        Config(write_inputs(tmp_path, till_lines=[line(), invalid_line, invalid_line])),
    )
    assert collect_tuples(sales_loads.quarantine_dropped_lines(run)) == [
        ("101", "kept", 1, 10),
        ("101", "quantity", 2, -20),
    ]
    quarantined_df = run.table("sales_quarantine").read().drop("outcome")
    assert collect_tuples(quarantined_df) == collect_tuples(
        make_input_df(spark, "till_lines", [invalid_line, invalid_line])
    )


def test_row_count_mismatch_raises(spark, tmp_path):
    run = Run(
        spark, Config(write_inputs(tmp_path, till_lines=[line(), line(ticket_id=2)]))
    )
    run.sales = run.sales.filter("ticket_id = 1")
    with pytest.raises(sales_loads.RowCountMismatchError, match="2 lines came in"):
        sales_loads.quarantine_dropped_lines(run)


class TestLoads:
    @pytest.fixture
    def load(self, spark, tmp_path):
        write_inputs(tmp_path, item_master=[])
        append_input_file(tmp_path, "till_lines", [line(), line()])

        def run_load(**overrides):
            output_dir = str(tmp_path / "out")
            config = Config(
                str(tmp_path), output=output_dir, incremental_sales=True, **overrides
            )
            return collect_tuples(jobs.clean_sales(Run(spark, config)), "ticket_id")

        assert run_load() == [(1,), (1,)]
        append_input_file(
            tmp_path, "till_lines", [line(ticket_id=2, load_time=datetime(2018, 4, 9))]
        )
        return run_load

    def test_late_arriving_line_is_appended_once_without_rewriting_files(
        self, load, tmp_path
    ):
        mtimes_before = get_data_file_mtimes(tmp_path / "out")
        assert load() == load() == [(1,), (1,), (2,)]
        assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "out").items()

    def test_interrupted_load_is_rerun(self, spark, load, tmp_path):
        partial_load_dir = tmp_path / "out" / "clean_sales" / "version=2" / "load=1"
        spark.range(2, 3).toDF("ticket_id").write.parquet(str(partial_load_dir))
        assert load() == [(1,), (1,), (2,)]

    def test_lines_with_equal_or_earlier_load_time_are_not_lost(
        self, spark, load, tmp_path
    ):
        load()
        backdated_line = line(ticket_id=4, load_time=datetime(2018, 1, 1))
        append_input_file(
            tmp_path,
            "till_lines",
            [line(), line(ticket_id=3), backdated_line, backdated_line],
        )
        write_inputs(tmp_path, item_master=[(1, "listed since", None, None)])
        expected = [(1,), (1,), (1,), (2,), (3,), (4,), (4,)]
        assert load(database="default", session_catalog=True) == load() == expected
        assert collect_tuples(spark.table("clean_sales"), "ticket_id") == expected

    def test_retry_after_failed_ledger_write_adds_no_duplicates(
        self, load, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(Table, "write")
            load()
        assert load() == [(1,), (1,), (2,)]

    def test_load_with_different_rules_raises(self, load):
        with pytest.raises(ValueError, match="other rules"):
            load(window=DateRange())
