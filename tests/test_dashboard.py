from __future__ import annotations

from datetime import date, timedelta

import pytest

from basketlens import Config, Period, Run
from basketlens.periods import get_standard_periods
from basketlens.plans import jobs, labelling
from tests.rows import (
    get_data_file_mtimes,
    append_input_file,
    table,
    collect_tuples,
    write_inputs,
)

DAY = date(2019, 3, 5)
MARCH = Period.through("M", date(2019, 3, 1), date(2019, 3, 31))
SINGLE_DAY_PERIOD = Period.through("a/b", DAY, DAY)


def make_sale(card, **overrides):
    defaults = {
        "brandname": "b",
        "store_code": "1",
        "territoryname": "t",
        "categoryname": "c",
    }
    return (
        defaults
        | {"card_account": card, "ticket_date": DAY, "load_date": DAY}
        | overrides
    )


@pytest.fixture
def open_run(spark, tmp_path):
    write_inputs(tmp_path, store_master=[("1", "Hyper")])

    def make_run(*periods):
        return Run(
            spark, Config(str(tmp_path), output=str(tmp_path / "out"), periods=periods)
        )

    labels = [
        ("two cities", "1", "smart"),
        ("two cities", "1", "smart"),
        ("unlabelled", "1", None),
    ]
    schema = "member_card string, store_code string, label string"
    make_run().table("customer_labels").write(table(spark, schema, labels))
    return make_run


def test_counts_buyers_once_per_label_row(open_run, tmp_path):
    fact_rows = [
        make_sale(card)
        for card in ("two cities", "two cities", "unlabelled", "stranger", None)
    ]
    fact_rows += [
        make_sale("stranger", store_code="unlisted"),
        make_sale("other", categoryname=None),
    ]
    fact_rows += [
        make_sale("other", ticket_date=date(2019, 4, 1)),
        make_sale("other", ticket_date=None),
    ]
    append_input_file(tmp_path, "dashboard_fact", fact_rows)
    mix = jobs.dashboard_mix(open_run(MARCH))
    assert collect_tuples(mix, "store_format", "label", "number", "perct") == [
        (None, "others", 1, None),
        ("Hyper", "others", 3, 0.6),
        ("Hyper", "smart", 2, 0.4),
    ]


def test_computes_shares_for_null_group_keys_when_enabled(open_run, tmp_path):
    append_input_file(
        tmp_path, "dashboard_fact", [make_sale("stranger", brandname=None)]
    )
    run = open_run(MARCH).with_settings(unnamed_group_shares=True)
    assert collect_tuples(jobs.build_dashboard(run), "brandname", "perct") == [
        (None, 1)
    ]


def test_supports_more_than_64_periods(open_run, tmp_path):
    days = [DAY + timedelta(days=n) for n in range(70)]
    append_input_file(
        tmp_path,
        "dashboard_fact",
        [make_sale(str(day), ticket_date=day) for day in days],
    )
    periods = [Period.through(f"{n:02}", DAY, day) for n, day in enumerate(days)]
    dashboard = jobs.build_dashboard(open_run(*periods))
    assert collect_tuples(dashboard, "period_type", "number") == [
        (f"{n:02}", n + 1) for n in range(70)
    ]


def test_refresh_overwrites_adds_and_clears_only_requested_periods(open_run, tmp_path):
    def refresh(*periods):
        return collect_tuples(
            labelling.refresh_dashboard(open_run(), periods), "period_type", "number"
        )

    append_input_file(tmp_path, "dashboard_fact", [make_sale("early")])
    assert refresh(MARCH, SINGLE_DAY_PERIOD) == [("M", 1), ("a/b", 1)]
    march_partition = tmp_path / "out" / "dashboard_mix" / "version=1" / "period_type=M"
    original_mtimes = get_data_file_mtimes(march_partition)

    append_input_file(tmp_path, "dashboard_fact", [make_sale("late")])
    new_period = Period("new", MARCH.start, MARCH.end)
    assert (
        refresh(SINGLE_DAY_PERIOD, new_period)
        == refresh(SINGLE_DAY_PERIOD, new_period)
        == [("M", 1), ("a/b", 2), ("new", 2)]
    )
    assert refresh(Period("a/b", DAY, DAY)) == [("M", 1), ("new", 2)]
    assert original_mtimes and get_data_file_mtimes(march_partition) == original_mtimes


def test_standard_periods_handle_year_boundary():
    periods = get_standard_periods(date(2020, 1, 1))
    assert {period.name: f"{period.start} {period.end}" for period in periods} == {
        "WTD": "2019-12-30 2020-01-01",
        "MTD": "2020-01-01 2020-01-01",
        "YTD": "2020-01-01 2020-01-01",
        "L1W": "2019-12-23 2019-12-30",
        "L4W": "2019-12-02 2019-12-30",
        "L1M": "2019-12-01 2020-01-01",
        "L3M": "2019-10-01 2020-01-01",
        "L6M": "2019-07-01 2020-01-01",
        "L1Y": "2019-01-01 2020-01-01",
    }
