from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from basketlens.config import NameRules
from basketlens.operators import anchors, brands, copurchase, family_names
from tests.rows import line, sales, table, collect_tuples

ITEMS_SCHEMA = "item_id long, item_brand string, itmldesc string, family_code string"
FAMILIES_SCHEMA = "family_code string, family_chn_name string"


def make_described_items(spark, *items):
    return brands.filter_described_items(
        table(spark, ITEMS_SCHEMA, [(n, *item) for n, item in enumerate(items)])
    )


def test_induced_brand_includes_third_character_only_if_shared_by_whole_group(spark):
    expected = [
        ("abcd", "1", "abc"),
        ("abce", "1", "abc"),
        ("abcd", "2", "ab"),
        ("abx", "2", "ab"),
        ("xyz", "1", "xy"),
        ("xy", "1", "xy"),
        ("𠀀𠀁𠀂𠀃", "1", "𠀀𠀁𠀂"),
        ("q", "1", "q"),
        ("", "1", ""),
    ]
    items = [(None, text, code) for text, code, _ in expected]
    items += [("b", None, "1"), ("b", "x", None)]
    detail = brands.item_detail(
        make_described_items(spark, *items), table(spark, FAMILIES_SCHEMA, [])
    )
    assert collect_tuples(detail, "itmldesc", "family_code", "induced_brand") == sorted(
        expected
    )


def test_induced_brand_replaces_only_null_or_empty_brand(spark):
    items = make_described_items(
        spark, *((brand, "abc", "1") for brand in (None, "", " ")), ("b", "x", "2")
    )
    detail = brands.item_detail(
        items, table(spark, FAMILIES_SCHEMA, [("1", "tea"), ("1", "tea")])
    )
    assert collect_tuples(detail, "item_id", "listed_brand_family", "brand_family") == [
        (0, None, "abc_tea"),
        (1, "_tea", "abc_tea"),
        (2, " _tea", " _tea"),
        (3, None, None),
    ]


def test_finds_longest_brand_prefixes(spark):
    texts = [
        "green hill tea",
        "green hill coffee",
        "green hall",
        "sole description here",
        "z",
        "",
    ]
    prefixes = brands.find_longest_brand_prefixes(
        make_described_items(spark, *((None, text, "1") for text in texts))
    )
    assert collect_tuples(prefixes, "head", "items", "induced_brand") == [
        ("", 1, ""),
        ("gr", 3, "green h"),
        ("so", 1, "sole descri"),
        ("z", 1, "z"),
    ]


def test_merges_family_names_within_department(spark):
    expected = [
        ("food", "进口饼干", "food|饼干"),
        ("food", "国产饼干(散称)", "food|饼干"),
        ("food", "进口甜饼干", "food|甜饼干"),
        ("food", "进口牛肉", "牛肉"),
        ("food", "冻猪肉（片）", "猪肉"),
        ("food", "进口茶", "进口茶"),
        ("food", "糖(进口)", "糖(进口)"),
        ("food", None, None),
        ("toys", "饼干", "饼干"),
        ("wine", "酒进口", "wine|"),
        ("wine", "杯", "wine|"),
        (None, "进口饼干", "进口饼干"),
    ]
    merged = family_names.merge_family_names(
        sales(
            spark,
            [line(family_code=str(n), dept_code=str(n)) for n in range(len(expected))],
        ),
        table(
            spark, FAMILIES_SCHEMA, [(str(n), row[1]) for n, row in enumerate(expected)]
        ),
        table(
            spark,
            "dept_cd string, dept_nm_lcl string",
            [(str(n), row[0]) for n, row in enumerate(expected)],
        ),
        NameRules(),
    )
    assert set(
        collect_tuples(merged, "dept_nm_lcl", "family_chn_name", "new_family_name")
    ) == set(expected)


def test_anchor_prices_are_compared_as_exact_fractions(spark):
    # In double precision, 0.3 / 3 is less than 0.1 / 1 and the two prices of family 2 are equal.
    item_sales = [("1", 0.3, 3), ("1", 0.1, 1), ("2", 9999999999.98, 999999999.999)]
    item_sales += [("2", 9999999999.97, 999999999.998)]
    lines = [
        line(item_id=n, family_code=code, sales_amt=amount, sales_qty=quantity)
        for n, (code, amount, quantity) in enumerate(item_sales)
    ]
    detail = table(
        spark,
        "item_id long, family_code string, brand_family string",
        [(n, sale[0], f"brand {n}") for n, sale in enumerate(item_sales)],
    )
    extremes = anchors.find_price_extremes(sales(spark, lines), detail, min_lines=1)
    assert collect_tuples(extremes, "family_code", "low_word", "high_word") == [
        ("2", "brand 3", "brand 2")
    ]


@pytest.mark.parametrize("min_tickets", [1, 5])
def test_copurchase_is_exact_when_long_tickets_are_split_and_processed_separately(
    spark, min_tickets
):
    rng = Random(1)
    tickets = [
        rng.sample(range(30), size) for size in [30, 28, 25, 20, 14, 9] + [3] * 60
    ]
    lines = [
        line(ticket_id=n, item_id=item)
        for n, items in enumerate(tickets)
        for item in items * 2
    ]
    item_brands = table(
        spark, "item_id long, brand_family string", [(n, f"{n:02}") for n in range(30)]
    )

    actual = copurchase.compute_brand_copurchase(
        sales(spark, lines), item_brands, min_tickets, segment_brands=4
    )

    item_counts = Counter(item for items in tickets for item in items)
    pair_counts = Counter(
        pair for items in tickets for pair in combinations(sorted(items), 2)
    )
    assert collect_tuples(actual) == [
        (
            f"{a:02}",
            f"{b:02}",
            count,
            pytest.approx(count * len(tickets) / item_counts[a] / item_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_tickets
    ]


def test_induction_accuracy_assigns_each_item_to_one_category(spark):
    items = make_described_items(
        spark,
        ("abc", "abcd", "1"),
        ("a", "abcd", "1"),
        ("x", "abcd", "1"),
        ("x", "", "1"),
    )
    report = brands.compute_induction_accuracy(
        brands.item_detail(items, table(spark, FAMILIES_SCHEMA, []))
    )
    assert collect_tuples(report) == [("1", 4, 1, 1, 2, 0.25)]
