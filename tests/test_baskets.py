from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from random import Random

from basketlens.config import TrainingRules
from basketlens.operators import baskets
from tests.rows import line, sales, table, collect_tuples

RULES = TrainingRules()
EXTRACT_SCHEMA = """
    store_code string, member_card string, trxn_time timestamp_ntz, ticket_id long, item_id long,
    brand_family string
"""


def test_selects_training_stores(spark):
    amounts = {
        "T1": {"a": 1, "b": 2, "c": 3},
        "T2": {"d": 1, "e": 2, "f": 3, "g": 4, "unpriced": None},
        "T3": {"h": 5, "i": 5, "j": 5},
        "T8": {"k": 9},
        None: {"l": 9},
    }
    lines = [
        line(territory_code=territory, store_code=store, sales_amt=amount)
        for territory, stores in amounts.items()
        for store, amount in stores.items()
    ]
    assert collect_tuples(
        baskets.select_training_stores(sales(spark, lines), RULES)
    ) == [
        ("114", False, False, True),
        ("b", False, True, False),
        ("c", True, False, False),
        ("f", False, True, False),
        ("g", True, False, False),
        ("h", True, True, False),
    ]


def test_trims_words_before_removing_quotes_and_commas(spark):
    texts = ["\N{IDEOGRAPHIC SPACE} a b\n", "' c'", '"d,e，"', " ,' ", None]
    extract = table(
        spark, EXTRACT_SCHEMA, [("1", "1", None, 1, 1, text) for text in texts]
    )
    words = baskets.basket_words(extract, RULES.finest)
    assert collect_tuples(words, "word") == [(" c",), ("a b",), ("de，",)]


def test_splits_long_baskets_in_order_without_losing_words(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(3)
    timestamps = [None, *(datetime(2018, 1, day) for day in range(1, 6))]
    rows = [
        ("1", card, rng.choice(timestamps), rng.randrange(4), rng.randrange(3), word)
        for card, size in {"house": 500, "exact": 7, "over": 8, "short": 2}.items()
        for word in rng.choices(["a", "b", "𠀀", "，"], k=size)
    ]
    rows += [rows[0]] * 40
    words = baskets.basket_words(table(spark, EXTRACT_SCHEMA, rows), RULES.finest)

    expected = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] or datetime.max, *row[3:])):
        expected[row[1]].append(row[5])
    assert collect_tuples(baskets.build_baskets(words, piece_words=7)) == [
        (
            "1",
            card,
            start // 7,
            len(basket[start : start + 7]),
            basket[start : start + 7],
        )
        for card, basket in sorted(expected.items())
        for start in range(0, len(basket), 7)
    ]
