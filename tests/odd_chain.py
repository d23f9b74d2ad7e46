"""Synthetic retail chain data in which every table is as dirty as its schema allows.

Values are sampled from low-cardinality sets to produce many duplicates, ties, nulls and tickets
with an inconsistent card, store or city. The malformed strings are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.rows import write_inputs

STORES = ["101", "102", "103", "0104", "114", "353", "901"]
CITIES = [f"C{number:02}" for number in range(12)]
CARDS = [f"0{number}" for number in range(45)] + ["", "07X", "08 ", "09\n", "0٣", None]
FAMILY_NAMES = [
    "进口饼干",
    "国产饼干",
    "甜饼干(散称)",
    "进口甜饼干",
    "冷冻猪肉（切片）",
    "进口牛肉",
    "进口茶",
    "绿茶",
    "糖果(进口)",
    "酒进口",
    "a|b|c\n(d)",
    "　'油', 盐，\"醋\" ",
    "",
    None,
]
DESCRIPTIONS = [
    "云山雪饼",
    "云山雪糕",
    "云山茶",
    "云山",
    "云",
    "",
    "𠀀𠀁𠀂 long enough to be cut",
    "𠀀𠀁𠀂 long enough to differ",
    ' "a", b\\\r\nc ',
    "NULL",
    None,
]
BRANDS = ["云山", "云山雪", "海", "Ab", "ab", " ", "", None]


def write_edge_case_inputs(folder: Path) -> None:
    rng = Random(5)
    families = [
        (f"1{n % 3}", f"{n % 11:02}", rng.choice(["Name", None]), name)
        for n, name in enumerate(FAMILY_NAMES)
    ]
    families += [families[0], ("10", "00", "Twin", "绿茶"), ("10", "", "Heading", "x")]
    families += [("10", "001", "Part", "y"), (None, "01", None, "z")]
    family_codes = sorted(
        {f"{dept}{number}" for dept, number, _, _ in families[:14]}
    ) + ["7777", None]
    items = [
        (
            item_id,
            rng.choice(BRANDS),
            rng.choice(BRANDS),
            rng.choice(DESCRIPTIONS),
            rng.choice(["10", "11", None]),
            rng.choice(["0012", "01", "3", None]),
        )
        for item_id in range(36)
    ]
    lines = [
        line
        for ticket_id in range(900)
        for line in _make_ticket_lines(rng, ticket_id, family_codes)
    ]
    rng.shuffle(lines)
    ratings = [None, 0, 0, 1, 1, -1, 0.9, 0.8, 0.3, -0.45]
    write_inputs(
        folder,
        till_lines=lines,
        dashboard_fact=[
            _make_dashboard_fact_row(rng, line) for line in lines if rng.random() < 0.7
        ],
        item_master=items,
        family_source=families,
        dept_history=[
            tuple(
                rng.choice(choices)
                for choices in (
                    ["1", "2", None],
                    ["10", "11", "12", "010", None],
                    ["食品", "食品", "生鲜", None],
                    ["Food", None],
                    ["1", None],
                    ["20180101", "20180201", None],
                )
            )
            for _ in range(60)
        ],
        store_master=[
            ("101", "Hyper"),
            ("102", " hyper"),
            ("103", None),
            ("114", "Hyper"),
        ],
        anchor_pairs=[
            ("finest", "海_绿茶", "none"),
            ("pleasure", "绿茶", "进口茶"),
            ("x", "a", "b"),
        ],
        brand_ratings=[
            (f"{brand}_{name}", rng.choice(ratings))
            for brand in BRANDS[:5]
            for name in FAMILY_NAMES[:-1]
        ],
        family_ratings=[
            (name, rng.choice(ratings)) for name in ["gone", *FAMILY_NAMES[:-2]]
        ],
        report_periods=[
            ("L1Y", date(2018, 1, 1), date(2019, 1, 1)),
            ("007", date(2018, 12, 1), date(2019, 2, 1)),
            ("a/b: c%", date(2019, 3, 25), date(2019, 4, 17)),
            ("MTD", date(2019, 4, 1), date(2019, 4, 17)),
            ("later", date(2020, 1, 1), date(2020, 2, 1)),
        ],
        embeddings=list(enumerate(_make_vectors(rng))),
    )


def _make_ticket_lines(rng: Random, ticket_id: int, family_codes: list) -> list[dict]:
    def add_noise(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.06 else default

    sale_time = datetime(2017, 12, 25) + timedelta(seconds=rng.randrange(475 * 86_400))
    card = rng.choice(CARDS)
    store = rng.choice(STORES)
    basket = [
        min(rng.randrange(40), rng.randrange(40)) for _ in range(rng.randint(1, 6))
    ]
    lines = []
    for item_id in basket + rng.choices(basket, k=rng.randint(0, 3)):
        # Every seventh item never has a positive amount, so its maximum price is 0 or less.
        amounts = (
            [0, -1, -2, None] if item_id % 7 == 3 else [1, 2, 2, 3, 9, 0, -1, None]
        )
        lines.append(
            {
                "ticket_id": add_noise(ticket_id, 0),
                "store_code": add_noise(store, *STORES),
                "territory_code": add_noise(
                    f"T{STORES.index(store) % 2 + 1}", "T8", None
                ),
                "city_code": add_noise(CITIES[STORES.index(store) % 2], *CITIES, None),
                "trxn_time": add_noise(sale_time, None),
                "trxn_date": add_noise(
                    sale_time.date(), date(2018, 1, 1), date(2019, 1, 1)
                ),
                "year_key": add_noise(str(sale_time.year), "2018", None),
                "item_id": item_id,
                "dept_code": add_noise(f"1{item_id % 3}", "10", "22", "99", None),
                "family_code": add_noise(
                    family_codes[item_id % len(family_codes)], *family_codes
                ),
                "member_card": add_noise(card, *CARDS),
                "member_account": add_noise(1, 2, None),
                "bp_flag": add_noise(None, None, "", "B"),
                "pos_group": add_noise(1, 2, 9, None),
                "sales_qty": add_noise(rng.choice([1, 1, 2]), 0.125, 0, -1, None),
                "sales_amt": rng.choice(amounts),
                "promo_disc": rng.choice([0, 0.5, None]),
                "coupon_disc": rng.choice([0, 1, None]),
                "load_time": sale_time + timedelta(days=add_noise(0, 1, 40)),
            }
        )
    return lines + rng.choices(lines, k=rng.randint(0, 1))


def _make_dashboard_fact_row(rng: Random, line: dict) -> tuple:
    return (
        line["member_card"],
        rng.choice(BRANDS[3:]),
        rng.choice([line["store_code"]] * 9 + [None]),
        line["territory_code"],
        rng.choice(["Food", "Food", "", None]),
        rng.choice([line["trxn_date"]] * 9 + [None]),
        line["load_time"].date(),
    )


def _make_vectors(rng: Random) -> list:
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    invalid = [
        None,
        [],
        valid[0][1:],
        *([x, *valid[0][1:]] for x in (None, math.nan, -math.inf)),
    ]
    return [valid[0], valid[0], [0.0] * 64, *invalid, *valid]
