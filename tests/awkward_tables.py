"""A small warehouse of edge-case test data. All data is synthetic, including the malformed lines.

It covers nulls in every nullable column, duplicate rows and keys, IDs that need quoting or 64 bits,
hot keys that account for a third of a table, groups of identical items, and month-end timestamps.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from starlode.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "007",
    "7",
    "10",
    "2",
    "a",
    "A",
    "a ",
    " a",
    "a,b",
    'say "hi"',
    '"',
    "it's",
    "x)",
    "back\\slash",
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "tab\t",
    "#hash",
    "null",
    "NULL",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f331",
    "\ufeffbom",
]
EDGE_CASE_IDS = [0, -5, 2**24 + 1, 3_000_000_000, 2**53 + 1, 2**63 - 1, -(2**63)]

JSON_LINES = [
    "",
    "   ",
    "null",
    "[1]",
    "7",
    "plain text",
    "{}",
    ' {"asin": "a"} ',
    '{"asin": "a"',
    '{"asin": "a"} trailing',
    '{"asin": "a"}{"asin": "b"}',
    '{"asin": "a"}, 5',
    '{"asin": "a"}]',
    '{"asin": 7}',
    '{"asin": null, "overall": null, "brand": null}',
    '{"ASIN": 7, "Overall": "x"}',
    '{"asin": "007", "overall": 4, "brand": "null"}',
    '{"asin": "007", "overall": 4.0}',
    '{"asin": "\\u00e9\\n\\"", "overall": 1e0, "brand": " "}',
    '{"overall": "4.0", "brand": ""}',
    '{"overall": true, "brand": ["x"]}',
    '{"nested": {"asin": 1, "overall": "x"}, "overall": 2.5}',
    '{"big": 123456789012345678901234567890}',
    '{"big": 100000000000000000000.0}',
    '{"odd.name": -0, "": false, "nothing": null}',
    '{"asin": "a", "overall": -3.25E+1}',
]
RATING_LINES = [
    "",
    "1,2,3",
    "+1,-2,007",
    "1,2",
    " 1,2,3",
    "1,2,4.0",
    '"1",2,3',
    "1,,3",
    "1;2;3",
    "\u0661,2,3",
    "9223372036854775807,1,2147483647",
    "9223372036854775808,1,1",
    "1,1,2147483648",
    "1,2,3 ",
]


def write_warehouse(folder, rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed=11):
    rng = random.Random(seed)
    products = EDGE_CASE_TEXTS + [f"p{n}" for n in range(50)]
    reviewers = EDGE_CASE_TEXTS + [f"u{n}" for n in range(130)]
    users = EDGE_CASE_IDS + list(range(1, 60))
    items = EDGE_CASE_IDS + list(range(101, 150))
    ratings = _generate_ratings(rng, users, items)
    updates = [
        (
            update_no,
            rng.randint(1, 3),
            *_inject_nulls(
                rng, _random_rating(rng, users + [900], items + [901]) + (5,)
            ),
        )
        for update_no in range(120)
    ]
    extra_ratings = [
        _random_rating(rng, users + [900], items + [901]) for _ in range(60)
    ]
    holdout = rng.sample(ratings, 40) + extra_ratings
    listed_pairs = [
        (rng.choice([101, rng.choice(items)]), rng.choice(items + [901]), 0.5)
        for _ in range(400)
    ]
    brands = [(rng.choice(products), rng.choice(EDGE_CASE_TEXTS)) for _ in range(110)]
    rating_rows = [
        (3 * n + 2, *row, rng.randrange(99))
        for n, row in enumerate(_add_dirty_rows(rng, ratings))
    ]
    return {
        "reviews": _generate_reviews(rng, products, reviewers),
        "product_meta": _add_dirty_rows(rng, brands),
        "interactions": _generate_interactions(rng, products, reviewers),
        "ratings": rating_rows,
        "holdout": _add_dirty_rows(rng, holdout),
        "rating_updates": updates + rng.sample(updates, 20),
        "listed_pairs": _add_dirty_rows(rng, listed_pairs),
        "watch_sets": list(enumerate(_generate_watch_sets(rng, products))),
        "json_lines": _build_json_line_rows(),
        "csv_lines": _build_csv_line_rows(),
    }


def _inject_nulls(rng, row):
    return tuple(None if rng.random() < 0.02 else value for value in row)


def _add_dirty_rows(rng, rows):
    rows = [_inject_nulls(rng, row) for row in rows + rng.sample(rows, len(rows) // 10)]
    return rng.sample(rows, len(rows))


def _random_rating(rng, users, items):
    user = 7 if rng.random() < 0.15 else rng.choice(users)
    item = 101 if rng.random() < 0.33 else rng.choice(items)
    return user, item, rng.choice([0, 1, 1, 2, 3, 4, 4, 5, 5, 5, 10])


def _generate_ratings(rng, users, items):
    rows = [_random_rating(rng, users, items) for _ in range(700)]
    for start in range(200, 240, 5):
        raters = rng.sample(users, rng.randint(2, 12))
        item_ids = range(start, start + 5)
        rows += [
            (u, i, rng.randint(1, 5))
            for u in raters
            for i in item_ids
            if rng.random() < 0.85
        ]
    return rows + [(7, item, 4) for item in range(300, 340)]


def _generate_reviews(rng, products, users):
    month_boundary = datetime(2023, 10, 1, tzinfo=timezone.utc)
    offsets = [-1, 0, 1, -(10**10), 10**10, -2 * 10**15 - 1]
    timestamps = [month_boundary + timedelta(microseconds=offset) for offset in offsets]
    asins = [rng.choice(["007", *rng.sample(products, 2)]) for _ in range(700)]
    pairs = [(asin, rng.choice(users)) for asin in asins]
    pairs += [
        (asin, user)
        for asin in products[:8]
        for user in users[:9]
        if rng.random() < 0.9
    ]
    stars = [0.0, -0.0, 1.0, 2.0, 3.5, 4.0, 5.0, 7.0]
    rows = [
        (*pair, rng.choice(stars), None, None, None, rng.choice(timestamps))
        for pair in pairs
    ]
    return [(*row, rng.choice(timestamps)) for row in _add_dirty_rows(rng, rows)]


def _generate_interactions(rng, products, users):
    pairs = [(rng.choice(users), rng.choice(products)) for _ in range(300)]
    for start in range(0, len(EDGE_CASE_TEXTS), 4):
        buyers = rng.sample(users, 72)
        itemset = products[start : start + 4]
        pairs += [(u, i) for u in buyers for i in itemset if rng.random() < 0.95]
    pairs += [(u, i) for u in users[9:15] for i in products if rng.random() < 0.85]
    rows = _add_dirty_rows(rng, [(*pair, 5) for pair in pairs])
    return [(*row, rng.choices(["a/b c", "", "07"], [30, 1, 1])[0]) for row in rows]


def _generate_watch_sets(rng, products):
    random_sets = [
        rng.choices(products[:12] + [None, "unknown"], k=rng.randint(1, 4))
        for _ in range(60)
    ]
    return [None, [], [None], products, *random_sets]


def _to_raw_line_rows(file_name, feed, lines):
    return [
        (file_name, line_no, feed, line) for line_no, line in enumerate(lines, start=1)
    ]


def _build_json_line_rows():
    feeds = {"r1": "reviews", "r2": "reviews", "m1": "metadata"}
    return [
        row
        for name, feed in feeds.items()
        for row in _to_raw_line_rows(name, feed, JSON_LINES)
    ]


def _build_csv_line_rows():
    lines_with_ts = [
        f"{line},{ts}" for line in RATING_LINES for ts in ("5", "", "soon")
    ]
    pairs = [line.replace(",", ", ") for line in RATING_LINES] + [
        "2, 1",
        "3, 3, 1.0",
        "1,2,0.5",
    ]
    return [
        *_to_raw_line_rows(
            "r1",
            "ratings",
            ["u,i,r,t", *lines_with_ts, "u,i,r,t", "a,b,c,d", *RATING_LINES],
        ),
        *_to_raw_line_rows("r2", "ratings", ["1,2,3,4", "1,2,3,4", "1,2,3,5"]),
        *_to_raw_line_rows("r3", "ratings", ["a,b,c,d"]),
        *_to_raw_line_rows("r4", "ratings", ["lost", "1,2,3,4"])[1:],
        *_to_raw_line_rows("h1", "holdout", ["", *RATING_LINES, *lines_with_ts]),
        *_to_raw_line_rows(
            "i1",
            "interactions",
            ["u,i,r", "u,i,r", ",x,1", *RATING_LINES, *lines_with_ts],
        ),
        *_to_raw_line_rows("p1", "pairs", pairs),
    ]
