"""Generate a small edge-case dataset. All data is synthetic and intentionally corrupted."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from shelfwork.model import ANONYMOUS_CUSTOMER, EXAMPLE_PRODUCT, TABLES

ASINS = [EXAMPLE_PRODUCT, "", "007", "7", "a", "A", "A ", "é", "\U0001f600", "Ａ"] + [
    f"P{number:02}" for number in range(50)
]
UNMATCHED_ASINS = [None, "unknown", "42000174"]
GROUPS = ["Book"] * 6 + ["book", "Book ", "007", "a/b=c%20:d", "", None, None]
CATEGORY_IDS = ["", "01", "1"] + [f"c{number}" for number in range(12)]
CUSTOMERS = [None, "", ANONYMOUS_CUSTOMER, ANONYMOUS_CUSTOMER, "c" * 51, "é" * 50] + [
    f"C{number}" for number in range(25)
]
TITLES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "#1 hit",
    " padded\t",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "next\x85line\xa0",
    "﻿mark \U0001f600",
    "long " * 900,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice
    asins = ASINS + UNMATCHED_ASINS
    category_ids = CATEGORY_IDS + ["stray"]
    closure_pairs = sorted(
        {(choice(category_ids), choice(category_ids)) for _ in range(45)}
    )
    tables = {
        "products": [
            (n % 55, asin, *_generate_attributes(rng)) for n, asin in enumerate(ASINS)
        ],
        "categories": [(choice(TITLES), category_id) for category_id in CATEGORY_IDS],
        "category_closure": [
            (*pair, choice([1, 1, 1, 0, 2, None])) for pair in closure_pairs
        ],
        "product_categories": [
            (choice(ASINS + ["stray"]), choice(category_ids)) for _ in range(120)
        ],
        "similar_raw": [
            (choice(asins + [EXAMPLE_PRODUCT] * 5), choice(asins)) for _ in range(150)
        ]
        * 2
        + [(None, None), ("A", "A")],
        "reviews": [(number * 3 - 20, *_generate_review(rng)) for number in range(500)],
        "review_feed": _generate_feed(
            rng, lambda: (rng.randrange(-20, 130), *_generate_review(rng))
        ),
        "product_feed": _generate_feed(
            rng,
            lambda: (
                choice([1, 2]),
                choice(asins[:9] + UNMATCHED_ASINS),
                *_generate_attributes(rng, 2),
            ),
        ),
        "dump_lines": _generate_dump_lines(rng),
        "csv_lines": _generate_csv_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_attributes(rng: Random, max_choices: int | None = None) -> tuple:
    if rng.random() < 0.1:
        return (None,) * 4
    ranks = [None, 5, 0, -1, 2**31 - 1, *range(1, 25)]
    choices = (TITLES, GROUPS, ranks, [None, 0, 3, 8, 2**31 - 1])
    return tuple(rng.choice(values[:max_choices]) for values in choices)


def _generate_review(rng: Random) -> tuple:
    choice = rng.choice
    offsets = [-400, -31, -30, -29, -28, -1, 0, 0, 0, 1, 27, 28, 29, 30, 60]
    return (
        choice(ASINS + UNMATCHED_ASINS + [EXAMPLE_PRODUCT] * 25),
        choice([None] + [date(2024, 1, 1) + timedelta(days) for days in offsets]),
        choice(CUSTOMERS),
        choice([None, 0, 6, -1, 1, 2, 3, 4, 5, 5, 5]),
        choice([None, -2, 0, 0, 1, 5, 9, 40, 2**31 - 1]),
        choice([None, -1, 0, 0, 1, 3, 7]),
    )


def _generate_feed(rng: Random, make_payload) -> list[tuple]:
    """Generate events at session boundaries, window boundaries and lateness thresholds."""
    microsecond = timedelta(microseconds=1)
    events = []
    for event_id in range(300):
        seen_at = datetime(2025, 1, 1, 22) + timedelta(
            minutes=rng.randrange(0, 600, 15)
        )
        seen_at += microsecond * rng.choice([0, 0, 0, 1, -1])
        delay = timedelta(hours=rng.choice([0, 0, 1, 24, 240, -100])) + microsecond * (
            event_id % 2
        )
        events.append((event_id, *make_payload(), seen_at, seen_at + delay))
    return events + rng.sample(events, 60)


def _generate_dump_lines(rng: Random) -> list[tuple]:
    files = {
        "a.txt": [
            "Id: 1",
            "reviews: total: 9  downloaded: 9",
            "ASIN: before any record",
        ],
        "B b+%41.txt": ["header", "Id: 2"],
        "_crlf.gz.txt": ["", ""],
    }
    for lines in files.values():
        for _ in range(70):
            lines += _generate_dump_record(rng)
    files["_crlf.gz.txt"] = [line + "\r" for line in files["_crlf.gz.txt"]]
    files["cut"] = ["", "", "Id: 1", "ASIN: X", "reviews: total: 2  downloaded: 2"]
    files["labels as reviews"] = files["cut"] + ["   |no id", "   salesrank: x"]
    files["header only"] = ["Id: 1"]
    valid_lines = [
        "",
        "",
        "Id: 1",
        "ASIN: X",
        "similar: 3 X Z Z",
        "|a[1]|b[2]",
        "reviews: t 1 d 1",
    ]
    valid_lines += ["   2020-1-1 c C1 r 5 v 1", "Id: 2", "ASIN: Y"]
    files["sound"] = valid_lines
    files["twice product"] = valid_lines + ["Id: 3", "ASIN: X"]
    files["twice link"] = valid_lines + ["|a[1]|b[2]", "|b[2]"]
    files["twice edge"] = valid_lines + ["similar: 2 X X"]

    rows, line_id = [], -50_000
    for name, lines in files.items():
        for line in lines:
            line_id += rng.choice([1, 1, 1, 7, 9_000, 10**9])
            rows.append((line_id, name, line))
    return rows


def _generate_dump_record(rng: Random) -> list[str]:
    def sample_value(valid: list[str], invalid: list[str]) -> str:
        return rng.choice(invalid if rng.random() < 0.04 else valid)

    def generate_category() -> str:
        names = [
            "",
            "Books",
            " padded ",
            "#tag",
            'q"uote, comma',
            "a [b]",
            "open[",
            "é\\",
        ]
        suffixes = [f"[{number}]" for number in range(8)] + ["[ 1]", f"[{'9' * 50}]"]
        return rng.choice(names) + sample_value(
            suffixes, ["[]", "[1] x", "[1]]", f"[{'9' * 51}]"]
        )

    def generate_review_line() -> str:
        fields = [
            sample_value(
                ["2020-1-5", "2020-01-05", "2024-2-29", "0001-1-1"],
                ["2023-2-29", "20-1-1"],
            ),
            "cutomer:",
            sample_value(["C1", "C2", 'C"3,', "é" * 50], ["c" * 51]),
            "rating:",
            sample_value(["1", "5", "-3", "007"], ["+5", "4.0", "2147483648", "²"]),
            "votes:",
            str(rng.randrange(9)),
            sample_value(["helpful: 2", "helpful:", "", "x 1 more"], ["helpful: x"]),
        ]
        indent = sample_value(["   ", "    \t"], ["  ", "\t\t\t"])
        return indent + rng.choice("  \t\xa0\x1c").join(fields)

    def generate_category_path(depth: int) -> str:
        prefix = sample_value(["|", "||"], ["| |"])
        return (
            prefix
            + "|".join(generate_category() for _ in range(depth))
            + rng.choice(" |")
        )

    asins = [EXAMPLE_PRODUCT, "#1", "é", *(f"P{number:02}" for number in range(35, 75))]
    similar_asins = "  ".join(sample_value(asins, ["s" * 51]) for _ in range(4))
    review_count = rng.randrange(4)
    summary = f"reviews: total: {rng.randrange(5)}  downloaded: {review_count}"
    longest_id = "Id: " + "9" * 18
    titles = ["  title:", "title", '  title: Id: "a",\x85b\\ \x85', "title:  x  y"]
    ranks = [f"salesrank: {rank}" for rank in range(-1, 9)]
    ignored_lines = ["", "categories: 2", "discontinued product!"]
    lines = [
        sample_value(
            ["Id:   7", " \tId:007\xa0", longest_id],
            ["Id:", "Id: -1", longest_id + "9"],
        ),
        sample_value(
            [f"ASIN: {asin}" for asin in asins],
            ["ASIN:", "asin: X", "ASIN: " + "x" * 51],
        ),
        sample_value(titles, ["ASIN: 2nd"]),
        sample_value(
            ["  group: Book", "group: Video Games", "group:", "groups: x"],
            ["title: twice"],
        ),
        sample_value([*ranks, ""], ["salesrank:", "salesrank: 1 2"]),
        rng.choice(ignored_lines * 3 + [" discontinued product"]),
        sample_value(
            [f"  similar: {n}  {similar_asins}" for n in (0, 3, 4)],
            ["similar:", f"similar: 5 {similar_asins}"],
        ),
        *map(
            generate_category_path,
            rng.choices([1, 2, 4, 0], [10, 10, 10, 1], k=rng.randrange(3)),
        ),
        sample_value(
            [
                summary + suffix
                for suffix in ("", " avg rating: 4.5", " avg rating: 4.", " a r 3")
            ],
            [
                "reviews:",
                "reviews: total: -1 downloaded: 1",
                "reviews: t 1 d 2147483647",
                "",
            ],
        ),
        *(
            sample_value([generate_review_line()], [""])
            for _ in range(review_count + rng.choice([0, 0, 0, 1]))
        ),
    ]
    return lines + [""] * rng.randrange(2)


def _generate_csv_lines(rng: Random) -> list[tuple]:
    values_by_type = {
        "bigint": (
            [*map(str, range(25)), "007", '"7"', "-0"],
            ["", "9" * 19, "+1", " 1", "1e3"],
        ),
        "int": (
            ["", "1", "-2147483648", '""'],
            ["2147483648", "1.0", "NA", "5\x85", "٣"],
        ),
        "date": (
            ["", "2020-1-5", '"2024-02-29"'],
            ["2023-2-29", "2020", "2020-1-5 ", "0000-1-1"],
        ),
        "code": ([*"abcdefghA", '"a"', " a", '"a,b"', "é" * 50], ["", '""', "x" * 51]),
        "text": (
            ["", "NA", '"a, ""b"""', "\\", '"\\"', " � ", '"' + 'x""' * 3000 + '"'],
            ['a"b', '"open', '"a"b', ' "a"', "a,b", '"a" '],
        ),
    }
    lines = []
    for export, error_rate in (("dirty", 0.1), ("Dirty", 0.03)):
        for name, table in TABLES.items():
            for _ in range(40):
                fields = (
                    values_by_type[f.kind][rng.random() < error_rate]
                    for f in table.fields
                )
                lines.append((export, name, ",".join(map(rng.choice, fields))))
    valid_lines = {
        "products": ['"bad header', "1,a,,,,", "2,b,t,g,1,2"],
        "categories": ["", ",1"],
        "reviews": ["1,a,,,,,", "1,a,,,,,", "2,,,,,,"],
        "similar_products": ["", "a,b", "a,gone", "a,gone", "gone,", "b,b"],
    }
    invalid_lines_by_export = {
        "sound": [],
        "typed repeat": [("reviews", "01,a,,,,,")],
        "orphan edge": [("similar_products", "gone,a")],
        "blank line": [("categories", "")],
    }
    for export, invalid_lines in invalid_lines_by_export.items():
        lines += [
            (export, name, line)
            for name, table_lines in valid_lines.items()
            for line in table_lines
        ]
        lines += [(export, *line) for line in invalid_lines]
    lines.append(("header only", "reviews", "review_id"))
    return [(number * 5 - 100, *line) for number, line in enumerate(lines)]
