"""Small synthetic test tables containing nulls, duplicates, ties and malformed text."""

import datetime as dt
import itertools
import random

BASE_TIMESTAMP = dt.datetime(1969, 12, 31, 23, tzinfo=dt.UTC)
ID_VALUES = [
    None,
    "",
    " ",
    "7",
    "7",
    " 7",
    "07",
    "7\xa0",
    "a\tb",
    "a b",
    "A\r",
    "app_id",
    "\ufeff7",
]
NAME_VALUES = [
    None,
    "",
    " x ",
    'a,"b"',
    "two\nlines\r\n",
    "back\\",
    "NULL",
    "100%s?",
    "я",
    "ｚ",
    "🎲",
]
VOTE_VALUES = [
    None,
    "",
    " ",
    "2",
    "3",
    " +03 ",
    "\t3",
    "3\u3000",
    "3.0",
    "2.99",
    ".3e1",
    "-0.5",
    "3d",
]
VOTE_VALUES += ["nan", "-INF", "1e999", "2147483648", "9223372036854775808", "1\r0"]
FLAG_VALUES = ["0", "1", " +01 ", "1.0", "9" * 30, ""]
FILE_NAMES = ["b.csv", "B c=%.csv"]
URLS = [
    f"https://s.example/{path}"
    for path in ("", "a", "A", "d/b", "d/я?q=1", "d/e/c", "z")
]
LINK_TARGETS = [*URLS[:-1], "http://o", "HTTP://o", ""]
HIT_COUNTS = [None, -1, 0, 1, 3, 2**31 - 1]
WORDS = ["one", "two", "три", "4", "five", "six"]
HREFS = [
    "",
    "#top",
    "?q=1",
    "/a",
    "b",
    "../A",
    "./e/c",
    "//s.example/z",
    "mailto:a@s.example",
]
REQUEST_KINDS = ["register_document", "unregister_document", "unregister_word", "other"]


def generate_edge_case_tables(seed=9):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return BASE_TIMESTAMP + dt.timedelta(hours=choice(range(3)))

    def random_text(word_limit):
        return " ".join(
            rng.choices([*WORDS, "ТРИ", "new", "né_w"], k=choice(range(word_limit)))
        )

    def random_html():
        anchors = "".join(
            f'<a href="{href}">' for href in rng.choices(HREFS, k=choice(range(5)))
        )
        return choice(
            [
                None,
                "",
                *[f"<p>{random_text(9)}&nbsp;</p>{anchors}<script>x</script>"] * 6,
            ]
        )

    def random_csv_record():
        fields = [
            "0",
            choice(ID_VALUES),
            choice(NAME_VALUES),
            choice(ID_VALUES),
            *[""] * 5,
            choice(VOTE_VALUES),
            "",
            "",
            "extra",
        ]
        line = ",".join(
            map(_format_csv_field, fields[: choice([1, 2, 9, 10, 12, 12, 12, 13])])
        )
        return line.encode().replace(b"back", b"ba\xffck")

    def random_flag_line():
        fields = [
            choice(ID_VALUES),
            choice(NAME_VALUES),
            choice(ID_VALUES),
            choice(FLAG_VALUES),
            "extra",
        ][: choice([3, 4, 4, 5])]
        return (
            "\t".join(field or "" for field in fields)
            .replace("\n", " ")
            .replace("\r", " ")
        )

    def random_matrix_cells(name, n_rows, n_cols):
        last_cell = (n_rows - 1, n_cols - 1)
        coordinates = {
            last_cell,
            *rng.sample(list(itertools.product(range(n_rows), range(n_cols))), 12),
        }
        return [
            (name, i, j, choice([0.0, 1.0, -1.0, 2.5])) for i, j in sorted(coordinates)
        ]

    fetches = [
        (
            n - 5,
            choice([*URLS[:-1], "other"]),
            random_timestamp(),
            choice([None, 200, 200, 399, 400]),
            random_html(),
        )
        for n in range(40)
    ]
    requests = [
        (
            7 * n - 20,
            choice(REQUEST_KINDS),
            choice([None, "", "new", " new", *URLS[:3], *WORDS[:2]]),
        )
        for n in range(50)
    ]
    posting_keys = rng.sample(list(itertools.product(range(-3, 9), range(-1, 6))), 50)
    tables = {
        "reviews": [
            (
                n - 50,
                choice(ID_VALUES),
                choice(NAME_VALUES),
                choice([*ID_VALUES, *map(str, range(20))]),
                None,
            )
            + (
                choice([None, random_timestamp()]),
                choice(VOTE_VALUES),
                dt.date(2024, 3, choice([1, 2, 9])),
            )
            for n in range(120)
        ],
        "review_csv": [
            (name, n, random_csv_record()) for name in FILE_NAMES for n in range(1, 150)
        ],
        "flag_lines": [(3 * n - 9, random_flag_line()) for n in range(200)],
        "documents": [
            (n, choice([None, random_text(20), random_text(20)])) for n in range(-2, 12)
        ],
        "registry": list(zip([-3, 0, 1, 2, 5, 7, 2**40], URLS)),
        "vocabulary": list(zip([-1, 0, 2, 3, 4, 2**40], WORDS)),
        "postings": [(*key, choice([1, 1, 2])) for key in posting_keys],
        "doc_links": [
            (n * 700_000 - 2**21, choice(range(-3, 6)), choice(LINK_TARGETS))
            for n in range(40)
        ],
        "page_fetches": fetches + fetches[::3],
        "index_requests": requests + requests[::3],
        "search_requests": [
            (n, choice([None, *[random_text(6)] * 5]), choice(HIT_COUNTS))
            for n in range(40)
        ],
        "matrix_cells": random_matrix_cells("A", 7, 5)
        + random_matrix_cells("B", 5, 8)
        + random_matrix_cells("S", 5, 6)
        + random_matrix_cells("a", 4, 4),
        "regression_rows": [
            (
                n - 9,
                n % 3,
                choice(
                    [None, [], *[[n / 7] * 29 + [choice([0.0, 1.0, None, 1e999])]] * 4]
                ),
            )
            + (choice([None, float("nan"), 1.0, -2.0, 0.0]),)
            for n in range(60)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _format_csv_field(value):
    if value is None:
        return ""
    can_skip_quoting = value and not set(value) & set(',"\r\n')
    return value if can_skip_quoting else '"' + value.replace('"', '""') + '"'
