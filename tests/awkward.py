"""Generators for small random tables of edge cases. All names and corrupt text are synthetic."""

from datetime import timedelta
from random import Random

from tests.support import parse_timestamp, make_hire, sent

MAX_BIGINT = 2**63 - 1

DEPARTMENTS = [
    (1, "Alpha"),
    (2, "alpha"),
    (3, "Alpha "),
    (4, ""),
    (5, 'Émile, "Q"\\\n\N{LINE SEPARATOR}'),
    (6, "E\N{COMBINING ACUTE ACCENT}mile"),
    (7, "Ａ" * 256),
    (-8, "\U0001f600" * 255),
    (MAX_BIGINT, "Nobody works here"),
]
JOBS = [
    (1, "Analyst"),
    (2, "analyst"),
    (3, ""),
    (4, "J" * 256),
    (0, "Zero"),
    (6, "Vacant"),
]

NAMES = [
    *[
        "",
        " ",
        "\t",
        "NA",
        "007",
        "Ana Ruiz",
        "ANA  RUIZ ",
        "ana\truiz",
        "Ana Ruis",
        "Anna Ruiz",
    ],
    *[
        "Ana Riuz",
        "Ána Ruiz",
        "A",
        "b",
        "ab",
        "\U0001f600",
        "\U0001f601",
        "ΟΔΟΣ",
        "οδος",
        "İz",
    ],
    *["x" * 255, "x" * 256],
]
TIMES = [
    *[
        "2021-01-01",
        "2021-03-31 23:59:59.999999",
        "2021-04-01",
        "2021-03-14 02:30",
        "2021-08-09",
    ],
    *[
        "2021-11-07 01:30",
        "2021-12-31 23:59:59.999999",
        "2020-12-31 23:59:59",
        "2022-01-01",
    ],
    *[
        "2019-06-01",
        "2017-06-01",
        "1970-01-01",
        "2099-12-31",
        "2023-02-10 02:30",
        "2023-03-12 02:30",
    ],
]
ARRIVALS = [
    "2023-01-31 23:59:59",
    "2023-03-12 02:30",
    "2023-03-12 02:30:01",
    "2023-06-01",
]

GOOD_ID_CELLS = [
    " 2",
    "3.0",
    "4.9",
    "+5",
    "0.1E+1",
    "-8.5",
    "9007199254740993",
    str(MAX_BIGINT),
    ".5",
    "06",
]
BAD_ID_CELLS = [
    None,
    "",
    "NA",
    " ",
    "x",
    "1,0",
    "1e19",
    str(MAX_BIGINT + 1),
    "1\t",
    "٣",
    ".",
]
GOOD_TIME_CELLS = [
    *[
        "2021-03-14T02:30:00Z",
        "2021-5-3t4:5:6z",
        "2021-11- 7T01:30:00Z",
        "0001-01-01T00:00:00Z",
    ],
    *["2021-01-01T00:00:00Z", "2020-02-29T23:59:59Z"],
]
BAD_TIME_CELLS = [
    *[
        None,
        "",
        "N/A",
        " NA",
        ", ",
        "2021-02-30T00:00:00Z",
        "2021-01-01T00:00:60Z",
        "2021-1-2",
    ],
    *[
        " 2021-03-14T02:30:00Z,",
        "0000-01-01T00:00:00Z",
        "2021-01-01T24:00:00Z",
        "18/10/2021",
    ],
    *[
        "\t2021-03-14 2:30:0.1234567+99:99 ",
        "2021-01-01t00:00:00.5z",
        "2021-01-01Z",
        "2021-01-01T",
    ],
]
NAME_CELLS = [
    None,
    "NA",
    "None",
    " ",
    "007",
    "Ana",
    "Ruiz, Ana",
    'A "B" \\',
    '"',
    "Zoë",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_ids = [-MAX_BIGINT - 1, MAX_BIGINT, *range(-3, 250)]
    return {
        "departments": DEPARTMENTS,
        "jobs": JOBS,
        "hired_employees": (
            stored_hires := [_random_hire(rng, hire_id) for hire_id in stored_ids]
        ),
        "department_lines": _lines(
            rng, ["1,alpha", "", "2.0,Alpha", ",", "99,Old", '99,"New",,']
        ),
        "job_lines": _lines(rng, ["3,Named", " \t", "98", "NA,null", '" 7","a ""b"""']),
        "hire_lines": _lines(
            rng, ["", " ", ",,,,", *[_random_hire_line(rng) for _ in range(200)]]
        ),
        "uploads": make_conflicting_uploads(rng, 120),
        "staged_hires": [(7 * n - 30, n % 4, *_cells(rng)) for n in range(400)]
        + [(9000, 9, None, "NA", "", "null", None)],
        "hire_batches": _random_batches(rng, stored_hires),
    }


def make_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    """Extend the edge-case tables with duplicate names, malformed lines, extreme keys and dates."""
    tables = make_edge_case_tables(seed)
    min_date = "0001-01-01"
    max_date = "9999-12-31 23:59:59"
    extra_rows = {
        "departments": [(99, "Alpha")],
        "jobs": [(98, "Analyst")],
        "hired_employees": [
            make_hire(9001, min_date),
            make_hire(9002, max_date),
            make_hire(9003, "1582-10-10"),
        ],
        "hire_lines": [
            (MAX_BIGINT, '1,"a'),
            (-MAX_BIGINT - 1, '1,"a"b'),
            (9001, "1,,,,,6"),
            (9002, '3,"x\ny"'),
        ],
        "uploads": [
            (MAX_BIGINT, *tables["uploads"][0][1:]),
            (-MAX_BIGINT - 1, *tables["uploads"][1][1:]),
        ],
        "hire_batches": [
            sent(MAX_BIGINT, make_hire(1, max_date), batch_id=MAX_BIGINT),
            sent(
                -MAX_BIGINT - 1,
                make_hire(9004, min_date),
                batch_id=-MAX_BIGINT - 1,
                received="1500-02-03",
            ),
        ],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in tables.items()}


def make_conflicting_uploads(rng: Random, count: int) -> list[tuple]:
    """Generate uploads with conflicting ids and names, so most outcomes depend on earlier ones."""
    uploads = []
    for upload_id in rng.sample(range(-50, 10 * count), count):
        hire_lines = [
            _random_hire_line(rng, ["a\nb", "a\r\n\r\nb"])
            for _ in range(rng.randint(1, 4))
        ]
        files = [
            _encode_file(rng, lines)
            for lines in (
                _random_dimension_lines(rng),
                _random_dimension_lines(rng),
                hire_lines,
            )
        ]
        if uploads and rng.random() < 0.2:
            num_reused = rng.choice([1, 3])
            files[-num_reused:] = rng.choice(uploads[:8])[-num_reused:]
        uploads.append((upload_id, parse_timestamp(rng.choice(ARRIVALS)), *files))
    return uploads


def _random_hire(rng, hire_id):
    hired_at = parse_timestamp(rng.choice(TIMES)) + timedelta(
        days=rng.choice([0, 0, 28, 29])
    )
    department_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, -8, 99])
    return (
        hire_id,
        rng.choice(NAMES),
        hired_at,
        department_id,
        rng.choice([1, 1, 2, 3, 4, 0, 98, None]),
    )


def _random_batches(rng, stored_hires):
    rows = []
    for seq in rng.sample(range(-100, 10**6), 400):
        prior_hire = rng.choice(stored_hires + [row[3:] for row in rows])
        hire_id = rng.choice([1, 1, prior_hire[0], rng.randrange(300), 1000 + seq])
        values = list(
            rng.choice(
                [
                    prior_hire,
                    (hire_id, *prior_hire[1:]),
                    _random_hire(rng, hire_id),
                    _random_hire(rng, hire_id),
                ]
            )
        )
        if rng.random() < 0.08:
            values[rng.randrange(4)] = None
        row = (seq, rng.randrange(150), parse_timestamp(rng.choice(ARRIVALS)), *values)
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _cells(rng, extra_names=()):
    def choose_cell(valid_cells, invalid_cells):
        return rng.choice(valid_cells if rng.random() < 0.8 else invalid_cells)

    hire_id, department_id, job_id = (
        choose_cell(GOOD_ID_CELLS, BAD_ID_CELLS) for _ in range(3)
    )
    name = rng.choice([*NAME_CELLS, *extra_names])
    return (
        hire_id,
        name,
        choose_cell(GOOD_TIME_CELLS, BAD_TIME_CELLS),
        department_id,
        job_id,
    )


def _field(rng, cell):
    text = cell or ""
    must_quote = text.startswith('"') or any(char in text for char in ",\r\n")
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.1
        else text
    )


def _random_hire_line(rng, extra_names=()):
    cells = [*_cells(rng, extra_names), "", ""][: rng.choice([5] * 8 + [3, 7])]
    return ",".join(_field(rng, cell) for cell in cells)


def _random_dimension_lines(rng):
    names = ["Alpha", "alpha", "Analyst", "NA", *"BCDEFGHIJKLMNOPQRSTUVW"]
    lines = [
        f"{rng.randint(1, 6)},{rng.choice(names)}" for _ in range(rng.randint(0, 3))
    ]
    return lines + [rng.choice([","] * 15 + ["id,name"])]


def _lines(rng, lines):
    rows = [(3 * index - 5, line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _encode_file(rng, lines):
    if rng.random() < 0.07:
        malformed_files = [
            b"",
            b"\xef\xbb\xbf \r\n",
            b"1,\xff",
            b"1,\xed\xa0\x80",
            b'1,"a',
            b'1,"a"b',
            b",,,,,x",
        ]
        return rng.choice([None, None, *malformed_files])
    line_ending = rng.choice(["\n", "\r\n", "\r", "\n \t\n"])
    text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + line_ending.join(lines)
    return (text + rng.choice(["", line_ending])).encode()
