"""Generators for small input tables made up mostly of edge cases.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta

NAMES = [
    "Sam Roe",
    "Sam Roe",
    "Sam Roe",
    "sam roe",
    " Sam Roe ",
    'Lee, "Jo"',
    '"',
    '""',
    "",
    "NULL",
    "#N/A",
    "Name",
    "CORP\\amy\\",
    "two\nlines",
    "\n",
    "return\rhere",
    "windows\r\nbreak",
    'a\nforged,9,2024-03-14\n",9,2024-03-14\nrow',
    "tab\tbed",
    "\u00c9mile",
    "E\u0301mile",
    "\uff5e wide",
    "\U0001f600 smile",
    "line\u2028separator",
]
STATUSES = [
    *["active", "ACTIVE", "Active"] * 6,
    "active ",
    "\xa0Active\t",
    "act\u0131ve",
    "inactive",
    "",
]
ADDRESS_LISTS = [
    None,
    "",
    " ",
    ",",
    "a@example.com",
    "a@example.com, b@example.com, a@example.com",
    "\u3000a@example.com\xa0,\n\tB@example.com\n",
    "a@example.com,",
    "a@localhost",
    "@example.com, plain, a@@example.com, a b@example.com",
    "[]",
    ' \n["a@example.com", "b@example.com"]\n',
    '[" a@example.com "]',
    '["\\"Roe, S\\u00e9m\\" <s@example.com>"]',
    '["a@example.com", null, 7, "7", true, ["b@example.com"], {"to": 1, "to": 2}]',
    '[null, "a@example.com"]',
    '[""]',
    '["a@example.com"',
    '["a@example.com"], b@example.com',
    '["a@example.com"]]',
    '["a@example.com"]}',
    "['a@example.com', 'b@example.com']",
    '\xa0["a@example.com"]',
    '"a@example.com"',
    '{"to": "a@example.com"}',
]
DATE_BOUNDS = [
    *[None] * 6,
    "",
    "2000-01-01",
    "2024-03-01",
    "2024-03-14",
    "2024-03-14",
    "2024-03-20",
    "9999-12-31",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01\n",
    "0000-01-01",
]
MALFORMED_LINES = [
    None,
    "",
    "\r",
    "\r\r",
    ",,,",
    "completion_id,user_id,lesson_id,completion_date",
    "completion_id,user_id,lesson_id,completion_date\r",
    "1,2,3",
    "1,2,3,2024-03-01,",
    "1, 2,3,2024-03-01",
    "1,\\N,3,2024-03-01",
    "-1,2,3,2024-03-01",
    "1,2,3.0,2024-03-01",
    "1,\u0662,3,2024-03-01",
    "1234567890123456789,2,3,2024-03-01",
    "1,2,3,0000-00-00",
    "1,2,3,0000-01-01",
    "1,2,3,2023-02-29",
    "1,2,3,2024-3-1",
    "1,2,3,2024-03-01 ",
    "1,2,3,2024-03-01\n",
    "1,2,3,2024-03-01\r\r",
    "1,2,3,2024-03-01," * 500,
]

_SKEWED_USER_ID = 1
_KNOWN_USER_IDS = [*range(1, 71), -5, 2**62]
_USER_IDS = [*_KNOWN_USER_IDS[:-6], -5, 2**62, 901, 902, 903]
_LESSON_IDS = [0, 1, 2, 3, 63, 64, 65, 127, -1, -64, 2**40]
_DAYS = [
    *(
        date(2024, 3, day)
        for day in (1, 3, 4, 10, 11, 12, 13, 14, 14, 15, 17, 18, 25, 28, 29, 30, 31)
    ),
    *(date(2024, 2, day) for day in (1, 9, 10, 26, 29)),
    *(date(2024, 1, day) for day in (1, 14, 15, 31)),
    date(2024, 4, 1),
    date(2023, 12, 4),
    date(2022, 5, 31),
    date(1970, 1, 1),
    date(2038, 1, 19),
]


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    completions = [
        (i * 3, _sample_user_id(rng), rng.choice(_LESSON_IDS), rng.choice(_DAYS))
        for i in range(2500)
    ]
    learners = [
        (
            user_id,
            NAMES[i % len(NAMES)],
            "active" if user_id == _SKEWED_USER_ID else rng.choice(STATUSES),
        )
        for i, user_id in enumerate(_KNOWN_USER_IDS)
    ]
    return {
        "learners": learners,
        "lesson_completions": completions,
        "completion_feed": _generate_feed(rng, completions),
        "completion_export": _generate_completion_export(rng),
        "learner_export": _generate_learner_export(rng),
        "learner_changes": _generate_changes(rng),
        "report_subscriptions": _generate_subscriptions(rng),
        "report_rosters": _generate_rosters(rng),
        "report_runs": _generate_runs(rng),
    }


def _sample_user_id(rng):
    return _SKEWED_USER_ID if rng.random() < 1 / 3 else rng.choice(_USER_IDS)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng, completions):
    feed_only_rows = [
        (10_000 + i, _sample_user_id(rng), 2, date(2024, 4, 2 + i % 6))
        for i in range(40)
    ]
    feed_only_rows += [
        (20_000 + i, *row[1:]) for i, row in enumerate(rng.sample(completions, 40))
    ]
    messages = []
    for message_id, completion in enumerate(
        rng.choices(completions, k=1500) + feed_only_rows
    ):
        day = completion[3] if completion[3].year == 2024 else date(2024, 3, 20)
        received_at = datetime.combine(day, rng.choice([time.min, time(12), time.max]))
        received_at += timedelta(days=rng.choice([0, 0, 0, 0, 1, 1, 2, 7, 8, -1]))
        fields = [None if rng.random() < 0.03 else value for value in completion]
        if rng.random() < 0.05:
            fields[2] = rng.choice(_LESSON_IDS)
        messages.append((message_id, received_at, *fields))
    return _add_duplicates(rng, messages)


def _generate_completion_export(rng):
    lines = MALFORMED_LINES * 2 + [
        "999999999999999999,1,2,0001-01-01",
        "0,1,2,9999-12-31",
    ]
    for _ in range(300):
        record = f"{rng.randrange(150):0{rng.choice([1, 5])}},{rng.randrange(40)},{rng.randrange(3)}"
        lines.append(f"{record},{rng.choice(_DAYS[:6])}" + rng.choice(["", "\r"]))
    rng.shuffle(lines)
    file_names = ["a.csv", "A.csv", "", "b/c d.csv"]
    return [
        (-1, "only blanks.csv", ""),
        *((i, rng.choice(file_names), line) for i, line in enumerate(lines)),
    ]


def _generate_learner_export(rng):
    ids = [
        *map(str, range(30)),
        "007",
        "07",
        None,
        "",
        "x",
        " 7",
        "7\n",
        "-7",
        "1" * 19,
    ]
    names = [*NAMES, None, "\U0001f600" * 255, "x" * 256]
    statuses = [*STATUSES, None, "active    ", "active     "]
    return [
        (i, rng.choice(ids), rng.choice(names), rng.choice(statuses))
        for i in range(150)
    ]


def _generate_changes(rng):
    changes = []
    for change_id in rng.sample(range(1000), 150):
        changed_at = datetime.combine(
            rng.choice(_DAYS[:12]), rng.choice([time.min, time(0, 30), time.max])
        )
        operation = rng.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        status, previous_status = rng.choices(
            [*STATUSES, None, "inactive", "inactive", "inactive"], k=2
        )
        user_id = _sample_user_id(rng)
        name = rng.choice([*NAMES, None])
        changes.append(
            (change_id, changed_at, user_id, operation, name, status, previous_status)
        )
    return _add_duplicates(rng, changes)


def _generate_subscriptions(rng):
    return [
        (
            subscription_id,
            rng.choice([*ADDRESS_LISTS, *["from@example.com", None] * 15]),
            ADDRESS_LISTS[subscription_id % len(ADDRESS_LISTS)],
            rng.choice([None, "", "old@example.com", " old@example.com ", "old"]),
            rng.choice([None, "", " , ", "c@example.com, ,d@example.com", "nobody"]),
            rng.choice([None, "", "Your lessons"]),
            rng.choice([None, "", "shared", "shared", "own", "own "]),
            rng.choice([None, "", "/", "team//", "team", "/two words/ "]),
        )
        for subscription_id in range(100)
    ]


def _generate_rosters(rng):
    large_roster = [(0, user_id) for user_id in _USER_IDS[:50]]
    small_rosters = [
        (rng.randrange(1, 30), rng.choice([*_USER_IDS[45:], None])) for _ in range(35)
    ]
    return _add_duplicates(
        rng,
        [
            *large_roster,
            *small_rosters,
            (500, _SKEWED_USER_ID),
            (501, None),
            (502, None),
        ],
    )


def _generate_runs(rng):
    runs = []
    for run_id in rng.sample(range(1000), 300):
        start_time = datetime(2024, 3, rng.randrange(5, 20), rng.choice([0, 23]))
        run_kind = rng.choice(["scheduled", "scheduled", "manual", "manual", "Manual"])
        date_bounds = (
            rng.choices(DATE_BOUNDS, k=2) if rng.random() < 0.7 else [None, None]
        )
        subscription_id = rng.choice([0, 0, 0, 0, 500, *range(12)])
        runs.append(
            (
                run_id,
                subscription_id,
                run_kind,
                start_time,
                start_time + timedelta(days=1),
                *date_bounds,
            )
        )
    return runs
