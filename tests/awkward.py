"""A small synthetic dataset consisting mostly of edge cases.

One hot key accounts for a third of the rows, timestamps lie on a coarse grid to produce ties and exact
boundary values, and many payloads are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.builders import (
    make_addition,
    as_bytes,
    at,
    b64,
    person,
    record,
    make_removal,
    risk,
    make_step_test,
)

HOT_EMAIL = "desk@example.com"
KNOWN_EMAILS = [
    "",
    " ",
    "Ann@example.com",
    "ann@example.com",
    "zoë@exämple.org",
    '"q"\\@example.com',
    "😀@example.com",
    "￮@x",
]
KNOWN_EMAILS += ['a","score":"1"@example.com', "two@@example.com", "tab\t@example.com"]
KNOWN_EMAILS += [f"user{index}@example.com" for index in range(12)]
UNKNOWN_EMAILS = [
    " ANN@example.com ",
    "ZOË@EXÄMPLE.ORG",
    "zo@exämple.org",
    "😁@example.com",
    "user@example.com",
    "x",
]
UNKNOWN_EMAILS += [
    "usre1@example.com",
    "nobirthday@example.com",
    "later@example.com",
    "dumped@example.com",
]

_SCORES = [0.0, -0.0, 0.1, -1.4, 2, 4.5, 5, 5.0, 5.5, 6, 7, 8.5, 9, 12, -3, 90]
_EDGE_CASE_SCORES = [
    None,
    "7.0",
    "NaN",
    "Infinity",
    "-Infinity",
    1e50,
    1e10,
    2e11,
    1e-5,
    True,
    [1],
]
_BIRTHDAYS = [
    "1950-06-15",
    "1941-02-28",
    "1941-12-31",
    "1905-01-01",
    "1904-12-31",
    "2025-12-31",
    "2030-01-01",
]
_BIRTHDAYS += ["1950-02-30", "15-06-1950", "1950", "", "-", "unknown", None]
_PHONES = [
    "5550100200",
    "(555) 010-0200",
    5550100201,
    "5550100202",
    "0000000000",
    "0100200",
    "",
    None,
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe!",
    b"caf\xe9",
    b"\xf0\x9f\x98",
    "[]",
    "null",
    "7",
    "{}",
    '{"customer":"x',
    "<html>",
]
_JITTER = [timedelta(0)] * 4 + [timedelta(milliseconds=1), timedelta(milliseconds=-1)]
_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1, -5, 60, 61, 3600, 86400, 86401, 86400 * 30)
]


def _moment(rng: random.Random) -> datetime:
    days = rng.choice([-60, -30, -1, 0, 0, 1, 6, 7, 29, 30, 59, 60, 90, 91])
    return at(days=days, minutes=30 * rng.choice([0, 0, 1, 2, 4, 47])) + rng.choice(
        _JITTER
    )


def _random_email(rng: random.Random, other_emails: list) -> str | None:
    return HOT_EMAIL if rng.random() < 1 / 3 else rng.choice(other_emails)


def _random_person(rng: random.Random) -> dict:
    name = rng.choice(["Ada Example"] * 4 + ["", "  ", None])
    return person(
        _random_email(rng, [*KNOWN_EMAILS, None]),
        rng.choice(_BIRTHDAYS),
        rng.choice(_PHONES),
        name,
    )


def _simulate_topic(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign partitions and offsets with gaps, add resends and duplicate captures, and shuffle the messages."""
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    offsets = [
        (offset for offset in count(start) if rng.random() > 0.05)
        for start in (0, 65_500, 2**40 - 50)
    ]
    messages = []
    for row in rows:
        partition = rng.randrange(len(offsets))
        messages.append(
            {**row, "msg_partition": partition, "msg_offset": next(offsets[partition])}
        )
    messages += rng.choices(messages, k=len(messages) // 10)
    rng.shuffle(messages)
    return messages


def _generate_risk_events(rng: random.Random, step_tests: list[dict]) -> list[dict]:
    rows = []
    for _ in range(600):
        risk_time = _moment(rng)
        score = rng.choice(_EDGE_CASE_SCORES if rng.random() < 0.08 else _SCORES)
        rows.append(
            risk(
                _random_email(rng, [*KNOWN_EMAILS, *UNKNOWN_EMAILS, None]),
                score,
                risk_time,
                risk_time + rng.choice(_DELAYS),
            )
        )
    stopped_tests = [test for test in step_tests[::2] if test["stopped_at"]]
    rows += [
        risk(test["customer"], rng.choice([0, 1, -1, 2.5]), test["stopped_at"])
        for test in stopped_tests
    ]
    for row in rng.sample(rows, 100):
        row["key"] = as_bytes(rng.choice([*KNOWN_EMAILS, *UNKNOWN_EMAILS, None]))
    for risk_date in [
        "2025-03-04",
        "2025-03-04T05:06:07Z",
        "2025-02-30",
        "2025-03-04 05:06:07",
        "04/03/2025",
        "",
        5,
        None,
    ]:
        rows.append(
            record(
                {
                    "customer": rng.choice(KNOWN_EMAILS),
                    "score": 1,
                    "riskDate": risk_date,
                },
                _moment(rng),
            )
        )
    rows.append(
        record(
            '{"score":1,"Customer":"x","score":2.5,"customer":"","extra":{"a":[1]}}',
            key=b"\xff",
        )
    )
    return _simulate_topic(
        rng, rows + [record(payload, _moment(rng)) for payload in _MALFORMED_PAYLOADS]
    )


def _generate_store_changes(rng: random.Random, customers: list[dict]) -> list[dict]:
    payloads = [make_addition(rng.choice(customers)) for _ in range(150)]
    payloads += [make_removal(*rng.sample(customers, 2)) for _ in range(25)]
    payloads += [make_addition(customers[0], person("later@example.com"), "plain")]
    payloads += [make_addition(person("nobirthday@example.com", None))]
    payloads += [
        make_addition(
            customers[1], customers[2], members=[b64(customers[1]), "*", None]
        ),
        make_addition(customers[3], to="Staff"),
    ]
    for _ in range(160):
        set_name = rng.choice(["Use", "use", "", "a/b=ü"])
        member = f"tablet-{rng.randrange(8)}"
        flags = {
            "incr": rng.random() < 0.6,
            "existType": rng.choice(["NONE", "NONE", "NX"]),
        }
        score = rng.choice([1.0, 2.5, "3", "x", None])
        addition = make_addition(
            *[member] * rng.choice([1, 1, 2]), to=set_name, score=score, **flags
        )
        payloads.append(
            make_removal(member, out_of=set_name) if rng.random() < 0.15 else addition
        )
    encoded = b64(person("wrapped@example.com", name="Ada Exampl"))
    for element in [
        f"{encoded[:40]}\r\n{encoded[40:]}\n",
        encoded.rstrip("="),
        "*" + encoded,
        "e",
        "",
        None,
        encoded[:60],
    ]:
        payloads.append(make_addition(zSetEntries=[{"element": element, "Score": 1.0}]))
    payloads += [
        make_addition(b'{"email":"caf\xe9@example.com","birthDay":"1930-01-01"}'),
        make_addition(["list"]),
        make_addition({}),
    ]
    payloads += [
        make_addition(),
        make_addition(zSetEntries=None),
        make_addition(customers[4], key=None),
        make_addition(customers[5], key="*"),
    ]
    payloads += [
        {
            "key": b64("Customer"),
            "Ch": True,
            "zsetEntries": make_addition(customers[6])["zSetEntries"],
        }
    ]
    payloads += [
        {
            "key": b64("session"),
            "value": b64("v"),
            "expiredType": "SECOND",
            "expiredValue": 900,
        }
    ]
    payloads += [{"keys": [b64("session")]}]
    payloads += [
        as_bytes(make_addition(customers[7]))[:-missing_bytes]
        for missing_bytes in range(1, 8)
    ]
    removal_record = record(
        make_removal(*map(person, [" ZO@EXÄMPLE.ORG", "x", "unscored@example.com"])),
        partition=3,
        offset=0,
    )
    return [
        *_simulate_topic(
            rng,
            [
                record(payload, _moment(rng))
                for payload in payloads + _MALFORMED_PAYLOADS
            ],
        ),
        removal_record,
    ]


def _generate_step_tests(rng: random.Random) -> list[dict]:
    step_tests = []
    for _ in range(160):
        steps = [rng.randrange(800, 1400) for _ in range(30)]
        edge_case_steps = [
            None,
            [],
            steps[:29],
            steps + [900],
            steps[:29] + [None],
            steps[:29] + [0],
            [2**31 - 1] * 30,
        ]
        step_tests.append(
            make_step_test(
                _random_email(rng, [*KNOWN_EMAILS[:6], None]),
                rng.choice([30, 30, 30, 32, 30.001, 34.1, 41.7, 0, -5, None]),
                _moment(rng),
                steps=rng.choice(edge_case_steps) if rng.random() < 0.2 else steps,
                assessor=rng.choice([1, 1, 2, 3, None]),
            )
        )
    return step_tests + rng.sample(step_tests, 15)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    customers = [_random_person(rng) for _ in range(80)]
    step_tests = _generate_step_tests(rng)
    dump_members = [
        *rng.sample(customers, 40),
        person("dumped@example.com"),
        "plain",
        ["list"],
        '{"email":"cut',
    ]
    dump_members = sorted(set(map(as_bytes, dump_members)))
    return {
        "risk_events": _generate_risk_events(rng, step_tests),
        "store_changes": _generate_store_changes(rng, customers),
        "customer_dump": [
            {"member_text": member.decode(), "set_score": 0.0}
            for member in dump_members
        ],
        "step_tests": step_tests,
        "fall_followups": [
            {
                "followup_id": followup_id,
                "customer": _random_email(rng, [*KNOWN_EMAILS, *UNKNOWN_EMAILS, None]),
                "period_start": date(2025, rng.randint(2, 6), 1),
                "fell": rng.choice([True, False, False, None]),
            }
            for followup_id in range(120)
        ],
    }
