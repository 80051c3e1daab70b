"""A small dataset covering the edge cases that each table's schema allows.

All data is synthetic, including the email addresses and the deliberately malformed lines and payloads.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.helpers import add_file

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_NAMES = [
    *(
        "magica",
        "Björk",
        "Björk",
        "björk",
        " padded ",
        "a, b",
        '"quoted" one',
        '12"',
        "back\\slash\\",
    ),
    *(
        "null",
        "#hash",
        "東京",
        "ΟΔΟΣ",
        "́",
        "long " * 600,
        "twin",
        "twin",
        "",
        None,
        None,
    ),
]
ARTIST_IDS = [*range(70), -7, 2**40, LOWEST, HIGHEST]
USER_IDS = [*range(50), -3, 5_000_000_001, LOWEST, HIGHEST]
ARTIST_NAMES_BY_ID = dict(
    zip(ARTIST_IDS, EDGE_CASE_NAMES + [f"band {n}" for n in range(len(ARTIST_IDS))])
)

EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        " 7 ",
        "+7",
        "-7",
        "007",
        "7.0",
        "7.",
        ".5",
        ".",
        "-",
        "1e2",
        "1E-2",
        "1e999",
        "nan",
        "inf",
        "Infinity",
    ),
    *(
        "7d",
        "7f",
        "0x1F",
        "1_000",
        "٧",
        "７",
        "7 7",
        "\t7",
        "-0",
        str(HIGHEST),
        str(HIGHEST + 1),
        str(LOWEST),
        "None",
    ),
]
EDGE_CASE_WORDS = [
    *(
        "café",
        "café",
        "cafe",
        "Cafe",
        "cafe,",
        "ﬁve",
        "five",
        "①",
        "1",
        "東京",
        "a b",
        "a b",
    ),
    *(" ", "ｗｉｄｅ", "wide", "Straße", "Łódź", "🎵", "x\x0by", "x\x0cy", "x y", "…"),
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    """Write each table in random row order, split across three files."""
    rng = random.Random(seed)
    builders = (
        *(
            artists,
            ratings,
            user_factors,
            artist_factors,
            play_log,
            file_lines,
            reactions,
            feedback_posts,
        ),
        *(score_requests, node_replies, lookup_replies, keyword_lines, documents),
    )
    for builder in builders:
        rows = builder(rng)
        rng.shuffle(rows)
        for part in range(3):
            add_file(data_dir, builder.__name__, rows[part::3])
    return str(data_dir)


def artists(rng):
    return [row for row in ARTIST_NAMES_BY_ID.items() if row[0] != 33] + [
        (900, "never rated")
    ]


def ratings(rng):
    def make_rating():
        return rng.randrange(1001) / 100

    rows = [
        (u, a, make_rating())
        for u in USER_IDS[2:]
        for a in ARTIST_IDS[:-14] + ARTIST_IDS[-4:]
        if rng.random() < 0.5
    ]
    rows += [(0, a, make_rating()) for a in ARTIST_IDS[8:60]]
    rows += [(1, 5, 8.0)] * 800
    rows += [(2, 60, make_rating()) for _ in range(30)]
    rows += [(1000 + n, 61 + n % 8, make_rating()) for n in range(30)]
    # A user-artist chain that triggers cascading removals during k-core filtering.
    for link in range(4):
        rows += [(2000 + link, 3000 + link, 5.0)] * 9 + [
            (2001 + link, 3000 + link, 5.0)
        ] * 16
    return rows + [
        (None, 1, 5.0),
        (3, None, 5.0),
        (3, 69, None),
        (3, 69, NAN),
        (4, 69, INFINITY),
        (4, 901, -INFINITY),
    ]


def _factors(rng, ids):
    def make_vector():
        return [rng.uniform(-2, 2) for _ in range(10)]

    shared = make_vector()
    edge_cases = [
        [],
        make_vector()[:9],
        make_vector() + [1.0],
        [NAN] + make_vector()[1:],
        make_vector()[1:] + [INFINITY],
        [None] * 10,
    ]
    edge_cases += [
        [0.0] * 10,
        [-0.0] * 10,
        shared,
        shared,
        shared,
        [2 * x for x in shared],
    ]
    overrides = dict(zip(ids[20:], edge_cases))
    return [(key, overrides.get(key, make_vector())) for key in ids if key != 40]


def user_factors(rng):
    return _factors(rng, USER_IDS + [777])


def artist_factors(rng):
    return _factors(rng, ARTIST_IDS + [902])


def play_log(rng):
    users = (
        [f"user{n}" for n in range(40)] + ["", None, "USER1", " user1"] + ["hot"] * 20
    )
    keys = [f"key{n}" for n in range(30)]
    rows = []
    for _ in range(130):
        user = rng.choice(users)
        for _ in range(rng.choice([1, 1, 6, 30])):
            key = rng.choice(keys + ["", None] + ["key0"] * 10)
            name = (
                rng.choice([f"name of {key}"] * 8 + ["", None])
                if key
                else rng.choice(["name of key3", "shared"])
            )
            rows.append(
                (
                    user,
                    key,
                    name,
                    rng.choice([None, 0, -1, 1, 80, 107, 400, rng.randrange(400)]),
                )
            )
    rows += [
        ("odd", f"odd{n}", name, 5)
        for n, name in enumerate(EDGE_CASE_NAMES + ["two\nlines", "cr\r\nlf"])
    ]
    rows += [
        ("zeros", "key1", "shared", 0),
        ("zeros", "key2", "shared", -4),
        ("negative", "key1", None, -5),
    ]
    rows += [
        ("negative", None, None, -9),
        ("nulls", "", "", None),
        ("huge", "key1", None, HIGHEST),
    ]
    rows += [
        ("huge", "key2", None, -1),
        ("tiny", "key1", None, 1),
        ("tiny", "key2", None, LOWEST),
    ]
    ann_hash, bo_hash = (
        hashlib.sha1(f"{name}@example.org".encode()).hexdigest()
        for name in ("ann", "bo")
    )
    rows += [
        (ann_hash, "key1", None, 9),
        (ann_hash, "key1", "name of key1", 9),
        (ann_hash, "", "shared", 2),
        (bo_hash, "", "shared", None),
    ]
    chain = rng.sample(range(60), 60)
    edges = [
        ("chain", f"link{key}", f"alias {n + offset}", 3)
        for n, key in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += rng.sample(edges, len(edges))
    seqs = [
        LOWEST,
        *sorted(rng.sample(range(2**60, 2**60 + 5000), len(rows) - 2)),
        HIGHEST,
    ]
    return [(seq, *row) for seq, row in zip(seqs, rows)]


def file_lines(rng):
    def quote(text):
        return '"' + text.replace('"', '""') + '"'

    names = [name for name in EDGE_CASE_NAMES if name is not None]
    malformed = [
        None,
        "",
        ",",
        ",,",
        '"',
        '""',
        '1,"open',
        '1,"closed"x',
        '1,2,3,"open',
        '"1"2,3,4',
        '1,"a""',
        "5",
    ]
    play_lines = [
        f"user{n % 45}\tkey{n * 7 % 40}\t{name}\t{n}"
        for n, name in enumerate(names * 4)
    ]
    play_lines += [f"new\tkey1\tx\t{number}" for number in EDGE_CASE_NUMBERS]
    play_lines += [None, "", "\t\t\t", "a\tb\tc", "a\tb\tc\t1\t", "z\t\tcr\rname\t1"]
    rating_lines = [
        line
        for n in EDGE_CASE_NUMBERS
        for line in (f"{n},2,3", f"1,{n},3", f"1,2,{n}", f'"1","2",{quote(n)},x"y')
    ]
    artist_lines = [f"{n % 25},{quote(name)}" for n, name in enumerate(names * 2)] + [
        f"{n},named" for n in EDGE_CASE_NUMBERS
    ]
    artist_lines += [f"{950 + n},{name}" for n, name in enumerate(names)] + [
        '18,now named,"x"',
        '951, "spaced"',
        "19,",
    ]
    files = {
        "plays.tsv": play_lines,
        "ratings.csv": rating_lines
        + malformed
        + ["user,artist,rating", "1,2,0.00", "1,2,0.00", "1,2,3\n"],
        "artists.csv": artist_lines + malformed + ["999," + quote('a"b,' * 5000)],
        "emails.txt": [
            f"{name}@example.org" for name in ("ann", "ann", "Ann", " ann", "é", "bo")
        ]
        + ["", None],
        "other.txt": ["1,2,3"],
    }
    return [
        (3 * n, *row)
        for n, row in enumerate(
            (name, line) for name, lines in files.items() for line in lines
        )
    ]


def reactions(rng):
    users = USER_IDS[:30] + [None, 8001, 8002, HIGHEST] + [1] * 18
    names = [
        *ARTIST_NAMES_BY_ID.values(),
        "unknown",
        "BJORK",
        " Magica ",
        "οδος",
        "TWIN",
        " ",
        "ｂａｎｄ 3",
    ]
    rows = []
    for n in range(1200):
        user = rng.choice(users)
        event_type = rng.choices(
            ["start", "react", "ping"], [1 if user == 1 else 6, 90, 2]
        )[0]
        event_ts = datetime(2025, 3, 1) + timedelta(minutes=4 * n + rng.randrange(30))
        logged_ts = event_ts + timedelta(days=rng.choice([0, 0, 0, 3]))
        row = (
            7 * n - 100,
            event_ts,
            logged_ts,
            user,
            event_type,
            rng.choice(names),
            rng.choice([True, True, False, None]),
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    isolated_ts = datetime(2025, 3, 9)
    rows += [
        (HIGHEST, isolated_ts, isolated_ts, 8003, "start", None, None),
        (LOWEST, isolated_ts, isolated_ts, 8004, "react", None, None),
    ]
    return rows + [rows[5]] * 500


def feedback_posts(rng):
    edge_cases = [line for n in EDGE_CASE_NUMBERS for line in (f"{n},8", f"5,{n}")] + [
        "",
        "\r",
        "5",
        "5;8",
        '"5",8',
        "5,8,x",
    ]
    edge_cases = [line for line in edge_cases if "92233" not in line.partition(",")[2]]
    file_names = [
        None,
        "",
        "user__new_ratings.file",
        "user_-1_new_ratings.file",
        "user_007_new_ratings.file",
    ]
    file_names += [
        f"user_{HIGHEST + 1}_new_ratings.file",
        "user_7_new_ratingsXfile",
        "user_7_new_ratings.file\n",
    ]

    def make_body():
        lines = [
            f"{rng.choice(ARTIST_IDS + [5555])},{rng.choice([2, 8])}"
            for _ in range(rng.randrange(1, 25))
        ]
        lines += rng.sample(edge_cases, rng.choice([0, 4]))
        text = rng.choice(["\n", "\r\n"]).join(rng.sample(lines, len(lines)))
        return rng.choice(
            [
                text,
                text + "\n",
                text + "\n",
                f"\n \t{text}\n\n",
                None,
                "",
                " \n",
                "nothing valid",
            ]
        )

    users = [rng.choice(USER_IDS[-25:] + [1] * 12 + [9001]) for _ in range(120)]
    rows = [
        (
            5 * n,
            user,
            rng.choice([f"user_{user}_new_ratings.file"] * 16 + file_names),
            make_body(),
        )
        for n, user in enumerate(users)
    ]
    return rows + [(HIGHEST, 9002, "user_9002_new_ratings.file", "\n".join(edge_cases))]


def score_requests(rng):
    def sample_artist_ids():
        return rng.choice(
            [None, [], rng.choices(ARTIST_IDS + [None, 900, 902, 5555], k=12)]
        )

    lengths = [None, -1, 0, 1, 5, 21, 21, 50, 2**31 - 1]
    users = USER_IDS + [None, 777, 9999] + [1, 2] * 12
    return [
        (n, rng.choice(users), rng.choice(lengths), sample_artist_ids())
        for n in range(200)
    ]


def node_replies(rng):
    edge_cases = [
        None,
        5,
        "x",
        [],
        ["x"],
        ["x", 1.0],
        ["x", 1.0, 2, 3],
        ["x", 1.0, 2, None],
        [None, 1.0, 2],
    ]
    edge_cases += [
        ["x", "1.0", 2],
        ["x", True, 2],
        ["x", None, 2],
        ["x", 1.0, 2.0],
        ["x", 1.0, "2"],
        {"0": "x"},
    ]
    edge_cases += [
        [5, 1.0, 2],
        ["x", 1.0, 2**63],
        [["x"], 1.0, 2],
        ["big", 1e30, -1],
        ["whole", 7, HIGHEST],
    ]

    def make_body():
        names = rng.choices(
            [name for name in ARTIST_NAMES_BY_ID.values() if name is not None][:25],
            k=rng.randrange(11),
        )
        entries = [
            [name, rng.choice([7.5, 7.5, 0.1, -2.25, 0.0]), rng.randrange(99)]
            for name in names
        ]
        entries += rng.sample(edge_cases, 2)
        rng.shuffle(entries)
        text = json.dumps(
            entries, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        bad_bodies = [
            None,
            "",
            "[]",
            "null",
            "{}",
            '"text"',
            "<html>",
            text[:-1],
            text + "x",
            text + "]",
            f"{text},{text}",
        ]
        return rng.choice(
            [text] * 25
            + [f" {text}\n", "[['x', 1.0, 2]]", json.dumps(text)]
            + bad_bodies
        )

    rows = [
        (request_id, node, request_id % 7 if rng.random() < 0.97 else 99, make_body())
        for request_id in range(60)
        for node in (0, 1, 2, 3, 4, -1)
        if rng.random() < (0.93 if 0 <= node <= 3 else 0.1)
    ]
    return rows + rng.sample(rows, 20) + [rows[0]] * 100


def lookup_replies(rng):
    def make_body(endpoint, ids):
        edge_cases = [{"id": bad_id} for bad_id in (None, 5, "", {"id": "inner"})] + [
            {"album": {"id": "a"}},
            None,
            "id",
            [],
        ]
        entries = [
            rng.choice(
                [{"album": {"id": "inner"}, "id": rng.choice(ids)}] * 30 + edge_cases
            )
            for _ in range(rng.choice([0, 1, 1, 3]))
        ]
        payloads = {
            "search": {"artists": {"items": entries}},
            "top_tracks": {"tracks": entries},
        }
        text = json.dumps(
            payloads.get(endpoint, {"total": 1, "items": entries}),
            indent=rng.choice([None, 2]),
        )
        bad_payloads = [
            {"error": {"status": 404}},
            {"items": {"id": "x"}, "tracks": None, "artists": []},
            {"items": "[]"},
            [],
        ]
        return rng.choice(
            [text] * 24
            + [
                None,
                "",
                text[:-1],
                text + "}",
                text + text,
                *map(json.dumps, bad_payloads),
            ]
        )

    artist_ids, album_ids, track_ids = (
        [f"{prefix}é{n}" for n in range(12)] for prefix in ("artist", "album", 'so"ng')
    )
    endpoints = {
        "search": (
            [name for name in ARTIST_NAMES_BY_ID.values() if name is not None],
            artist_ids,
        ),
        "top_tracks": (artist_ids[:7], track_ids),
        "albums": (artist_ids, album_ids),
        "album_tracks": (album_ids, track_ids),
        "related": (artist_ids[:2], track_ids),
    }
    rows = [
        (name, key, make_body(name, ids))
        for name, (keys, ids) in endpoints.items()
        for key in keys * 2
    ]
    return [(n, *row) for n, row in enumerate(rng.sample(rows, len(rows)))]


def _random_text(rng):
    words = rng.choices(
        EDGE_CASE_WORDS + [f"word{n}" for n in range(30)], k=rng.randrange(25)
    )
    text = "".join(
        word + rng.choice([" ", " ", "  ", "\t", "\r\n", "\n"]) for word in words
    )
    return rng.choice([text] * 8 + [" " + text.rstrip(" "), None])


def keyword_lines(rng):
    user_ids = USER_IDS[-10:] + [None] + [1] * 5
    artist_ids = ARTIST_IDS[:30] + [None]
    return [
        (n, rng.choice(user_ids), rng.choice(artist_ids), _random_text(rng))
        for n in range(300)
    ] + [(300, 31, 1, "東京")]


def documents(rng):
    return [(n, _random_text(rng)) for n in range(60)]
