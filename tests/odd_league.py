"""Synthetic test data for a small league in which nearly every row contains an edge case.

Values are drawn from short lists of boundary cases, so ties, rounding midpoints, missing values and duplicates are common.
The malformed JSON, HTML and numbers are intentional.
"""

import datetime
import json
import random

from tests.support import make_feed_row, raw_match, parse_utc

NAN = float("nan")

# Near-duplicate names, plus two that sort differently by code point than by UTF-16 code unit.
HOME_TEAMS = [
    "Alder",
    "ALDER",
    "Alder ",
    "birch",
    "Cédre",
    "Cédre",
    'Oak, "Old"',
    "Ａsh",
    "\U0001f332 Pine",
]
AWAY_TEAMS = [*HOME_TEAMS[1:], "Never Hosts"]
COORDINATES = [(41.9105, -108.6815), (0.0625, -0.0004), (45.5, -73.25)]


def make_tables():
    rng = random.Random(7)
    return {
        "matches_raw": matches(rng),
        "game_feed": make_game_feed(rng),
        "feed_teams": feed_teams(),
        "clubs": clubs(),
        "stadia": stadia(),
        "venue_reference": venue_reference(),
        "stadium_pages": stadium_pages(),
        "census_responses": census_responses(),
        "weather_responses": weather_responses(rng),
        "weather_cache": weather_cache(rng),
        "rivalries": make_rivalries(),
        "forecast_requests": forecast_requests(rng),
    }


def maybe_edge_case(rng, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.85 else rng.choice(edge_cases)


def matches(rng):
    rows = []
    for row_id in rng.sample(range(5000), 1200):
        year = rng.choice([2018, 2019, 2020, 2021, 2023, 2025, 2026])
        match_date = f"{year}-{rng.choice([3, 4, 7, 8, 9 if year == 2026 else 11]):02d}-{rng.randint(1, 7):02d}"
        attendance = rng.choice(
            [
                2000,
                9800,
                10001,
                10500,
                10501,
                26250,
                26251,
                90000,
                rng.randint(2000, 30000),
            ]
        )
        values = {
            "match_id": maybe_edge_case(
                rng, f"m{row_id:04d}", "copied", f"g{rng.randint(0, 90):04d}"
            ),
            "season": maybe_edge_case(
                rng,
                str(year),
                f" +{year}.0 ",
                f"{year}.5",
                "2018/19",
                "",
                None,
                "99999999999",
            ),
            "match_date": maybe_edge_case(
                rng,
                match_date,
                "2019-02-30",
                "2019-3-1",
                f"{match_date} ",
                f"{match_date}\n",
                "0000-01-01",
                "TBD",
                None,
            ),
            "attendance": maybe_edge_case(
                rng,
                str(attendance),
                " 2000.5 ",
                "1999.9",
                "0",
                "-5",
                "NaN",
                "1e4",
                "5000.",
                "5,000",
                None,
            ),
            "home_team": rng.choice(
                [
                    HOME_TEAMS[0],
                    HOME_TEAMS[0],
                    HOME_TEAMS[0],
                    *HOME_TEAMS[: 9 if year < 2026 else 6],
                ]
            ),
            "away_team": rng.choice(AWAY_TEAMS),
            "home_goals": rng.choice([0, 1, 2, None]),
            "away_goals": rng.choice([0, 1, 2, None]),
            "matchweek": rng.choice([0, 5, 6, 25, 26, None]),
            "is_playoff": int(year < 2026 and rng.random() < 0.2),
            "knockout_game": rng.choice([True, False, None]),
            "stadium_name": rng.choice(["Park", "park", "Bowl", None]),
            "stadium_capacity": rng.choice([10000, 10000, 16000, 0, None]),
            "metro_population": rng.choice(
                [0, 999_999, 1_000_000, 4_999_999, 5_000_000, None]
            ),
            "avg_ticket_price_usd": rng.choice([20.5, 29.99, 61.0, NAN, None]),
            "conference": rng.choice(["East", "West", "east", None]),
            "debut_season": maybe_edge_case(rng, 2000, 2021, None),
            "temperature_max": rng.choice(
                [
                    "3.95",
                    "4",
                    "35.05",
                    "35.15",
                    "10",
                    "-60",
                    "72",
                    "20.25",
                    "25 C",
                    "NaN",
                    None,
                ]
            ),
            "precipitation_sum": rng.choice([0.0, 5.0, 5.1, NAN, None]),
            "windspeed_max": rng.choice([12.5, 30.0, NAN, None]),
            "last_updated_utc": rng.choice(
                [parse_utc("2024-03-10 23:59:59"), parse_utc("2024-03-11 00:00"), None]
            ),
        }
        rows.append(raw_match(row_id, **values))
    return [*rows, raw_match(5000, home_team="Lone Host", match_date="2023-01-01")]


def make_game_feed(rng):
    rows = []
    for feed_seq in rng.sample(range(2000), 400):
        # The dates span the start of daylight saving time in North America.
        kickoff = f"2024-03-{rng.randint(1, 31):02d} {rng.choice(['02:30', '04:30', '07:30', '23:59'])}:00"
        update_times = [
            parse_utc("2024-03-10 23:59:59"),
            parse_utc("2024-03-11 00:00"),
            parse_utc("2024-11-03 08:30"),
            None,
        ]
        values = {
            "game_id": f"g{rng.randint(0, 200):04d}",
            "date_time_utc": maybe_edge_case(
                rng,
                f"{kickoff} UTC",
                None,
                None,
                kickoff,
                "",
                "2024-02-30 10:00:00 UTC",
            ),
            "game_date": rng.choice([None, None, kickoff.replace(" ", "T") + "Z"]),
            "home_team_id": f"t{rng.choice([0, 0, 0, *range(11)])}",
            "away_team_id": f"t{rng.randint(0, 10)}",
            "home_score": rng.choice([0, 1, 2, None]),
            "away_score": rng.choice([0, 1, 2, None]),
            "attendance": maybe_edge_case(rng, rng.randint(2000, 30000), 0, 1999, None),
            "season_name": maybe_edge_case(
                rng,
                rng.choice(["2022", "2023", "2024"]),
                " 2023.0",
                "2023.5",
                "Cup",
                None,
            ),
            "matchday": rng.choice([1, 30, None]),
            "matchweek": rng.choice([7, None]),
            "knockout_game": rng.choice([True, False, False, None]),
            "stadium_id": rng.choice(
                ["s0", "s1", "s2", "s3", "s4", "unlisted", None, None]
            ),
            "game_status": maybe_edge_case(
                rng, "FullTime", "PreMatch", "fulltime", None
            ),
            "last_updated_utc": rng.choice(update_times),
        }
        rows.append(make_feed_row(feed_seq, **values))
    return rows + rng.sample(rows, 40)


def feed_teams():
    teams = [
        {"team_id": f"t{index}", "team_name": name}
        for index, name in enumerate([*HOME_TEAMS, None])
    ]
    return teams + teams[:2]


def clubs():
    time_zones = [
        "America/Los_Angeles",
        "America/Phoenix",
        "Asia/Tokyo",
        "Mars/Olympus",
        None,
    ]
    metro_hints = ["SPRING", "field", "", "Montréal", "Montreal", "a.*", "100%", None]
    page_titles = [
        "plain",
        "plain",
        "refetched",
        "no box",
        "no row",
        "no number",
        "never fetched",
        "footnotes",
    ]
    fallback_capacities = [16000, 15999, None, 9000, 0, None, 7000, 0]
    return [
        {
            "team_abbreviation": f"C{index}",
            "team_name": name,
            "stadium_name": f"Ground {index}" if index % 4 else None,
            "conference": ["East", "West", None][index % 3],
            "latitude": COORDINATES[index % 3][0] if index != 4 else None,
            "longitude": COORDINATES[index % 3][1],
            "debut_season": 2023 if index == 5 else 2000,
            "avg_ticket_price_usd": [40.0, NAN, None][index % 3],
            "time_zone": time_zones[index % 5],
            "page_title": page_titles[index],
            "fallback_capacity": fallback_capacities[index],
            "metro_hint": metro_hints[index],
            "fallback_population": 123_456 if index % 2 else None,
        }
        for index, name in enumerate(HOME_TEAMS[:8])
    ]


def stadia():
    rows = [
        ("s0", "Park", " 12000.0 ", "41.9105", "-108.6815"),
        ("s1", "Park", "12000.5", "unknown", ""),
        ("s2", "Bowl", "300", "0.0625", "-0.0004"),
        ("s3", "bowl", "99999999999", None, "-73.25"),
        ("s4", None, None, None, None),
    ]
    return [
        dict(
            zip(
                ["stadium_id", "stadium_name", "capacity", "latitude", "longitude"], row
            )
        )
        for row in rows
    ]


def venue_reference():
    rows = [
        ("Park", None, 11000, 45.5, -73.25),
        ("Bowl", 30000, 1, 1.0, 1.0),
        ("Elsewhere", 5, 5, 5.0, 5.0),
    ]
    return [
        dict(
            zip(
                [
                    "venue_name",
                    "corrected_capacity",
                    "capacity",
                    "latitude",
                    "longitude",
                ],
                row,
            )
        )
        for row in rows
    ]


def stadium_pages():
    def make_page(cell, header="Capacity", classes="infobox"):
        rows = (
            f"<tr><th>Capacity notes</th></tr><tr><th>{header}</th><td>{cell}</td></tr>"
        )
        return f'<table class="{classes}">{rows}</table>'

    rows = [
        (
            "plain",
            200,
            make_page("1", classes="infobox-notice")
            + make_page("20,000<br>21,000", "Seating CAPACITY"),
        ),
        ("refetched", 200, make_page("5,000")),
        ("refetched", 503, "<p>Try again</p>"),
        ("no box", 200, make_page("5,000", classes="facts")),
        ("no row", 200, make_page("1970", "Opened")),
        ("no number", 200, make_page("Football: 5,000")),
        (
            "footnotes",
            200,
            make_page(
                "[1] (once 9,000) ~8,500&nbsp;2nd", classes="venue infobox vcard"
            ),
        ),
    ]
    return [
        dict(zip(["fetch_id", "page_title", "http_status", "html"], (n, *row)))
        for n, row in enumerate(rows)
    ]


def census_responses():
    areas = [
        ["Springfield", " 700000 "],
        ["Wellspring", "5000000.0"],
        ["MONTRÉAL", "42"],
        [None, "9"],
        ["Far", "(X)"],
    ]
    valid_json = json.dumps([["NAME", "POP_2023"], *areas, areas[0], ["Short field"]])
    rows = [
        (200, valid_json),
        (
            200,
            json.dumps(
                [
                    ["POP_2023", "area_code", "NAME"],
                    ["800000.5", "1", "Oldfield"],
                    ["650000", "2", "Enfield"],
                ]
            ),
        ),
        (200, valid_json.replace("700000", "999999")[:-20]),
        (200, valid_json.replace("700000", "999999") + " trailing"),
        (200, valid_json.replace("POP_2023", "pop_2023")),
        (500, valid_json),
        (200, '{"error": true}'),
        (200, "[]"),
        (200, None),
    ]
    return [
        {"response_id": n, "http_status": status, "payload": payload}
        for n, (status, payload) in enumerate(rows)
    ]


def make_march_dates(start_offset, count):
    return [
        str(datetime.date(2024, 3, 1) + datetime.timedelta(start_offset + offset))
        for offset in range(count)
    ]


def weather_responses(rng):
    rows = []
    for response_id in rng.sample(range(100), 24):
        dates = make_march_dates(rng.randint(0, 25), 4)
        daily = {
            "time": [*dates, dates[0], None],
            "temperature_2m_max": [
                rng.choice([None, -2.5, 18, 36.6]) for _ in range(6)
            ],
            "precipitation_sum": [
                rng.choice([None, 0.0, 7.5]) for _ in range(rng.choice([2, 6]))
            ],
        }
        valid_json = json.dumps(
            {"daily": daily | rng.choice([{}, {"wind_speed_10m_max": [9.5] * 6}])}
        )
        latitude, longitude = rng.choice(COORDINATES)
        rows.append(
            {
                "response_id": response_id,
                "latitude": latitude,
                "longitude": longitude,
                "http_status": maybe_edge_case(rng, 200, 429),
                "fetched_at": parse_utc("2024-04-01 00:00"),
                "payload": rng.choice(
                    [valid_json] * 8
                    + [
                        valid_json[:-1],
                        valid_json + "}",
                        valid_json.replace('"', "'"),
                        "{}",
                        None,
                    ]
                ),
            }
        )
    return rows + rows[:3]


def weather_cache(rng):
    def make_shard():
        members = []
        for _ in range(10):
            latitude, longitude = rng.choice(COORDINATES)
            entry = {
                "temperature_max": rng.choice([1.5, 22, None]),
                "precipitation_sum": rng.random(),
            }
            key = f"{latitude:.3f},{longitude:.3f},{rng.choice(make_march_dates(0, 8))}"
            members.append(
                f'"{key}": {json.dumps(maybe_edge_case(rng, entry, {}, None, 3, [entry]))}'
            )
        return "{" + ", ".join(members) + "}"

    payloads = [
        make_shard(),
        make_shard(),
        make_shard(),
        make_shard()[:-1],
        f"[{make_shard()}]",
        "{}",
        "",
        None,
    ]
    return [
        {"shard_id": shard_id, "payload": payload}
        for shard_id, payload in enumerate(payloads)
    ]


def make_rivalries():
    pairs = [
        ("Alder", "birch"),
        ("birch", "Alder"),
        ("Alder", "birch"),
        (HOME_TEAMS[8], HOME_TEAMS[4]),
        ("alder", "Never Hosts"),
    ]
    return [{"team_a": team_a, "team_b": team_b} for team_a, team_b in pairs]


def forecast_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "home_team": maybe_edge_case(
                rng, rng.choice([*HOME_TEAMS, "Never Hosts", "Lone Host"]), "", None
            ),
            "away_team": maybe_edge_case(
                rng, rng.choice([*AWAY_TEAMS, "Alder", "Stranger"]), "", None
            ),
            "match_month": maybe_edge_case(rng, rng.randint(1, 12), 0, 13, None),
            "day_of_week": maybe_edge_case(rng, rng.randint(0, 6), 7, None),
            "is_playoff": maybe_edge_case(rng, rng.randint(0, 1), 2, None),
            "temp_f": maybe_edge_case(
                rng, rng.choice([39.0, 39.2, 70.0, 95.0, 96.0]), NAN, None
            ),
            "requested_at": parse_utc("2026-08-01 12:00"),
        }
        for request_id in range(200)
    ]
    return rows + rows[:10]
