"""Tests for the fetch job, using in-process fake services. No test accesses the network."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.support import collect_as_dict, append_rows, write_tables
from turnstile.collection import fetching
from turnstile.collection.fetching import Endpoints
from turnstile.operators.summaries import count_by_label, create_summary_df
from turnstile.plans.fetching import fetch_sources, first_collection
from turnstile.sources import remote
from turnstile.sources.remote import FetchClient, FetchLog
from turnstile.sources.tables import read_table

ENDPOINTS = Endpoints(
    "test:games/",
    "test:teams/",
    "test:stadia/",
    "test:census",
    "test:pages/",
    "test:weather",
)
LEAGUES = [{"league_id": 1, "league_code": "north"}]


def make_client(transport, **settings):
    """Create a client with the default settings, including four connections, but no throttling or retry delays."""
    return FetchClient(
        pause_seconds=0,
        retry_seconds=0,
        rate_limited_seconds=0,
        transport=transport,
        **settings,
    )


def make_recording_service(path, service):
    """Wrap `service` so that each requested URL is appended to the file at `path`."""

    def record_request(request):
        with path.open("a") as calls_file:
            calls_file.write(request["url"] + "\n")
        return service(request)

    return record_request


def fetch_responses(spark, base_dir, client, *source_url_pairs):
    rows = [(source, url, url, "json") for source, url in source_url_pairs]
    fetch_log = FetchLog(spark, str(base_dir / "log"), client)
    fetch_log.fetch(
        create_summary_df(
            spark, rows, "source string, subject string, url string, format string"
        ),
        ["subject"],
    )
    return fetch_log


def test_retries_transient_errors_but_not_permanent_errors(spark, tmp_path):
    call_counts = Counter()

    def flaky_service(request):
        url = request["url"]
        call_counts[url] += 1
        if url == "unreachable":
            raise ConnectionError
        statuses = {
            "limited": [429, 503, 200],
            "missing": [404, 200],
            "broken": [500] * 9,
            "cut": [200] * 2,
        }[url]
        return statuses[call_counts[url] - 1], (
            "[1" if (url, call_counts[url]) == ("cut", 1) else f"[{call_counts[url]}]"
        )

    urls = ["broken", "cut", "limited", "missing", "unreachable"]
    responses_df = fetch_responses(
        spark, tmp_path, make_client(flaky_service), *(("pages", url) for url in urls)
    ).responses()
    assert responses_df.orderBy("subject").select(
        "http_status", "payload", "outcome"
    ).collect() == [
        (500, "[4]", "failed"),
        (200, "[2]", "answered"),
        (200, "[3]", "answered"),
        (404, "[1]", "failed"),
        (0, None, "failed"),
    ]


def test_circuit_breaker_opens_after_eight_consecutive_failures_across_connections_and_batches(
    spark, tmp_path
):
    def service(request):
        is_forbidden = request["source"] == "closed" or int(request["url"][-2:]) % 8
        return (403 if is_forbidden else 200), "[]"

    requests = [
        (source, f"{source}/{n:02d}")
        for source in ("closed", "shaky")
        for n in range(24)
    ]
    fetch_log = fetch_responses(
        spark,
        tmp_path,
        make_client(
            make_recording_service(tmp_path / "calls", service), wave_requests=7
        ),
        *requests,
    )
    blocked_df, flaky_df = (
        fetch_log.responses().filter(f"source = '{source}'")
        for source in ("closed", "shaky")
    )
    assert count_by_label(blocked_df, "outcome") == {"failed": 8, "skipped": 16}
    assert count_by_label(flaky_df, "outcome") == {"answered": 3, "failed": 21}
    assert (tmp_path / "calls").read_text().count("closed") == 8
    assert fetch_log.stopped_sources() == {"closed"}


@pytest.mark.parametrize(
    "refused",
    [range(0), range(10, 17), range(10, 18), range(8, 40), {*range(4, 10), 11, 12, 29}],
)
def test_unthrottled_batches_are_sent_together_and_match_sequential_log(
    spark, tmp_path, refused
):
    def service(request):
        return (403 if int(request["url"]) in refused else 200), "[]"

    expected, consecutive_failures = [], 0
    for i in range(30):
        if consecutive_failures == 8:
            expected.append((None, None, "skipped", 8))
        else:
            consecutive_failures = consecutive_failures + 1 if i in refused else 0
            expected.append(
                (403, "[]", "failed", consecutive_failures)
                if consecutive_failures
                else (200, "[]", "answered", 0)
            )

    fetch_log = fetch_responses(
        spark,
        tmp_path,
        make_client(service, wave_requests=3),
        *(("pages", f"{n:02d}") for n in range(30)),
    )
    log_df = (
        fetch_log.responses()
        .orderBy("sequence")
        .select("http_status", "payload", "outcome", "failures_in_a_row")
    )
    assert log_df.collect() == expected
    assert len(list((tmp_path / "log").iterdir())) <= 4


def test_throttled_client_stops_sending_once_circuit_opens_for_previously_healthy_source(
    spark, tmp_path
):
    service = make_recording_service(
        tmp_path / "calls",
        lambda request: (200 if int(request["url"]) < 5 else 403, "[]"),
    )
    client = FetchClient(pause_seconds=0.001, wave_requests=5, transport=service)
    fetch_responses(
        spark, tmp_path, client, *(("pages", f"{n:02d}") for n in range(20))
    )
    assert len((tmp_path / "calls").read_text().split()) == 5 + 8


def test_first_collection_fetches_games_with_weather_and_resumes_after_failure(
    spark, tmp_path, output
):
    game = {
        "feed_seq": 7,
        "game_id": "g",
        "home_team_id": "t0",
        "away_team_id": "t1",
        "attendance": "mistyped",
    }
    games = [
        game | {"date_time_utc": "2024-05-04 23:30:00 UTC"},
        game,
        {"feed_seq": 8},
        "no record",
    ]
    body_by_url = {
        "test:games/north/1": json.dumps(games),
        "test:teams/north/1": json.dumps([{"team_id": "t0", "team_name": "Alder"}]),
        "test:census": json.dumps([["NAME", "POP_2023"], ["Alderton", "750000"]]),
        "test:pages/Oak%20%26%20Ash": "<table class=infobox><tr><th>Capacity<td>18,000</table>",
        "test:weather?latitude=1.000&longitude=2.000&start_date=2024-05-04&end_date=2024-05-04": json.dumps(
            {"daily": {"time": ["2024-05-04"], "temperature_2m_max": [21.5]}}
        ),
    }

    def service(request):
        body = body_by_url.get(request["url"].partition("&daily")[0])
        return (200, body) if body else (404, None)

    def failing_service(request):
        if "/north/" not in request["url"]:
            raise RuntimeError("stopped for the test")
        return service(request)

    def run_collection(transport):
        client = make_client(
            make_recording_service(tmp_path / "calls", transport),
            max_failures_in_a_row=2,
        )
        (tmp_path / "calls").write_text("")
        return first_collection(
            spark, str(tmp_path / "kept"), ENDPOINTS, output.root, client=client
        ).collect()

    club = {
        "team_abbreviation": "A",
        "team_name": "Alder",
        "page_title": "Oak & Ash",
        "metro_hint": "alder",
    }
    reference_tables = {
        "leagues": LEAGUES,
        "clubs": [club | {"latitude": 1.0, "longitude": 2.0}],
        "venue_reference": [],
    }
    for name, rows in reference_tables.items():
        append_rows(tmp_path / "kept", name, rows)
    with pytest.raises(PythonException, match="stopped for the test"):
        run_collection(failing_service)

    [match] = run_collection(service)
    assert "/north/" not in (tmp_path / "calls").read_text()
    assert (match.row_id, match.home_team, match.attendance, match.temperature_max) == (
        7,
        "Alder",
        None,
        21.5,
    )
    assert (match.stadium_capacity, match.metro_population) == (18_000, 750_000)

    assert run_collection(service) == [match]
    assert "weather" not in (tmp_path / "calls").read_text()


def test_pagination_continues_after_failed_page_and_preserves_existing_records(
    spark, tmp_path, output, caplog
):
    teams = [{"team_id": f"t{i}", "team_name": f"Team {i}"} for i in range(300)]
    repeated_venue_page = [{"stadium_id": f"s{i}"} for i in range(100)]

    def service(request):
        if request["source"] != "feed_teams":
            return 200, json.dumps(
                repeated_venue_page if request["source"] == "stadia" else []
            )
        page = int(request["url"].rpartition("/")[2])
        return (
            (503, None)
            if page == 2
            else (200, json.dumps(teams[100 * page - 100 : 100 * page]))
        )

    existing_teams = [{"team_id": "t0", "team_name": "Alder"}, teams[1]]
    data_dir = write_tables(
        tmp_path / "data", leagues=LEAGUES, feed_teams=existing_teams
    )
    summary_df = fetch_sources(
        spark, data_dir, ENDPOINTS, output.root, client=make_client(service)
    )
    counts_by_source = {
        row.source: (row.requests, row.failed, row.incomplete_lists)
        for row in summary_df.collect()
    }
    assert (
        counts_by_source.items()
        >= {
            "feed_teams": (4, 1, 1),
            "game_feed": (1, 0, 0),
            "stadia": (2, 0, 1),
        }.items()
    )
    assert "1 lists of feed_teams are incomplete" in caplog.text

    stored_df = read_table(spark, data_dir, "feed_teams")
    assert stored_df.count() == 200
    expected = dict(team.values() for team in teams[:100] + teams[200:]) | {
        "t0": "Alder"
    }
    assert collect_as_dict(stored_df, "team_id", "team_name") == expected
    assert collect_as_dict(
        output.read_table("vendor_revisions/feed_teams"), "team_id", "team_name"
    ) == {"t0": "Team 0"}


def test_pagination_processes_each_page_once(spark, tmp_path, output, monkeypatch):
    digest_counts = Counter()
    original_page_digests = fetching.page_digests

    def spy_page_digests(responses_df):
        digest_counts.update(
            (row.source, row.subject) for row in responses_df.collect()
        )
        return original_page_digests(responses_df)

    def service(request):
        is_full_page = request["url"] in ("test:teams/north/1", "test:teams/north/2")
        return 200, json.dumps(
            [
                {"team_id": f"{request['subject']}/{n}"}
                for n in range(100 * is_full_page)
            ]
        )

    monkeypatch.setattr(fetching, "page_digests", spy_page_digests)
    data_dir = write_tables(tmp_path / "data", leagues=LEAGUES)
    fetch_sources(spark, data_dir, ENDPOINTS, output.root, client=make_client(service))
    assert list(digest_counts.values()) == [1] * 5
    assert read_table(spark, data_dir, "feed_teams").count() == 200


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url == "test:busy":
            raise urllib.error.HTTPError(
                request.full_url, 429, "", {}, io.BytesIO(b"later")
            )
        return urllib.response.addinfourl(
            io.BytesIO("Cédre".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert [remote.http_get({"url": url}) for url in ("test:page", "test:busy")] == [
        (200, "Cédre"),
        (429, "later"),
    ]
