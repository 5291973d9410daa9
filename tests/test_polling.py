"""Polling with services made up for the test: broken answers, failures, silence, and a key that is quoted back."""

import io
import json
import urllib.error
from functools import partial

import pytest

from aerolake import schemas
from aerolake.plans import polling
from aerolake.plans.lake import Lake
from aerolake.sources import http

KEY = "made up/key"


def body(feed, lat):
    coord = {"lat": lat, "lon": 2.0}
    if feed == "weather":
        return json.dumps({"coord": coord, "main": {"temp": 280.0}, "dt": 1_738_400_000})
    return json.dumps({"coord": coord, "list": [{"main": {"aqi": 2}, "components": {"co": 1.0}, "dt": 1_738_400_000}]})


class Service:
    """Answers by place, and writes down what it was asked."""

    def __init__(self, feed, log):
        self.feed, self.log = feed, log

    def __call__(self, target):
        place = target["location_id"]
        with open(self.log, "a") as f:
            f.write(f"{self.feed} {place}\n")
        if place == 3 and self.feed == "pollution":
            return None, None, f"timeout: https://service/?appid={KEY}"
        if place == 4:
            return 401, f'{{"message":"bad key {KEY}"}}', "HTTP 401"
        if place == 5:
            return 200, body(self.feed, 5.0)[:-9], None
        return 200, body(self.feed, float(place)), None


@pytest.fixture()
def polled(spark, workdir):
    lake = Lake(spark, workdir)
    targets = spark.createDataFrame([(k, float(k), 2.0) for k in range(1, 6)], "location_id long, lat double, lon double")
    log = f"{workdir}-asked"
    return lake, targets, {feed: partial(Service, feed, log) for feed in ("weather", "pollution")}, log


def test_round_asks_once_and_repeats_add_nothing(polled):
    lake, targets, services, log = polled
    history = polling.poll_and_store(lake, targets, services, run_id=9, api_key=KEY)
    assert sorted((r.run_id, r.lat, r.temp, r.aqi) for r in history.collect()) == [(9, 1.0, pytest.approx(6.85), 2.0), (9, 2.0, pytest.approx(6.85), 2.0)]
    with open(log) as f:
        assert sorted(f.read().splitlines()) == sorted(f"{feed} {k}" for feed in services for k in range(1, 6))
    reasons = {feed: sorted((r.location_id, r.reason) for r in lake.read(f"{feed}_rejects", schemas.REJECT_DDL).collect()) for feed in services}
    assert reasons["weather"] == [(4, "fetch_failed"), (5, "malformed")] and reasons["pollution"] == [(3, "fetch_failed"), *reasons["weather"]]
    landed = lake.landing().collect()
    assert len(landed) == 10 and not any(KEY in str(r) for r in landed)
    assert polling.poll_and_store(lake, targets, services, run_id=9, api_key=KEY).count() == 2
    assert polling.poll_and_store(lake, targets, services, run_id=10, api_key=KEY).count() == 4


def test_landed_answers_are_those_of_this_attempt(polled):
    lake, targets, services, log = polled
    polling.ask_and_land(lake, targets, services, run_id=1)
    landed = polling.ask_and_land(lake, targets, {"weather": services["weather"]}, run_id=1, attempt=2)
    assert landed.count() == landed.count() == 5
    with open(log) as f:
        assert len(f.read().splitlines()) == 15


def test_transport_turns_failures_into_answers(monkeypatch):
    transport = http.UrlTransport("https://service", KEY)
    asked = []

    def answer(url, timeout):
        asked.append(url)
        if len(asked) == 1:
            return opened(b'{"a":"\xc3\xa9"}')
        raise [urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later")), TimeoutError(url), urllib.error.URLError(url)][len(asked) - 2]

    def opened(text):
        response = io.BytesIO(text)
        response.status = 200
        return response

    monkeypatch.setattr("urllib.request.urlopen", answer)
    answers = [http.without_key(transport({"lat": 1.5, "lon": 2}), KEY) for _ in range(4)]
    assert answers[:2] == [(200, '{"a":"é"}', None), (429, "later", "HTTP 429 slow down")]
    assert [a[:2] for a in answers[2:]] == [(None, None)] * 2 and "made+up%2Fkey" in asked[0]
    assert not any("made" in str(a) for a in answers)
