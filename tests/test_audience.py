"""Audience queries against plain loops over small event tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from adlens.operators.audience import (
    advertiser_overlap, click_attribution, click_bursts, impression_frequency, lasting_profiles, lookalike_audience,
)
from adlens.operators.bidding import bid_landscape
from adlens.streaming.events import event_stream, frequency_caps
from tests.helpers import event_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    found = []
    for i in range(400):
        hour, minute = rng.randrange(5), rng.randrange(3)
        found.append({"sessionid": f"s{rng.randrange(10 ** 6)}", "requestmode": rng.choice([2, 2, 3]), "iseffective": rng.choice([1, 1, 1, 0]),
                      "advertisersid": rng.choice([0, 7, 7, 8]), "imei": rng.choice(["", "a", "a", "b"]),
                      "requestdate": rng.choice(["", f"2026-03-02 0{hour}:0{minute}:00", f"2026-03-02 0{hour}:0{minute}:00"])})
    return found + found[:40]


def _events(rows: list[dict], mode: int) -> list[dict]:
    once = {r["sessionid"]: r for r in rows}
    return [r for r in once.values() if r["requestmode"] == mode and r["iseffective"] == 1]


def test_click_attribution(spark, rows):
    expected = {}
    for click in _events(rows, 3):
        shown = [(e["requestdate"], e["sessionid"]) for e in _events(rows, 2)
                 if e["imei"] and e["imei"] == click["imei"] and e["advertisersid"] == click["advertisersid"] != 0
                 and e["requestdate"] and e["requestdate"] <= click["requestdate"]]
        latest = max((at for at, _ in shown), default=None)
        expected[click["sessionid"]] = min((s for at, s in shown if at == latest), default=None)
    found = click_attribution(event_rows(spark, rows)).collect()
    assert {r.sessionid: r.impression_sessionid for r in found} == expected
    assert len(found) == len(expected) and any(expected.values())
    assert all((r.seconds is None) == (r.impression_sessionid is None) and (r.seconds or 0) % 60 == 0 for r in found)


def test_impression_frequency(spark, rows):
    seen = Counter((e["advertisersid"], e["imei"]) for e in _events(rows, 2) if e["imei"])
    expected = Counter((advertiser, n) for (advertiser, _), n in seen.items())
    found = impression_frequency(event_rows(spark, rows)).collect()
    assert {(r.advertisersid, r.impressions): r.users for r in found} == expected


def test_lookalike_audience(spark, rows):
    profiles = [("IM: a", "x", 3), ("IM: a", "y", 4), ("u", "x", 6), ("u", "y", 8), ("v", "x", 1), ("v", "z", 1), ("w", "q", 2)]
    clicks = [{**rows[0], "sessionid": "c", "requestmode": 3, "iseffective": 1, "advertisersid": 7, "imei": "a"}]
    table = spark.createDataFrame(profiles, "user_id string, tag string, weight bigint")
    found = {r.user_id: r.score for r in lookalike_audience(event_rows(spark, clicks), table, 7).collect()}
    assert found == pytest.approx({"u": 1.0, "v": 3 / 5 / math.sqrt(2), "w": 0.0})
    nobody = lookalike_audience(event_rows(spark, clicks), table, 99).collect()
    assert {r.score for r in nobody} == {0.0} and len(nobody) == 4


def test_lasting_profiles(spark):
    texts = ["a,b,3,7,2", "", "x,1,x,2,left", ",5,,6", "1,2,3", "12345678901234567890,4", "a\nb,٣,9", "no weight,at all"]
    rows = [("u", f"2026-03-0{i + 1}", text) for i, text in enumerate(texts)] + [("v", "2026-03-01", None)]
    expected: dict = defaultdict(lambda: [0, set()])
    for user, day, text in rows:
        pending: list[str] = []
        for item in (text or "").split(",") if text is not None else []:
            if pending and item.isascii() and item.isdigit() and len(item) <= 18:
                entry = expected[user, ",".join(pending)]
                entry[0] += int(item)
                entry[1].add(day)
                pending = []
            else:
                pending.append(item)
    found = lasting_profiles(spark.createDataFrame(rows, "user_id string, day string, tags string")).collect()
    assert {(r.user_id, r.tag): (r.weight, r.days, r.last_day) for r in found} == {
        key: (weight, len(days), max(days)) for key, (weight, days) in expected.items()}


@pytest.fixture(scope="module")
def busy(rows):
    """Events made up around a placeholder user and an address that clicks all the time."""
    rng = random.Random(9)
    found = []
    for i in range(700):
        at = rng.randrange(9000)
        found.append({
            "sessionid": f"b{i}", "requestmode": rng.choice([2, 3]), "iseffective": rng.choice([1, 1, 1, 0]),
            "advertisersid": rng.choice([0, 7, 8, 9, 10]), "imei": rng.choice(["", "a", "a", "a", *"bcdefg"]),
            "ip": rng.choice(["", "hot", "hot", "hot", *"xyz"]),
            "requestdate": rng.choice(["", *[f"2026-03-0{rng.choice('23')} {at // 3600:02}:{at // 60 % 60:02}:{at % 60:02}"] * 9]),
            "callbackdate": rng.choice(["2026-03-04", *[f"2026-03-04 10:{rng.randrange(60):02}:00"] * 9]),
            "isbilling": 1, "isbid": 1, "iswin": rng.choice([0, 1]), "adplatformproviderid": rng.choice([1, 1, 1, 2]),
            "bidprice": rng.choice([-0.0, 0.0, 0.25, 1.0, 2.5, 40.0, float("nan"), float("inf"), rng.random() * 9])})
    return found + found[:50]


def test_advertiser_overlap(spark, busy):
    seen = defaultdict(set)
    for e in _events(busy, 2):
        if e["imei"] and e["advertisersid"]:
            seen[e["advertisersid"]].add(e["imei"])
    expected = {(a, b): (len(seen[a] & seen[b]), len(seen[a]), len(seen[b])) for a in seen for b in seen if a < b and seen[a] & seen[b]}
    found = advertiser_overlap(event_rows(spark, busy)).collect()
    assert {(r.advertiser, r.other): tuple(r[2:]) for r in found} == expected and len(found) == len(expected) > 3


@pytest.mark.parametrize(("seconds", "limit"), [(60, 2), (3600, 2), (5000, 9), (1, 1)])
def test_click_bursts(spark, busy, seconds, limit):
    clicks = [(e["sessionid"], e["ip"], datetime.fromisoformat(e["requestdate"])) for e in _events(busy, 3) if e["ip"] and e["requestdate"]]

    def burst(ip: str, at: datetime) -> int:
        gaps = sorted((t - at).total_seconds() for _, i, t in clicks if i == ip)
        return max(sum(start <= g < start + seconds for g in gaps) for start in gaps if -seconds < start <= 0)

    expected = {session: burst(ip, at) for session, ip, at in clicks if burst(ip, at) >= limit}
    found = click_bursts(event_rows(spark, busy), seconds, limit).collect()
    assert {r.sessionid: r.burst for r in found} == expected and len(found) == len(expected) > 3


def test_bid_landscape(spark, busy):
    bids = defaultdict(lambda: defaultdict(list))
    for e in {e["sessionid"]: e for e in busy}.values():
        if e["iseffective"] == 1 and not math.isnan(e["bidprice"]):
            bids[e["adplatformproviderid"]][e["bidprice"] + 0.0].append(e["iswin"])
    found = bid_landscape(event_rows(spark, busy)).collect()
    assert {(r.adplatformproviderid, r.bidprice): (r.bids, r.won) for r in found} == {
        (p, price): (len(won), sum(won)) for p, prices in bids.items() for price, won in prices.items()}
    for platform, prices in bids.items():
        won = [prices[price] for price in sorted(prices)]
        rates = [r.win_rate for r in sorted(found, key=lambda r: r.bidprice) if r.adplatformproviderid == platform]
        for i, rate in enumerate(rates):  # the fit at a price is the largest, over starts, of the smallest mean over ends
            mean = max(min(sum(map(sum, won[a:b])) / sum(map(len, won[a:b])) for b in range(i + 1, len(won) + 1)) for a in range(i + 1))
            assert rate == pytest.approx(mean)


def test_frequency_caps(spark, busy, workdir):
    shown = defaultdict(list)
    for e in _events(busy, 2):
        if e["imei"] and e["advertisersid"] and e["requestdate"] and len(e["callbackdate"]) > 10:
            shown[f"IM: {e['imei']}", e["advertisersid"], e["requestdate"][:10]].append(e["callbackdate"])
    expected = {key: sorted(times)[2] for key, times in shown.items() if len(times) >= 3}
    for part in range(3):  # repeated deliveries arrive in other batches as well
        event_rows(spark, busy[part * 200:part * 200 + 350]).coalesce(1).write.mode("append").parquet(f"{workdir}/events")
        found = frequency_caps(spark, event_stream(spark, f"{workdir}/events", max_files_per_trigger=1), 3,
                               f"{workdir}/store", f"{workdir}/checkpoint")
    again = frequency_caps(spark, event_stream(spark, f"{workdir}/events"), 3, f"{workdir}/store", f"{workdir}/new-checkpoint")
    for result in (found, again):
        assert {tuple(r[:3]): str(r.reached_at) for r in result.collect()} == expected
    assert len(expected) > 10
