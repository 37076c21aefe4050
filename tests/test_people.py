"""Segments, click chances and deletion requests, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

from adlens.jobs.cli import run
from adlens.operators.clicks import click_chance, click_probability, impressions
from adlens.operators.erasure import without_lists
from adlens.operators.segments import audience_segments
from tests.helpers import event_rows


def _scaled(rows: list[tuple]) -> dict[str, dict[str, float]]:
    users: dict = defaultdict(dict)
    for user, tag, weight in rows:
        users[user][tag] = weight
    return {u: {t: w / math.hypot(*tags.values()) for t, w in tags.items()} for u, tags in users.items()}


def _distance(a: dict, b: dict) -> float:
    return sum((a.get(t, 0.0) - b.get(t, 0.0)) ** 2 for t in {*a, *b})


def test_audience_segments_settle(spark, workdir):
    rng = random.Random(3)
    rows = [(f"u{u}", f"t{u % 4}-{t}", rng.randrange(1, 9)) for u in range(120) for t in rng.sample(range(6), 3)]
    rows += [(f"u{u}", "everyone", 2) for u in range(120)]
    profiles = spark.createDataFrame(rows, "user_id string, tag string, weight bigint")
    profiles.write.parquet(f"{workdir}/profiles")
    run(["segments", f"{workdir}/profiles", f"{workdir}/out", "--count", "4"], spark)

    placed = {r.user_id: r.segment for r in spark.read.parquet(f"{workdir}/out/users").collect()}
    users = _scaled(rows)
    assert placed.keys() == users.keys() and set(placed.values()) == set(range(4))
    centres: dict = defaultdict(lambda: defaultdict(float))
    sizes = {s: list(placed.values()).count(s) for s in range(4)}
    for user, tags in users.items():
        for tag, weight in tags.items():
            centres[placed[user]][tag] += weight / sizes[placed[user]]
    settled = sum(_distance(tags, centres[placed[u]]) <= min(_distance(tags, c) for c in centres.values()) + 1e-9
                  for u, tags in users.items())
    assert settled >= 0.95 * len(users)
    assert {r.segment: r.users for r in spark.read.parquet(f"{workdir}/out/sizes").collect()} == sizes


def test_audience_segments_of_few_profiles(spark, workdir):
    schema = "user_id string, tag string, weight bigint"
    alike = spark.createDataFrame([("a", "x", 1), ("b", "x", 7), ("c", "y", 2)], schema)
    found = {r.user_id: r.segment for r in audience_segments(alike, 8, f"{workdir}/alike").collect()}
    assert found["a"] == found["b"] != found["c"] and set(found.values()) == {0, 1}
    assert audience_segments(spark.createDataFrame([], schema), 8, f"{workdir}/none").count() == 0


@pytest.fixture(scope="module")
def shown():
    """Impressions on three days: advertiser 7's are clicked often, advertiser 8's hardly ever."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        day, advertiser = 2 + i % 3, rng.choice([7, 8])
        event = {"sessionid": f"s{i}", "requestmode": 2, "iseffective": 1, "advertisersid": advertiser, "imei": f"u{i}",
                 "requestdate": f"2026-03-0{day} 10:00:00"}
        rows.append(event)
        if rng.random() < (0.5 if advertiser == 7 else 0.05):
            rows.append({**event, "sessionid": f"c{i}", "requestmode": 3, "requestdate": f"2026-03-0{day} 10:01:00"})
    return rows


def test_click_probability(spark, shown, workdir):
    found = {r.sessionid: r for r in click_probability(event_rows(spark, shown), f"{workdir}/model").collect()}
    clicked = {"s" + e["sessionid"][1:] for e in shown if e["requestmode"] == 3}
    newest = {e["sessionid"] for e in shown if e["requestmode"] == 2 and e["requestdate"] >= "2026-03-04"}
    assert found.keys() == newest and all(r.clicked == (s in clicked) for s, r in found.items())

    share = sum(e["requestmode"] == 3 for e in shown if e["requestdate"] < "2026-03-04") / 2000

    def loss(chance) -> float:
        return -sum(math.log(chance(r) if r.clicked else 1 - chance(r)) for r in found.values()) / len(found)

    assert loss(lambda r: r.probability) < 0.9 * loss(lambda r: share)

    # The newest day's clicks teach the model nothing, and the stored model scores later impressions alike.
    unclicked = [e for e in shown if e["requestmode"] == 2 or e["requestdate"] < "2026-03-04"]
    blind = click_probability(event_rows(spark, unclicked), f"{workdir}/blind").collect()
    assert {r.sessionid: r.probability for r in blind} == pytest.approx({s: r.probability for s, r in found.items()})
    again = click_chance(PipelineModel.load(f"{workdir}/model"), impressions(event_rows(spark, shown[-50:])))
    assert all(r.probability == pytest.approx(found[r.sessionid].probability) for r in again.collect() if r.sessionid in found)


def test_click_probability_without_clicks_or_events(spark, shown, workdir):
    seen = [e for e in shown if e["requestmode"] == 2][:30]
    found = click_probability(event_rows(spark, seen), f"{workdir}/unclicked").collect()
    assert len(found) == 10 and all(0 < r.probability < 1 and not r.clicked for r in found)
    assert click_probability(event_rows(spark, seen).where("false"), f"{workdir}/empty").count() == 0


def test_erase_people(spark, workdir):
    rows = [{"imei": "a", "androidid": "x"}, {"androidid": "x", "idfa": "f"}, {"idfa": "f"}, {"imei": "b", "mac": "m"}, {}]
    rows += [{"imei": "shared", "mac": f"m{i}"} for i in range(5)]
    stored = [("IM: a", "d1"), ("ANDR: x", "d1"), ("ID: f", "d2"), ("IM: b", "d1"), ("IM: shared", "d1"), ("MC: m0", "d1"),
              ("MC: m1", "d1"), ("IM: gone", "d1"), ("IM: gone", "d2"), ("IM: A", "d1")]
    requests = ["ANDR: x", "IM: shared", "IM: gone", "MC: m0"]
    event_rows(spark, rows).write.parquet(f"{workdir}/events")
    spark.createDataFrame([(u, d, "t,1") for u, d in stored], "user_id string, day string, tags string").write.parquet(f"{workdir}/stored")
    spark.createDataFrame([(r,) for r in requests], "value string").write.text(f"{workdir}/requests")

    def erase(source: str, profiles: str, out: str, *more: str) -> dict[str, list]:
        run(["erase-people", source, profiles, f"{workdir}/requests", out, *more], spark)
        keys = {"events": "sessionid", "profiles": "user_id", "refused": "user_id", "hubs": "id"}
        return {name: sorted(r[0] for r in spark.read.parquet(f"{out}/{name}").select(key).collect()) for name, key in keys.items()}

    first = erase(f"{workdir}/events", f"{workdir}/stored", f"{workdir}/first")
    assert first == {"events": ["s3", "s4", "s6", "s7", "s8", "s9"], "refused": ["IM: shared"], "hubs": ["IM: shared"],
                     "profiles": ["IM: A", "IM: b", "IM: shared", "MC: m1"]}
    # With four partners left it could pass for a person's own; the hubs of the last run keep it a placeholder.
    again = erase(f"{workdir}/first/events", f"{workdir}/first/profiles", f"{workdir}/again", "--hubs", f"{workdir}/first/hubs")
    assert again == first


@pytest.mark.parametrize("sent", [0, 10])
def test_events_without_lists(spark, monkeypatch, sent):
    monkeypatch.setattr("adlens.operators.erasure.SENT_LISTS", sent)
    events = event_rows(spark, [{"imei": "a"}, {"imei": "a", "mac": "b"}, {"mac": "b"}, {}, {"imei": "a"}])
    removed = spark.createDataFrame([(["IM: a"],), (["MC: b"],)], "_ids array<string>")
    assert {r.sessionid for r in without_lists(events, removed).collect()} == {"s1", "s3"}
