"""Page and topic-message jobs against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, deque
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from venuelake.plans import crawl, messages

LOCAL = ZoneInfo("Africa/Casablanca")


def _pages(data_dir):
    return pq.read_table(f"{data_dir}/listing_pages.parquet").to_pylist()


def _messages(data_dir):
    return pq.read_table(f"{data_dir}/listing_messages.parquet").to_pylist()


def _object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _usable(page):
    return page["http_status"] == 200 and _object(page["body"]) is not None


DATA = ["sf001", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_unnest_listing_pages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for page in _pages(data_dir):
        doc = _object(page["body"]) if page["http_status"] == 200 else None
        if doc is None or not isinstance(doc.get("locations"), list):
            continue
        for i, loc in enumerate(doc["locations"]):
            if loc is None:
                continue

            def size(key, loc=loc):
                value = loc.get(key)
                return len(value) if isinstance(value, list) else 0

            expected.append((
                page["fetch_id"], i, _text(loc.get("id")), _text(loc.get("name")),
                _text(_get(loc, "address", "third_line")),
                _text(_get(loc, "address", "position", "latitude")),
                _text(_get(loc, "address", "position", "longitude")),
                size("facilities"), size("features"), size("activities"),
                isinstance(loc.get("promotion"), dict), page["url"], _utc(page["fetched_at"]),
            ))
    actual = [tuple(r) for r in crawl.unnest_listing_pages(spark, data_dir).collect()]
    assert expected and sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("data", DATA)
def test_listing_messages_values(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for page in _pages(data_dir):
        doc = _object(page["body"]) if page["http_status"] == 200 else None
        if doc is None or not isinstance(doc.get("locations"), list):
            continue
        stamp = _utc(page["fetched_at"]).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        for i, loc in enumerate(doc["locations"]):
            if loc is None:
                continue
            record = {
                "location_id": loc.get("id"), "club_name": loc.get("name"),
                "address_first_line": _get(loc, "address", "first_line"),
                "address_second_line": _get(loc, "address", "second_line"),
                "city_state": _get(loc, "address", "third_line"),
                "latitude": _get(loc, "address", "position", "latitude"),
                "longitude": _get(loc, "address", "position", "longitude"),
                "distance": loc.get("distance"),
                "prices": loc.get("prices", {}), "plan_names": loc.get("plan_names", []),
                "schedules": loc.get("schedules", {}), "facilities": loc.get("facilities", []),
                "features": loc.get("features", []), "activities": loc.get("activities", []),
                "promotion": loc.get("promotion"), "opened": loc.get("opened"),
                "franchise": loc.get("franchise"), "sales_available": loc.get("sales_available"),
                "picture_url": loc.get("picture_url"), "permalink": loc.get("permalink"),
                "source_url": page["url"], "scraped_at": stamp,
            }
            expected[(page["fetch_id"], i)] = record
    sink = str(tmp_path / "topic")
    actual = {
        (r.fetch_id, r.position): json.loads(r.value)
        for r in crawl.crawl_listings_to_topic(spark, data_dir, sink).collect()
    }
    assert expected and actual == expected
    published = spark.read.parquet(sink).collect()
    assert sorted(json.loads(r.value)["scraped_at"] for r in published) == sorted(
        v["scraped_at"] for v in expected.values()
    )


def _link(doc, url):
    value = doc.get("next_page")
    if value is None or value is False or value == "" or (
        isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0
    ):
        return None
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    text = value if isinstance(value, str) else json.dumps(value)
    if not re.search(r"[?&]page=", url):
        return None
    return re.sub(r"([?&]page=)[^&#]*", lambda m: m.group(1) + text, url, count=1)


@pytest.mark.parametrize("data", DATA)
def test_pending_pages_and_reachability(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pages = _pages(data_dir)
    usable = {p["url"] for p in pages if _usable(p)}
    links = [(p["url"], _link(_object(p["body"]), p["url"])) for p in pages if _usable(p)]
    links = [(a, b) for a, b in links if b is not None]
    pending = Counter(b for _, b in links if b not in usable)
    actual = {r.next_url: r.n_links for r in crawl.pending_listing_pages(spark, data_dir).collect()}
    assert actual == dict(pending)

    graph = {}
    for a, b in set(links):
        graph.setdefault(a, set()).add(b)
    starts = {p["url"] for p in pages if re.search(r"[?&]page=1(&|#|$)", p["url"])}
    expected = set()
    for start in starts:
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        expected |= {(start, url, hops, url in usable) for url, hops in seen.items()}
    reached = {tuple(r) for r in crawl.crawl_chain_reachability(spark, data_dir).collect()}
    assert expected and reached == expected


@pytest.mark.parametrize("data", DATA)
def test_crawl_fetch_summary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    days = {}
    for p in _pages(data_dir):
        day = p["fetched_at"].astimezone(LOCAL).date() if p["fetched_at"].tzinfo else (
            p["fetched_at"].replace(tzinfo=dt.timezone.utc).astimezone(LOCAL).date())
        row = days.setdefault(day, [0, 0, 0, 0, 0, set()])
        row[0] += 1
        row[1] += p["http_status"] != 200
        doc = _object(p["body"]) if p["http_status"] == 200 else None
        row[2] += p["http_status"] == 200 and doc is None
        if doc is not None:
            locations = doc.get("locations")
            row[3] += not isinstance(locations, list)
            row[4] += sum(x is not None for x in locations) if isinstance(locations, list) else 0
        row[5].add(p["url"])
    expected = {d: (r[0], r[1], r[2], r[3], r[4], len(r[5])) for d, r in days.items()}
    actual = {r.crawl_date: tuple(r)[1:] for r in crawl.crawl_fetch_summary(spark, data_dir).collect()}
    assert actual == expected


@pytest.mark.parametrize("data", DATA)
def test_decode_quarantine_and_redeliveries(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = _messages(data_dir)
    decoded, bad, groups = [], [], {}
    for m in rows:
        text = m["value"].decode("utf-8", "replace")
        doc = _object(text) if m["value"] else None
        if doc is None:
            bad.append((m["msg_offset"], "empty" if not m["value"] else "invalid", text))
        else:
            facilities = doc.get("facilities")
            decoded.append((
                m["msg_offset"], _text(doc.get("location_id")), _text(doc.get("club_name")),
                _text(doc.get("city_state")), _text(doc.get("latitude")), _text(doc.get("sales_available")),
                _text(doc.get("scraped_at")), len(facilities) if isinstance(facilities, list) else None,
                _text(_get(doc, "prices", "smart", "value")),
            ))
        if m["value"]:
            groups.setdefault(m["value"], []).append(m)
    actual = [tuple(r) for r in messages.decode_listing_messages(spark, data_dir).collect()]
    assert sorted(actual, key=str) == sorted(decoded, key=str)
    quarantined = [(r.msg_offset, r.reason, r.value_text)
                   for r in messages.quarantine_bad_messages(spark, data_dir).collect()]
    assert sorted(quarantined) == sorted(bad)
    expected = sorted(
        (min(x["msg_offset"] for x in g), len(g), sorted(x["msg_offset"] for x in g))
        for g in groups.values() if len(g) > 1
    )
    found = sorted((r.first_offset, r.n_messages, r.offsets)
                   for r in messages.redelivered_messages(spark, data_dir).collect())
    assert found == expected
