"""Traced messages against reference SQL; closure status against a day-by-day walk over the pages."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from tests.oracle import assert_matches
from venuelake.clubs import LOCAL_ZONE
from venuelake.plans import lineage, silver
from venuelake.sources.tables import read_listing_messages


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lineage_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(lineage.message_lineage(spark, data_dir), lineage.MESSAGE_LINEAGE_SQL, data_dir) > 0


def test_silver_comes_from_the_kept_messages(spark, sf001):
    messages = read_listing_messages(spark, sf001)
    kept = lineage.trace_messages(messages).where("outcome = 'kept'")
    listings = lineage.kept_listings(messages)
    columns = ["run_date", "location_id", "scraped_at", "msg_offset"]
    assert kept.select(*columns).exceptAll(listings.select(*columns)).count() == 0
    assert silver.silver_clubs_from(listings).count() == kept.count() > 0


def test_ties_nulls_and_bad_lines(spark):
    """Messages made up for the test."""
    day = dt.datetime(2026, 8, 3, 12)
    values = [
        '{"location_id": "07", "scraped_at": "2026-08-03T10:00:00Z", "source_url": " a "}',
        '{"location_id": 7, "scraped_at": "2026-08-03 11:00:00+01:00"}',
        '{"location_id": 7}', '{"location_id": "x"}', "{}", "", "{bad", "[1]", None,
    ]
    rows = [(k, day, None if v is None else v.encode()) for k, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "msg_offset long, msg_timestamp timestamp, value binary")
    found = {r["msg_offset"]: (r["location_id"], r["outcome"], r["kept_offset"]) for r in lineage.trace_messages(frame).collect()}
    assert found == {
        0: (7, "superseded", 1), 1: (7, "kept", 1), 2: (7, "superseded", 1), 3: (None, "superseded", 4), 4: (None, "kept", 4),
        **{k: (None, "bad", None) for k in range(5, 9)},
    }


def _expected(pages):
    """Closure status by walking every search's pages one day at a time."""
    def split(url):
        found = re.search(r"[?&]page=([^&#]*)", url)
        return (url[: found.start(1)] + url[found.end(1):], found[1]) if found else (url, None)

    read, links, fetched, seen = set(), defaultdict(set), defaultdict(set), defaultdict(set)
    for url, at, status, body in pages:
        day = at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(LOCAL_ZONE)).date()
        search, _ = split(url)
        fetched[search].add(day)
        try:
            doc = json.loads(body) if status == 200 else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        if isinstance(doc.get("locations"), list):
            read.add((day, url))
            for place in doc["locations"]:
                club = place.get("id") if isinstance(place, dict) else None
                if re.fullmatch(r"[+-]?[0-9]+", str(club), re.ASCII):
                    seen[int(club)].add((day, search))
        if doc.get("next_page") and split(url)[1] is not None:
            links[day, url].add(re.sub(r"([?&]page=)[^&#]*", rf"\g<1>{doc['next_page']}", url, count=1))

    def complete(search, day):
        first = [u for u, *_ in pages if split(u) == (search, "1")]
        stack, done = [first[0]] if first else [None], set()
        while stack:
            url = stack.pop()
            if (day, url) not in read:
                return False
            done.add(url)
            stack.extend(links[day, url] - done)
        return True

    out = {}
    for club, places in seen.items():
        last = max(day for day, _ in places)
        later = sorted({(d, s) for day, s in places if day == last for d in fetched[s] if d > last})
        closed = next((d for d, s in later if complete(s, d)), None)
        out[club] = (last, closed, "closed" if closed else "missed" if later else "listed")
    return out
