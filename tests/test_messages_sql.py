"""Topic message jobs and streaming final tables against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches


PAGE_CASES = [
    ("unnest_listing_pages", "UNNEST_LISTING_PAGES_SQL"),
    ("pending_listing_pages", "PENDING_LISTING_PAGES_SQL"),
    ("crawl_fetch_summary", "CRAWL_FETCH_SUMMARY_SQL"),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", PAGE_CASES, ids=[c[0] for c in PAGE_CASES])
def test_page_jobs_match_sql(spark, request, data, name, sql):
    from venuelake.plans import crawl

    data_dir = request.getfixturevalue(data)
    assert_matches(getattr(crawl, name)(spark, data_dir), getattr(crawl, sql), data_dir)
