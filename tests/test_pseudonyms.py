"""The pseudonymised copy of the star against Python's own HMAC and the original tables."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from marketmart import jobs
from marketmart.plans import kpis, pseudonyms
from marketmart.schemas import STAR_TABLES

from conftest import sample

SECRET = "made up for this test"


def test_copy_keeps_links_and_results(spark, scratch):
    tables = {t: getattr(jobs, t)(spark, sample("sf0.001")) for t in STAR_TABLES}
    report = {(r.table_name, r.column_name): r[2:] for r in pseudonyms.pseudonymise_star(tables, SECRET, scratch).collect()}
    copy = {t: spark.read.parquet(f"{scratch}/{t}") for t in STAR_TABLES}
    assert len(report) == 16
    for (t, c), (rows, ids) in report.items():
        assert (rows, ids) == (tables[t].count(), tables[t].where(f"{c} is not null").select(c).distinct().count())
        assert copy[t].join(tables[t].select(c).distinct(), c, "left_semi").isEmpty()

    def expected(kind, value):
        return hmac.new(hashlib.sha256(f"{kind}:{SECRET}".encode()).digest(), value.encode(), "sha256").hexdigest()

    items = {r.order_item_id for r in copy["fact_order_item"].collect()}
    assert items == {expected("order", r.order_id) + "_" + r.order_item_id.split("_")[1]
                     for r in tables["fact_order_item"].collect()}
    assert copy["dim_review"].where("review_comment_title is not null or review_comment_message is not null").isEmpty()
    results = [sorted(map(tuple, kpis.low_rated_categories(t["dim_review"], t["dim_product"]).collect())) +
               sorted(map(tuple, kpis.customer_retention(t["dim_order"], t["dim_customer"]).collect()))
               for t in (tables, copy)]
    assert results[0] == results[1]


def test_an_empty_secret_is_refused(scratch):
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise_star({}, "", scratch)
