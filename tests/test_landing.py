"""Landing a growing source: each record once, none asked for again."""

from __future__ import annotations

import json

import pytest

from salesmart.sources.landing import land_new_records
from salesmart.sources.rest import read_store_records
from salesmart.sources.warehouse import Warehouse


def answers(root, ids, count):
    """Made-up answers of the store service, one file per request path."""
    (root / "store_details").mkdir(parents=True)
    for i in ids:
        (root / "store_details" / str(i)).write_text(json.dumps({"index": i, "address": f"{i} Test Street"}))
    (root / "number_stores").write_text(json.dumps({"number_stores": count}))
    return str(root)


def test_a_stopped_fetch_goes_on_after_the_last_landed_record(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    asked = []

    def run(url):
        def fetch(first):
            asked.append(first)
            return read_store_records(spark, url, requests_per_second=1e6, transport="file", max_retries=0, first_id=first)

        return sorted(r["index"] for r in land_new_records(warehouse, "stores", fetch).collect())

    assert run(answers(tmp_path / "none", [], 0)) == []
    assert run(answers(tmp_path / "a", range(5), 5)) == list(range(5))
    # Landed records are no longer served, and record 11 can't be read yet: the fetch fails.
    with pytest.raises(Exception):
        run(answers(tmp_path / "b", range(5, 11), 12))
    assert warehouse.table("stores").count() == 5
    later = answers(tmp_path / "c", range(5, 13), 13)
    assert run(later) == run(later) == list(range(13))
    assert asked == [0, 0, 5, 5, 13]
