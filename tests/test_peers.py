"""Competitors by technology, against SQL that compares all companies."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest

from grantlens.plans.model import PatentData
from grantlens.plans.peers import COMPANY_PEERS_SQL, _nearest, company_peers

from .conftest import duck_views, rows_of, same_rows


@pytest.mark.parametrize(("name", "block"), [("sf0.01", 4000), ("odd", 30)])
def test_peers_equal_a_comparison_of_all(spark, sf001, odd, name, block):
    folder = {"sf0.01": sf001, "odd": odd}[name]
    expected = [(*r[:3], round(r[3], 6)) for r in duck_views(folder).execute(COMPANY_PEERS_SQL).fetchall()]
    got = rows_of(company_peers(PatentData.read(spark, folder), block_mixes=block))
    assert expected and same_rows(got, expected)


def test_many_names_cost_no_more_than_those_that_mixes_share():
    """4,000 mixes, each with ten names of its own and one that ten mixes share."""
    parts = [[{"name": f"s{i // 10}", "n": 1}, *({"name": f"o{i}-{j}", "n": 1} for j in range(10))] for i in range(4000)]
    columns = {"place": list(range(4000)) * 2, "parts": parts * 2, "asks": [True] * 4000 + [False] * 4000}
    started = time.process_time()
    found = _nearest(3)(pa.table(columns))
    assert time.process_time() - started < 10
    near = {}
    for row in found.to_pylist():
        near.setdefault(row["place"], []).append((row["near"], row["millionths"]))
    for i in range(4000):
        others = [j for j in range(i // 10 * 10, i // 10 * 10 + 10) if j != i]
        assert near[i] == [(i, 1_000_000), (others[0], 90909), (others[1], 90909)]
