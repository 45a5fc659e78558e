"""Hot keys: one company, one location and one inventor each hold about a
third of all rows. Results are checked against plain-Python counts over the
same generated rows."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantlens.plans import geography, rankings, trends
from grantlens.plans.model import PatentData


@pytest.fixture(scope="module")
def skewed():
    # Generated rows for the test: ids and names are made up.
    random.seed(11)
    folder = tempfile.mkdtemp(prefix="grantlens-skew-")
    patents = [f"{9000000 + i}" for i in range(3000)]
    tables = {
        "patent_raw": {
            "patent_id": patents,
            "patent_type": ["utility"] * len(patents),
            "patent_date": [f"{2000 + i % 20}-01-04" for i in range(len(patents))],
            "patent_title": [f"Title {i}" for i in range(len(patents))],
        },
        "abstract_raw": {"patent_id": patents[:10], "patent_abstract": ["text"] * 10},
    }
    inv_rows = []
    for p in patents:
        inv_rows.append((p, "HOT-INVENTOR" if random.random() < 0.33 else f"inv{random.randint(0, 400)}"))
        inv_rows.append((p, f"inv{random.randint(0, 400)}"))
    tables["inventor_raw"] = {
        "patent_id": [r[0] for r in inv_rows],
        "inventor_id": [r[1] for r in inv_rows],
        "disambig_inventor_name_first": ["Ann"] * len(inv_rows),
        "disambig_inventor_name_last": [r[1] for r in inv_rows],
        "location_id": ["L-HOT" if random.random() < 0.5 else f"L{random.randint(0, 9)}" for _ in inv_rows],
        "gender_code": [random.choice(["M", "F", None, " f "]) for _ in inv_rows],
    }
    tables["location_raw"] = {
        "location_id": ["L-HOT"] + [f"L{i}" for i in range(10)],
        "disambig_country": ["US"] + ["JP", "DE", "FR", "KR", "CN", "GB", "CA", "IT", "ES", "SE"],
    }
    asg_rows = [(p, "BIG-CO" if random.random() < 0.34 else f"co{random.randint(0, 300)}") for p in patents]
    tables["assignee_raw"] = {
        "patent_id": [r[0] for r in asg_rows],
        "assignee_id": [r[1] for r in asg_rows],
        "disambig_assignee_organization": [f"Org {r[1]}" for r in asg_rows],
        "disambig_assignee_individual_name_first": [None] * len(asg_rows),
        "disambig_assignee_individual_name_last": [None] * len(asg_rows),
        "assignee_type": ["2"] * len(asg_rows),
        "location_id": ["L-HOT" if random.random() < 0.5 else f"L{random.randint(0, 9)}" for _ in asg_rows],
    }
    for name, cols in tables.items():
        pq.write_table(pa.table(cols), os.path.join(folder, f"{name}.parquet"))
    return folder, inv_rows, asg_rows, tables


def test_hot_keys_give_exact_counts(spark, skewed):
    folder, inv_rows, asg_rows, tables = skewed
    data = PatentData.read(spark, folder)
    companies = {}
    for p, c in set(asg_rows):
        companies.setdefault(c, set()).add(p)
    top = rankings.top_companies(data, limit=3).collect()
    expected = sorted(((f"Org {c}", len(ps)) for c, ps in companies.items()), key=lambda x: (-x[1], x[0]))[:1]
    assert (top[0].name, top[0].patent_count) == expected[0]

    first_loc = {}
    for inv, loc in zip(tables["inventor_raw"]["inventor_id"], tables["inventor_raw"]["location_id"]):
        first_loc.setdefault(inv, loc)
    country_of = dict(zip(tables["location_raw"]["location_id"], tables["location_raw"]["disambig_country"]))
    by_country = {}
    for p, inv in set(inv_rows):
        by_country.setdefault(country_of[first_loc[inv]], set()).add(p)
    got = {r.country: r.patents for r in geography.country_counts(data, limit=20).collect()}
    assert got == {c: len(ps) for c, ps in by_country.items()}

    hot = [r for r in rankings.top_inventors(data, limit=1).collect()][0]
    assert hot.name == "Ann HOT-INVENTOR"
    assert hot.patent_count == len({p for p, i in inv_rows if i == "HOT-INVENTOR"})


def test_hot_keys_rank_and_tile(spark, skewed):
    folder, inv_rows, _, _ = skewed
    data = PatentData.read(spark, folder)
    ranked = rankings.inventor_rankings_all(data).collect()
    counts = {}
    for p, inv in set(inv_rows):
        counts.setdefault(inv, set()).add(p)
    assert len(ranked) == len(counts)
    order = sorted(counts, key=lambda i: (-len(counts[i]), i))
    n = len(order)
    q, rem = divmod(n, 4)
    tiles = [t + 1 for t in range(4) for _ in range(q + 1 if t < rem else q)]
    expected = {inv: tiles[pos] for pos, inv in enumerate(order)}
    assert {r.inventor_id: r.quartile for r in ranked} == expected
    leader = max(ranked, key=lambda r: r.patent_count)
    assert leader.inventor_id == "HOT-INVENTOR" and leader.global_rank == 1 and leader.quartile == 1


def test_hot_owner_location_gives_exact_country_counts(spark, skewed):
    folder, _, _, tables = skewed
    data = PatentData.read(spark, folder)
    country_of = dict(zip(tables["location_raw"]["location_id"], tables["location_raw"]["disambig_country"]))
    asg = tables["assignee_raw"]
    patents, owners = {}, {}
    for p, c, loc in zip(asg["patent_id"], asg["assignee_id"], asg["location_id"]):
        patents.setdefault(country_of[loc], set()).add(p)
        owners.setdefault(country_of[loc], set()).add(c)
    expected = sorted(
        ((k, len(patents[k]), len(owners[k])) for k in patents), key=lambda r: (-r[1], r[0])
    )
    got = [tuple(r) for r in geography.assignee_country_counts(data).collect()]
    assert got == expected


def test_hot_inventor_gives_exact_gender_shares(spark, skewed):
    folder, inv_rows, _, tables = skewed
    data = PatentData.read(spark, folder)
    inv = tables["inventor_raw"]
    gender = {}
    for i, code in zip(inv["inventor_id"], inv["gender_code"]):
        if code is not None and i not in gender:
            gender[i] = code.strip().upper()
    year_of = dict(zip(tables["patent_raw"]["patent_id"], (int(d[:4]) for d in tables["patent_raw"]["patent_date"])))
    per_year = {}
    for p, i in set(inv_rows):
        counts = per_year.setdefault(year_of[p], [0, 0, 0])
        counts[0] += 1
        counts[1] += gender.get(i) == "F"
        counts[2] += gender.get(i) == "M"
    got = {r.year: (r.links, r.female_links, r.male_links, r.unknown_links) for r in trends.inventor_gender_share(data).collect()}
    assert got == {y: (n, f, m, n - f - m) for y, (n, f, m) in per_year.items()}
