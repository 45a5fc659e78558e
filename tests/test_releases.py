"""Release history against a plain walk over small random releases."""

from __future__ import annotations

import random
from datetime import date

import pytest

from grantlens.plans.releases import apply_release, load_releases, release_counts, release_history
from grantlens.schemas import PATENTS
from grantlens.sources.tables import AppendLog


def walk(releases):
    """Versions and counts from comparing each release with the one before."""
    versions, counts, before, seen = {}, [], {}, set()
    for number, rows in enumerate(releases):
        now = {r[0]: r[1:] for r in rows if r[0] is not None}
        count = dict.fromkeys(("added", "changed", "dropped", "restored"), 0)
        for key in before.keys() | now.keys():
            if before.get(key) == now.get(key):
                continue
            if key in before:
                versions[key][-1][1] = number
            if key in now:
                versions.setdefault(key, []).append([number, None, *now[key]])
            count["dropped" if key not in now else "changed" if key in before else "restored" if key in seen else "added"] += 1
        counts.append((number, *count.values()))
        before, seen = now, seen | now.keys()
    return sorted((k, i + 1, *v) for k, found in versions.items() for i, v in enumerate(found)), counts


def test_history_resumes_and_equals_a_plain_walk(spark, tmp_path):
    rng = random.Random(4)
    values = lambda: (rng.choice(["a", None]), rng.choice(["x", ""]), rng.choice([date(2020, 1, 7), None]), 2020, None)
    releases = [[(f"p{i}", *values()) for i in range(40) if rng.random() < 0.7] for _ in range(5)]
    releases[1].append((None, *values()))
    releases[3] = []
    frames = {k: spark.createDataFrame(rows, PATENTS) for k, rows in enumerate(releases)}
    expected, counts = walk(releases)
    load_releases(spark, {k: frames[k] for k in (0, 1, 2)}, str(tmp_path))  # stopped after three
    key = lambda r: r[:2]
    assert sorted(map(tuple, load_releases(spark, frames, str(tmp_path)).collect()), key=key) == sorted(expected, key=key)
    log = AppendLog(spark, f"{tmp_path}/releases")
    apply_release(log, frames[4], 4)
    apply_release(log, frames[4], 5)
    assert sorted(map(tuple, release_counts(log).collect())) == [*counts, (5, 0, 0, 0, 0)]
    assert sorted(map(tuple, release_history(log).collect()), key=key) == sorted(expected, key=key)


def test_an_older_release_is_refused(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    none = spark.createDataFrame([], PATENTS)
    apply_release(log, none, 3)
    with pytest.raises(ValueError, match="release 2"):
        apply_release(log, none, 2)
