"""Property tests: operators against plain-Python definitions on small
generated frames with nulls, repeated keys and ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantlens.functions import strip_text
from grantlens.operators import  keep_first

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", " a", "ä", "A"])
values = st.one_of(st.none(), st.text(alphabet="xy z\t　", max_size=4))


@SETTINGS
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=40))
def test_keep_first_is_first_in_file_order(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "k string, v string, _ord long")
    got = {r.k: r.v for r in keep_first(df.repartition(3), ["k"]).collect()}
    expected = {}
    for k, v in rows:
        expected.setdefault(k, v)
    assert got == expected


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\n\x1c\xa0　ab", max_size=6), min_size=1, max_size=20))
def test_strip_equals_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_text("t")).collect()] == [t.strip() for t in texts]
