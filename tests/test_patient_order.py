"""The patients' order against one plain sort. All patients are made up here."""

from __future__ import annotations

import hashlib

from histoframe.operators import splits


def test_places_equal_one_sort_of_each_stratum(spark):
    rows = [("main", i) for i in range(9000)] + [("extra", i) for i in range(8990, 9003)] + [("main", 5)] * 3
    df = spark.createDataFrame(rows, "source string, patient_id long").repartition(5)
    out = splits.patient_order(df)
    got = {(r.source, r.patient_id): (r.pos, r.n) for r in out.collect()}
    for source in ("main", "extra"):
        own = sorted({p for s, p in rows if s == source}, key=lambda p: hashlib.md5(f"42:{source}:{p}".encode()).hexdigest())
        assert all(got.pop((source, p)) == (i + 1, len(own)) for i, p in enumerate(own))
    assert not got
    assert splits.patient_order(df.limit(0)).count() == 0
