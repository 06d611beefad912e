"""Each job with a SQL statement of its result returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from conftest import as_rows, duck

MODULES = ["labels", "splits", "evaluation", "history", "streams"]


def _cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"histoframe.plans.{m}")
        except ImportError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("module,name", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, module, name, scale):
    import os
    from conftest import data_dir
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    mod = importlib.import_module(f"histoframe.plans.{module}")
    got = as_rows(getattr(mod, name)(spark, root).collect())
    want = as_rows(duck(root).execute(getattr(mod, f"{name.upper()}_SQL")).fetchall())
    assert got == want
