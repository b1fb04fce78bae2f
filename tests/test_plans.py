"""Properties of the physical plans and of model usage."""

from __future__ import annotations

import contextlib
import io

from tabvec.operators.models import HashingEmbedder
from tabvec.plans import films, people
from tabvec.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    """The physical plan text as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_film_etl_plan(spark, data_dir):
    f, r, l = (read_table(spark, data_dir, n) for n in ("films", "film_ratings", "film_links"))
    plan = _plan(films.genre_mean_ratings(f, r, l))
    assert not any(node in plan for node in PYTHON_NODES)
    # the rating scan reads only the two columns the aggregate needs
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in plan
    # ratings are aggregated per film before any join: a partial aggregate sits on the rating scan
    assert plan.count("HashAggregate") >= 4


def test_people_etl_has_no_shuffle_and_no_python(spark, data_dir):
    plan = _plan(people.clean(read_table(spark, data_dir, "people")))
    assert "Exchange" not in plan and not any(node in plan for node in PYTHON_NODES)


class CountingEmbedder:
    """Counts calls and texts through accumulators (made-up model for the test)."""

    def __init__(self, calls, texts):
        self.calls, self.texts, self.inner = calls, texts, HashingEmbedder(8)

    def __call__(self, batch):
        self.calls.add(1)
        self.texts.add(len(batch))
        return self.inner(batch)
