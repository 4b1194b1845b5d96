"""Physical plans: no Python evaluation, pushed filters, pruned columns, top-k planning."""

import pytest

from ludex import jobs
from ludex.operators import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_stay_in_the_jvm(db_small, capsys, name):
    text = plan_text(reports.REPORTS[name](db_small), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_date_range_is_pushed_to_the_scan(spark, small, capsys):
    text = plan_text(jobs.released_between(spark, small), capsys)
    assert "PushedFilters" in text and "release_date" in text.split("PushedFilters")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, small, capsys):
    text = plan_text(jobs.genre_performance(spark, small), capsys)
    game_schema = [line for line in text.splitlines() if "ReadSchema" in line and "revenue_est_usd" in line][0]
    assert "title" not in game_schema and "peak_ccu" not in game_schema


def test_top_rated_is_a_top_k(spark, small, capsys):
    text = plan_text(jobs.top_rated(spark, small), capsys)
    assert "TakeOrderedAndProject" in text
