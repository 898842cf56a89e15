"""Physical plans: no Python in the query path, no nested-loop joins, filters
pushed into the scan and only the needed columns read."""

from __future__ import annotations

import pytest

from skymood.plans import feed, located, maps, sentiment, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "AggregateInPandas", "WindowInPandas")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [
    feed.join_posts_weather, feed.land_post_feed, feed.feed_overlap, feed.feed_delivery_summary,
    feed.tokenize_posts, located.build_observations, located.export_weather, located.weather_coverage_report,
    maps.happiness_map, sentiment.score_feed_sentiment, sentiment.fit_naive_bayes_model,
    weather.predict_weather_sentiment, weather.grid_quality_report, weather.score_weather_observations,
])
def test_no_python_and_no_nested_loops(spark, sf001, query, capsys):
    text = plan_text(query(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in BAD_JOINS), text


def test_language_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(feed.filter_english_posts(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in text
    assert "ReadSchema: struct<post_id:bigint,feed:int,received_at:timestamp,lang:string>" in text


def test_grid_scan_reads_selected_variables_only(spark, sf001, capsys):
    text = plan_text(weather.pivot_weather_grid(spark, sf001), capsys)
    assert "In(variable, [Pressure_surface,Relative_humidity_height_above_ground,Temperature_surface])" in text


def test_weather_join_uses_equi_join_on_integer_keys(spark, sf001, capsys):
    text = plan_text(feed.join_posts_weather(spark, sf001), capsys)
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "LeftOuter" in text
