"""Results do not depend on partitioning, and saved pipelines reload exactly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from skymood.operators import feeds, posts
from skymood.operators.maps import fold_map, with_map_cell
from skymood.plans.weather import weather_pipeline
from skymood.session import fresh_work_path
from skymood.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("op", [posts.land_posts, feeds.feed_delivery_summary, feeds.feed_overlap,
                                feeds.emoticon_share_by_lang, feeds.late_delivery_report])
def test_feed_results_ignore_partitioning(spark, sf001, op):
    feed = read_table(spark, sf001, "post_feed")
    base = rows(op(feed))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows(op(feed.repartition(11))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_fold_ignores_partitioning(spark, sf001):
    points = read_table(spark, sf001, "happiness_points").where("lat > 33 and lat < 60 and lon > -20 and lon < 40")
    cells = with_map_cell(points).where("in_map")
    a = {(r.cycle, r.cell_y, r.cell_x): r.level for r in fold_map(cells, "row_no").collect()}
    b = {(r.cycle, r.cell_y, r.cell_x): r.level for r in fold_map(cells.repartition(7), "row_no", segment_keys=(5, 3)).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_weather_pipeline_reloads_exactly(spark):
    rng = np.random.default_rng(4)
    data = [(float(280 + 20 * t), float(95000 + 10000 * p), float(100 * h), float(0.3 + 0.4 * t))
            for t, p, h in rng.uniform(size=(200, 3))]
    df = spark.createDataFrame(data, "temperature double, pressure double, humidity double, polarity double")
    model = weather_pipeline(max_iter=20, tol=1e-3).fit(df)
    path = fresh_work_path(spark, "weather-pipeline")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r.prediction for r in model.transform(df).collect()]
    b = [r.prediction for r in again.transform(df).collect()]
    assert a == b and all(0 < v < 1 for v in a)
