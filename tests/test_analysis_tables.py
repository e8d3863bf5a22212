"""Stored analysis tables equal the jobs they are named after, also after late and replayed files."""

import uuid

from vitalstat.operators.daily import clean_daily
from vitalstat.plans import analysis, analysis_tables, daily
from vitalstat.sources import tables as tb
from vitalstat.streaming.lakehouse import Lakehouse


def test_tables_follow_their_feeds(spark, sf_small, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", namespace=f"t{uuid.uuid4().hex[:8]}_")
    metadata = tb.country_metadata(spark, sf_small)
    feeds = [tb.daily_feed(spark, sf_small), tb.gdp_feed(spark, sf_small), tb.health_feed(spark, sf_small)]
    newest = feeds[2].selectExpr("max(source_file)").first()[0]
    every = analysis_tables.Feeds(*feeds, metadata)
    names = [t.name for t in analysis_tables.TABLES]
    assert analysis_tables.refresh_analysis_tables(
        spark, lake, analysis_tables.Feeds(*feeds[:2], feeds[2].where(feeds[2].source_file != newest), metadata)) == names
    assert analysis_tables.refresh_analysis_tables(spark, lake, every) == ["health", "indicators", "country_dimension", "country"]
    assert analysis_tables.refresh_analysis_tables(spark, lake, every) == []
    jobs = {"daily_current": daily.resolve_duplicates, "gdp": analysis.silver_gdp, "health": analysis.silver_health,
            "indicators": analysis.indicator_upsert, "mortality": analysis.mortality_outcome, "country": analysis.gold_country}
    for table in analysis_tables.TABLES:
        if table.name in jobs:
            stored, wanted = lake.read(spark, table.layer, table.name), jobs[table.name](spark, sf_small)
            assert stored.columns == wanted.columns
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, wanted.collect())), table.name
    assert lake.read(spark, "silver", "daily").count() == clean_daily(feeds[0]).count()
