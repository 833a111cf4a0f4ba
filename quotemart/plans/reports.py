"""Daily reports over a refreshed warehouse.

After the refresh, reports read the staged tables and dimensions the refresh
wrote, instead of staging the raw rows again; each report is written as its
own Parquet table under ``reports/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemart.operators import analytics, quality, sketches
from quotemart.plans.warehouse import Warehouse


def report_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """The report DataFrames, computed from the warehouse's staged tables."""
    quotes, news = wh.read("staged/quotes"), wh.read("staged/news")
    return {
        "daily_ohlc": analytics.daily_ohlc(quotes),
        "daily_price_change": analytics.daily_price_change(quotes),
        "moving_average_price": analytics.moving_average_price(quotes),
        "market_cap_rank_daily": analytics.market_cap_rank_daily(quotes),
        "volume_share_daily": analytics.volume_share_daily(quotes),
        "quote_coverage_gaps": analytics.quote_coverage_gaps(quotes),
        "top_coins_by_headlines": analytics.top_coins_by_headlines(news),
        "source_daily_counts": analytics.source_daily_counts(news),
        "headline_counts_by_weekday": analytics.headline_counts_by_weekday(news),
        "coin_first_mention": analytics.coin_first_mention(news, quotes),
        "coin_news_volume_anomalies": analytics.coin_news_volume_anomalies(news),
        "supply_inconsistencies": quality.supply_inconsistencies(quotes),
        "price_outside_daily_range": quality.price_outside_daily_range(quotes),
        "news_lost_in_joins": quality.news_lost_in_joins(news, wh.read("dim_coin")),
        "approx_distinct_coins_per_source": sketches.approx_distinct_coins_per_source(news),
    }


def write_reports(wh: Warehouse) -> list[str]:
    """Write every report under ``reports/<name>``; returns the names written."""
    frames = report_frames(wh)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(wh.path(f"reports/{name}"))
    return sorted(frames)
