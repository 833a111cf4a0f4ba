"""Article pages and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.html import article_text
from quotemart.functions.urls import AUTHORITY_PATTERN, url_authority


def extract_article_text(article_pages: DataFrame) -> DataFrame:
    """Main article text of every fetched page; NULL when there is none."""
    return article_pages.select("url", article_text("html").alias("text"))


def url_authorities(news_articles: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Authority of every distinct article and page URL."""
    urls = (news_articles.select("url").unionByName(article_pages.select("url"))
            .where(F.col("url").isNotNull()).distinct())
    return urls.select("url", url_authority("url").alias("authority"))


URL_AUTHORITY_SQL = f"""
SELECT url, regexp_extract(url, '{AUTHORITY_PATTERN}', 1) AS authority
FROM (SELECT url FROM news_articles UNION SELECT url FROM article_pages) u
WHERE url IS NOT NULL
"""
