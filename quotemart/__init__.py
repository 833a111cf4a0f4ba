"""quotemart: a Spark-native warehouse for crypto market quotes and news.

Raw market snapshots and news articles are cleaned into staged tables, headlines
are tagged with the coins they name, and a star schema of coin, date and source
dimensions with daily market and news-count facts is built in full or
incrementally.  Every job is a DataFrame plan; the session, paths and clock are
parameters.
"""
