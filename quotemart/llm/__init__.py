"""Operations of a training-data pipeline over documents and web pages.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole tables with production parameters.
"""
