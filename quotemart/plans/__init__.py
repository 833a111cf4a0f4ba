"""Composed jobs: each reads its inputs, runs operators and writes its tables."""
