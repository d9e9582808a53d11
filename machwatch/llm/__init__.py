"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of Parquet tables. Texts, vectors and pages stay on the
executors throughout: only models and indexes of a documented bounded size
reach the driver.
"""
