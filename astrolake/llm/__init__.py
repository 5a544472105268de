"""Operators for preparing language-model training data at scale.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; ``queries`` applies
them to the tables of a folder. ``texts`` holds what they share: bounded passes over whole
texts and vectorised word hashing.
"""
