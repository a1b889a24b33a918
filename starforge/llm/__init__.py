"""Preparation of language-model training data.

Each module holds one operator over DataFrames: quality scores, near-duplicate
groups, document fingerprints, exact top-k search, packing, secret and license
scans, line deduplication, source mixing, language-model scores, spelling variants,
collocations and quality rules.
``queries`` applies them to whole tables.  Nothing else in the library imports
this subpackage.
"""
