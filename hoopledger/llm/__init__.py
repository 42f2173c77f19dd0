"""Prepare text corpora for language-model training: scoring, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package. See the package's ``README.md`` for an overview of its operators.
"""

from hoopledger.session import pickle_module_by_value

pickle_module_by_value(__name__)
