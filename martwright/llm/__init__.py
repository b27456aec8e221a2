"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack.

Operators take a documents DataFrame and read only its `doc_id` and `text` columns.
Nothing else in the library depends on this package.
"""

from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
