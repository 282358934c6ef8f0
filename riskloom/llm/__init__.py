"""Text corpus preparation for language-model training: filtering, deduplication and packing."""

from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)
