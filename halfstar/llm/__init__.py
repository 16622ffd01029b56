"""Corpus preparation for language-model training: filter, deduplicate, decontaminate, sanitise, count and pack."""

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)
