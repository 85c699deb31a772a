"""Preparing text corpora for training language models: filter, deduplicate, tokenize, shard."""

from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)
