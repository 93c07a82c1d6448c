"""Corpus preprocessing for language model training.

Filtering: ``quality``, ``boilerplate``, ``simhash``, ``repeats`` and ``decontamination``.
Output: ``chat``, ``bpe``, ``token_files`` and ``sharding``. Change detection: ``fingerprints``.
``queries`` applies them to a data directory, and ``documents`` defines their shared conventions.

Nothing else in the library depends on this package.
"""
