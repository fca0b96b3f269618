"""Text corpus preparation for language-model training: cleaning, deduplication and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and read other columns only when
asked to, so those may have any name. ``queries`` runs each operator on a directory of tables.
"""
