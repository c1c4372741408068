"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators process the
full text, treat null text as empty, ignore unrelated columns and return an empty result for
empty input. Added columns overwrite any input columns with the same name.
"""
