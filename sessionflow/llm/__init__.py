"""Operators that prepare text for language-model training: filter, de-duplicate, mix, pack, score and store."""
