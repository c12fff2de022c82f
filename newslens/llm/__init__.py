"""Jobs that turn a raw text corpus into training data for language models:
filtering, de-duplication, tokenizing, packing, sharding and vector search.

Nothing else in the library imports this package.
"""
