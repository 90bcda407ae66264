"""Text and training-data operators: scoring, filtering, near-duplicates,
search, tokenizing, sharding and token storage.  Nothing outside this
subpackage imports it."""
