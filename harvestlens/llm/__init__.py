"""Text preprocessing for language-model training: scoring, filtering, deduplication, decontamination and encoding.

The operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- An operator returns one row per input row, so empty input produces an empty result.
- Null texts are treated as empty, and long texts are never truncated.
- Each row is a separate document, even if its id is null or duplicated.
- Other columns are never read, regardless of name. Added columns overwrite existing columns of the same name.
"""
