"""Text preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row is a separate document with its own output row.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Any that share a name with an output column are replaced.

Nothing else in the library depends on this package.
"""

from stormstock.scale.tasks import ship_module_to_executors

ship_module_to_executors(__name__)
