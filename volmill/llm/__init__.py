"""Text preprocessing for language-model training: filtering, deduplication, mixing, sharding and packing.

Operators take a DataFrame of documents with an integer ``doc_id``, a ``text`` and, where documented, a ``source``.
Extra columns never affect the result, regardless of their names. Operators that return documents pass them
through, except that an output column overwrites an input column of the same name. Empty input produces empty
output.

Intermediate results are stored in the shared checkpoint directory, so losing an executor reruns only its tasks.
"""
