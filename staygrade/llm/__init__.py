"""Turn a text corpus into training data: filter, deduplicate, count, pack, shard and archive it.

Operators take a DataFrame with an integer id column and a text column, named ``doc_id`` and
``text`` unless overridden by ``id_col`` and ``text_col``. Some add columns to the input rows,
overwriting any existing column of the same name. The others return their own schema and ignore
extra columns. Empty input always produces an empty result with the usual schema.

The embedding operators (hard negative mining and whitening) follow the same conventions with
``vec_id``, ``embedding`` and ``label``.
"""
