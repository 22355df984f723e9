"""Table operators: ordering, profiling, vocabularies, encoding, splits,
histories, embeddings, retrieval, scoring, metrics and tuning."""
