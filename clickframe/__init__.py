"""clickframe: click-through-rate and recommendation data work on Spark.

Cleans impression logs, fits vocabularies and scalers, encodes categorical and
sequence features, splits datasets, builds point-in-time user histories, joins,
pools and searches embeddings, scores linear and factorization models, and
computes exact ranking metrics, all as DataFrame plans.
"""

__version__ = "0.1.0"
