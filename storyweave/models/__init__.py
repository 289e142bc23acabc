"""Models trained on a corpus: broad topics, subjects and low-dimensional embeddings."""
