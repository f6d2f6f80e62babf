"""Preparing text corpora for training language models: near-duplicate joins,
repeated passages, licence texts, sequence packing, tokenizer encodings and
token counts, vector search and near-duplicate vectors, toxicity scores and
language-model scores."""
