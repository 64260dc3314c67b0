"""Preparation of text corpora for language-model training: duplicates, contamination,
toxicity, URL rules, tokens, archives and shards. Each module holds one job."""
