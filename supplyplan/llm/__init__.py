"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

  toxicity          windowed recurrent classifier for toxic documents
  exact_duplicates  groups of equal documents by radix partitioning
  near_duplicates   groups of near copies by SimHash fingerprints
  mixing            source mixing to target shares by entropy balancing
  packing           packing of tokenized documents into fixed-length sequences
  web_archive       WARC archives: writing, reading and capture assembly
  token_counts      token counts at every prefix of a text
  quality_rules     document rules with verdicts for whole hosts
  sharding          constant-time placement of rows on shards
  url_rules         allow and block lists for web addresses
  periodic_runs     passages that repeat the same words over and over
  importance        resampling towards a target distribution
  decontamination   benchmark passages in documents

``queries`` applies them to the tables of a folder, and ``corpus_pipeline``
at the top of the repository chains five of them.
"""
