"""Byte-pair encoding (BPE) using a memory-mapped lexicon of frequent words in the corpus."""
