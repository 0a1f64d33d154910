"""Preparation of text corpora for language-model training: language
identification, de-duplication, decontamination, quality, toxicity and licence
scans, chat formatting, web archives and tokenisation, as DataFrame operators."""
