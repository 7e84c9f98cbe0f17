"""Preparation of text corpora for language-model training: filtering,
de-duplication, licence and personal-data handling, mixing and tokenising."""
