"""Preparing web text for language-model training: deduplication, tokens, archives, filters, chat logs."""
