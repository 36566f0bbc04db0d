"""Preparing text for language-model training: filtering, de-duplication, packing and archives."""
