"""Operators for preparing text corpora: fingerprints, scoring, mixing, packing and archives."""
