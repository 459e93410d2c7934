"""Readers and decoders for the snapshot tables and the landed topic records."""
