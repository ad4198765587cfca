"""Readers and decoders for the shop's raw inputs, and file sinks."""
