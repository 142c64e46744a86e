"""Readers of the input tables, loaders of configuration and model bundles, and sinks."""
