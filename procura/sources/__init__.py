"""Extract schemas, loading and result tables."""

from procura.sources.extracts import Extracts, MissingColumnsError, conform, load_extracts, read_extract

__all__ = ["Extracts", "MissingColumnsError", "conform", "load_extracts", "read_extract"]
