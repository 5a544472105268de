"""Incremental runs: newly landed rows carried through the layers as they arrive."""
