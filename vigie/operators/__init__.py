"""DataFrame -> DataFrame jobs; each composes with ``DataFrame.transform``."""
