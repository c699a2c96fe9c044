"""DataFrame-to-DataFrame steps; each composes with ``DataFrame.transform``."""
