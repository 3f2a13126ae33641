"""DataFrame operators. They take column names as arguments and compose with ``DataFrame.transform``."""
