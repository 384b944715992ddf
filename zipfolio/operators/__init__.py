"""DataFrame -> DataFrame operators.  They do no I/O and compose with ``DataFrame.transform``."""
