"""Text preprocessing for language model training.

The rest of the library does not depend on this package. See README.md in this directory for an
overview. Offsets are zero-based, end-exclusive code point indices unless documented otherwise.
"""
