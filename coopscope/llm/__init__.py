"""Operators that prepare a text corpus for training language models. The rest of the library does not use them."""
