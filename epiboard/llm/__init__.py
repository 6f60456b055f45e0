"""Operators that prepare text, vectors and crawls for language-model training."""
