"""Machine learning models. All of them predict the ``quantity`` column."""
