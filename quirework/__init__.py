"""Word counts, catalogues, similarity and author networks for archives of plain-text books."""

__version__ = "0.1.0"
