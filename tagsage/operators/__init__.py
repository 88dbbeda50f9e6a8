"""DataFrame -> DataFrame steps: parsing, reputation, ranking, search, serving
cells and reports."""
