"""DataFrame operators shared by the catalogue reports."""
