"""DataFrame operators of the panel workflow."""
