"""DataFrame transforms: extraction, classification, graphs, history, text."""
