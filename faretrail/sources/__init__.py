"""Feed readers, lookup joins and the layer table store."""
