"""Readers for catalog tables, catalog CSV files, image folders and manifests."""
