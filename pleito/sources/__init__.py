"""Scans with declared layouts, versioned layer storage, the catalog and exports."""
