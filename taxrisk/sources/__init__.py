"""Declared source schemas, validated reads, ingestion and exports."""
