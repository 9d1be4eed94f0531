"""End-to-end pipelines composed from sources and operators."""
