"""End-to-end batch jobs built from the sources, functions and operators."""
