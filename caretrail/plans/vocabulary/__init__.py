"""Code lists, dictionaries and feature lists."""
