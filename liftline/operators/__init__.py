"""DataFrame-to-DataFrame transformations.

Common inputs are nested export rows (``events``), flattened three-column events (``base``),
per-visitor outcomes (``results``) and typed feedback (``reviews``).
"""
