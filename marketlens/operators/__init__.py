"""Marketplace operators: lazy DataFrame-to-DataFrame analyses."""
