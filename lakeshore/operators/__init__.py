"""Generic DataFrame operators: dedup, upsert, ranking, sequencing, checks, graphs.

They know nothing about orders or patients; the plans in ``lakeshore.plans``
compose them.
"""
