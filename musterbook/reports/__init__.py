"""Reports on headcount, academic appointments, funding and the org tree.

Reports that summarise a published table accept either a publication or extracts as their ``source``.
"""
