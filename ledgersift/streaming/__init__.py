"""Incremental table updates from streams or occasional batch deliveries.

Postings can arrive months late and must still be counted, so no job drops rows with a watermark.
"""
