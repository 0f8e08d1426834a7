"""Structured Streaming jobs that read files from an inbox with one folder per input table.

Rows may arrive out of order or days late, and captures and fetch attempts may be duplicated. Late
data must not be dropped, so these jobs use no event-time watermark. State is still bounded: keys
expire a few hours after arrival, and older rows are looked up in a table.
"""
