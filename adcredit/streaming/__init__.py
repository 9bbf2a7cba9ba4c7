"""Keeping stored reports current as rows arrive.

``facts``   -- what the reports need of each raw row, and how they merge.
``reports`` -- the streaming query and the stored tables that follow it.
"""
