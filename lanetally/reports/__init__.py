"""Reports on the programme's reviews, traffic, violations, cameras and finances.

Reports that take a ``data_dir`` read the reporting tables and accept either a store or a
landing area. Reports that take a ``landing_dir`` require the raw downloads.
"""
