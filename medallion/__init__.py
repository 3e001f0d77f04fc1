"""Medallion: bronze → silver → gold data-lake jobs on Spark DataFrames.

The package turns raw feeds into trustworthy analytics tables. Every
operator is a plain function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst prunes, pushes down and plans the work.

Subpackages
-----------
functions   column-expression helpers (fingerprints, strict parses, shapes, PII patterns)
operators   DataFrame → DataFrame building blocks (cleaning, quality, gold, CDC, governance)
sources     readers and writers for bronze files and silver tables
plans       multi-step jobs such as bronze → silver with its quality gate
streaming   Structured Streaming jobs over landing folders
runs        one function per published report, reading the lake's tables from a root folder
"""

__version__ = "0.1.0"
