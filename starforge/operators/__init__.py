"""Reusable DataFrame operators.

* ``keys`` -- dense surrogate ids without a single-partition window.
* ``lookups`` -- label decoding, null-safe id lookups, size-checked broadcasts.
* ``records`` -- latest versions and distinct-record counts.
* ``quality`` -- the quality gate and the key, foreign-key and column checks.
* ``profiling`` -- row counts, schemas, text lengths, NULLs and extremes.
* ``linkage`` -- connected components over shared identifiers.
"""
