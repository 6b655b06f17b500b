"""Analyses and jobs, with one package per subject area.

In each package, the modules define DataFrame transformations, `queries` binds them to a directory
of input tables, and `sql` holds the reference SQL that the tests compare against.
"""
