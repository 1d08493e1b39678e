"""Brute-force, row-by-row reference implementations of the jobs.

They share no code with the library. HTML is parsed with the standard library's ``html.parser``,
URLs are resolved with ``urljoin`` and sheets are handled with ``csv``.
"""
