"""Ready-made queries: each takes a session and a folder of exports, runs one job and returns its result.

Jobs that store tables get a new warehouse in the shared checkpoint folder. Beside a query whose result can be
stated exactly stands that statement in DuckDB SQL, as the constant ``<QUERY>_SQL``; the tests compare the two.
"""
