"""Jobs: each reads its input tables from a folder, runs operators and returns a DataFrame.

Jobs that maintain a table (trusted, refined, research_r0, quarantines, revision
sinks) also write it, by default into a new folder under the session's shared
workspace (see :mod:`casegrid.sources.workspace`).
"""
