"""Iterative algorithms on the user-movie graph.

The graph is bipartite, with no user-to-user edges, so a popular movie adds only one edge per user
who likes it. Each iteration is checkpointed to shared storage, and retries resume from there.
"""
