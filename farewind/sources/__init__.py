"""Readers for feeds in the landing layer.

Each JSON feed has a ``decode_*`` function that parses ``body`` into a typed ``items`` array (null if the body is
malformed), and functions that flatten the decoded responses. Jobs that use a feed twice cache the decoded DataFrame.
"""
